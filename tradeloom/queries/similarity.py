"""Partner similarity, clustering and correlation queries."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import series, similarity
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.queries.common import BASKETS_CTES, load_trade
from tradeloom.queries.series import DIFFERENCES_CTES

_COSINE_SIMILARITY_CTES = f"""{BASKETS_CTES},
units AS (
    SELECT year, country_code, code,
           total / sqrt(sum(total::DOUBLE ** 2) OVER (PARTITION BY year, country_code)) AS weight
    FROM baskets),
cosines AS (
    SELECT year, a.country_code, b.country_code AS other_country, sum(a.weight * b.weight) AS similarity
    FROM units a JOIN units b USING (year, code) WHERE a.country_code <> b.country_code GROUP BY ALL)"""


def similar_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each partner's three nearest neighbours per year by cosine similarity of export baskets."""
    return cast_numeric_for_output(
        similarity.similar_partners(load_trade(spark, data_dir))
    )


SIMILAR_PARTNERS_SQL = f"""
WITH {_COSINE_SIMILARITY_CTES}
SELECT year, country_code,
       row_number() OVER (PARTITION BY year, country_code ORDER BY round(similarity, 9) DESC, other_country) AS pos,
       other_country, similarity
FROM cosines QUALIFY pos <= 3
"""


def partner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each year's partners into connected components of the export basket similarity graph."""
    return cast_numeric_for_output(
        similarity.partner_groups(load_trade(spark, data_dir))
    )


PARTNER_GROUPS_SQL = f"""
WITH RECURSIVE {_COSINE_SIMILARITY_CTES},
links AS MATERIALIZED (SELECT * FROM cosines WHERE round(similarity, 9) >= 0.8),
reach AS (
    SELECT DISTINCT year, country_code, country_code AS origin FROM baskets
    UNION
    SELECT year, other_country, origin FROM reach JOIN links USING (year, country_code))
SELECT year, country_code, min(origin) AS group_code, count(*) OVER (PARTITION BY year, min(origin)) AS group_size
FROM reach GROUP BY year, country_code
"""


def leader_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each partner's quarter-over-quarter trade changes with those of the top two partners."""
    return cast_numeric_for_output(
        series.leader_correlation(load_trade(spark, data_dir))
    )


CORRELATIONS_CTES = f"""{DIFFERENCES_CTES},
correlations AS (
    SELECT a.country_code AS country_a, b.country_code AS country_b, count(*) AS n_quarters,
           count(*) FILTER ((a.diff > 0) = (b.diff > 0)) AS n_same,
           if(min(a.diff) < max(a.diff) AND min(b.diff) < max(b.diff), corr(a.diff, b.diff), NULL) AS correlation
    FROM differences a JOIN differences b USING (q)
    WHERE a.country_code <> b.country_code GROUP BY ALL HAVING count(*) >= 8)"""

LEADER_CORRELATION_SQL = f"""
WITH {CORRELATIONS_CTES}
SELECT country_a AS country_code, country_b AS leader, n_quarters, n_same, correlation FROM correlations
WHERE country_b IN (SELECT country_code FROM trade GROUP BY 1 ORDER BY sum(value) DESC NULLS LAST, 1 LIMIT 2)
"""
