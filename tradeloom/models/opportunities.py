"""Collaborative filtering recommendations of goods that a partner has never bought."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    log1p,
    pmod,
    sequence,
)

from tradeloom.functions.codes import goods_chapter
from tradeloom.functions.money import safe_divide
from tradeloom.operators.baskets import export_baskets
from tradeloom.workspace import checkpoint

_PURCHASE_KEYS = ["country_code", "chapter"]
_FIRST_CHAPTER, _LAST_CHAPTER = 1, 99
_INDEX_BUCKETS = 256
# Low rank and strong regularisation: with only 99 chapters, overfitting would score every unpurchased one near zero.
_ALS_PARAMS = {"rank": 10, "regParam": 0.2, "alpha": 0.1, "maxIter": 6}


def chapter_purchases(trade: DataFrame) -> DataFrame:
    """Return each partner's ``total`` per year and :func:`goods_chapter`, excluding undisclosed goods."""
    chapter = goods_chapter(col("code")).alias("chapter")
    purchases = (
        export_baskets(trade)
        .groupBy("year", "country_code", chapter)
        .agg(F.sum("total").alias("total"))
    )
    return checkpoint(purchases).where(col("chapter") >= _FIRST_CHAPTER)


def recommend(purchases: DataFrame, per_partner: int = 5, seed: int = 0) -> DataFrame:
    """Rank, for each partner, the chapters in :func:`chapter_purchases` that only other partners have bought.

    Implicit-feedback ALS learns similar latent factors for partners with similar baskets, without pairwise
    comparisons (Hu, Koren and Volinsky, 2008). ``score`` is the predicted preference, about 1 for a very likely
    buyer. Amounts are log-scaled so that the largest purchases do not dominate the rest of the basket.
    """
    ratings = checkpoint(
        purchases.groupBy(*_PURCHASE_KEYS).agg(log1p(F.sum("total")).alias("rating"))
    )
    partners = checkpoint(
        _index_partners(
            ratings.groupBy("country_code").agg(
                collect_list("chapter").alias("chapters")
            )
        )
    )
    unpurchased_chapters = array_except(
        sequence(lit(_FIRST_CHAPTER), lit(_LAST_CHAPTER)), "chapters"
    )
    candidates = partners.select(
        "country_code", "partner_no", explode(unpurchased_chapters).alias("chapter")
    )
    if ratings.isEmpty():
        scored = candidates.withColumn("prediction", lit(0.0))
    else:
        estimator = ALS(
            userCol="partner_no",
            itemCol="chapter",
            implicitPrefs=True,
            seed=seed,
            **_ALS_PARAMS
        )
        model = estimator.fit(
            checkpoint(ratings.join(partners.drop("chapters"), "country_code"))
        )
        scored = checkpoint(model.setColdStartStrategy("drop").transform(candidates))
    rank_window = Window.partitionBy("country_code").orderBy(desc("score"), "chapter")
    return (
        scored.withColumn("score", F.round(col("prediction").cast("double"), 5))
        .withColumn("pos", F.row_number().over(rank_window))
        .where(col("pos") <= per_partner)
        .select("country_code", "pos", "chapter", "score")
    )


def recommendation_accuracy(trade: DataFrame, per_partner: int = 5) -> DataFrame:
    """Hold out the latest year and return the ``hit_rate``: the share of recommendations bought in that year.

    ``chance_rate`` is the baseline: the same share over all chapters that the partners had not bought before.
    """
    purchases = chapter_purchases(trade)
    is_latest = col("year") == lit(purchases.agg(F.max("year")).first()[0])
    train = purchases.where(~is_latest)
    holdout = purchases.where(is_latest)
    n_possible = count_distinct("country_code") * count_distinct("chapter")
    n_candidates = train.agg(n_possible - count_distinct(*_PURCHASE_KEYS))
    n_new_purchases = (
        holdout.join(train, _PURCHASE_KEYS, "left_anti")
        .join(train.select("country_code").distinct(), "country_code")
        .join(train.select("chapter").distinct(), "chapter")
        .agg(count("*"))
    )
    return (
        recommend(train, per_partner)
        .join(holdout, _PURCHASE_KEYS, "left")
        .agg(
            count("*").alias("n_recommended"),
            safe_divide(count("year"), count("*")).alias("hit_rate"),
        )
        .withColumn(
            "chance_rate", safe_divide(n_new_purchases.scalar(), n_candidates.scalar())
        )
    )


def _index_partners(partners: DataFrame) -> DataFrame:
    """Assign each partner a small, unique ``partner_no``, numbering hash buckets in parallel."""
    bucket = pmod(F.hash("country_code"), lit(_INDEX_BUCKETS))
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy("country_code"))
    return partners.withColumn("partner_no", row_number * _INDEX_BUCKETS + bucket)
