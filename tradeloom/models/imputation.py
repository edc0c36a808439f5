"""Impute suppressed or missing trade values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
)

from tradeloom.operators.joins import Lookup
from tradeloom.operators.selections import all_not_null
from tradeloom.workspace import checkpoint

CELL_KEYS = ("time_ref", "country_code", "account", "product_type", "code")
FACTORS = (("country_code",), ("account", "product_type", "code"), ("time_ref",))

# Pseudo-count that shrinks each effect towards zero, which regularises the estimates for rare codes.
_PRIOR_ROWS = 1.0


class ValueModel:
    """A multiplicative model of trade value: a global level times partner, product and period effects.

    Fitting needs only per-cell sums, so it scans the fact table once. Imputation is fitted on all positive values.
    Accuracy uses a second fit with a hash-based holdout, which keeps duplicates on the same side of the split.
    """

    def __init__(self, trade: DataFrame, hold_out_one_in: int = 10, seed: int = 0):
        is_held_out = (
            pmod(xxhash64(lit(seed), *CELL_KEYS, "value"), lit(hold_out_one_in)) == 0
        )
        rows = trade.where(all_not_null(*CELL_KEYS)).select(*CELL_KEYS, "value")
        self._rows = rows.withColumns(
            {"log_value": log("value"), "held_out": is_held_out}
        )
        sums = self._rows.groupBy(*CELL_KEYS, "held_out").agg(
            count_if(col("value").isNull()).alias("n_missing"),
            count("log_value").alias("n_known"),
            F.sum("log_value").alias("log_sum"),
        )
        self._sums = checkpoint(sums)

    def impute(self) -> DataFrame:
        """Return ``n_missing`` and a per-row ``estimate`` for every cell that contains null values."""
        # A cell's null values share a hash, so they are all counted on the same side of the holdout split.
        imputed = _Effects(self._sums).estimate(self._sums.where(col("n_missing") > 0))
        return imputed.select(
            *CELL_KEYS, "n_missing", exp("log_estimate").alias("estimate")
        )

    def accuracy(self) -> DataFrame:
        """Return the mean absolute log error of the model and of the global-level baseline on held-out values."""
        effects = _Effects(self._sums.where(~col("held_out")))
        return effects.estimate(
            self._rows.where(col("held_out") & (col("value") > 0))
        ).agg(
            count("*").alias("n_held_out"),
            avg(F.abs(col("log_value") - col("log_estimate"))).alias("model_error"),
            avg(F.abs(col("log_value") - effects.log_level)).alias(
                "common_level_error"
            ),
        )


class _Effects:
    """Log-scale factor effects, each fitted to the residuals of the preceding factors."""

    def __init__(self, sums: DataFrame):
        self.log_level = lit(
            sums.agg(try_divide(F.sum("log_sum"), F.sum("n_known"))).first()[0]
        ).cast("double")
        self._effects: dict[tuple[str, ...], Lookup] = {}
        residual_sum = F.sum(col("log_sum") - col("n_known") * col("log_estimate"))
        effect = residual_sum / (F.sum("n_known") + _PRIOR_ROWS)
        for factor in FACTORS:
            self._effects[factor] = Lookup(
                self.estimate(sums).groupBy(*factor).agg(effect.alias("effect"))
            )

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add a ``log_estimate`` column with the predicted log value for each row's cell."""
        df = df.withColumn("log_estimate", self.log_level)
        updated_estimate = col("log_estimate") + coalesce("effect", lit(0.0))
        for factor, effects in self._effects.items():
            df = (
                effects.join(df, factor, "left")
                .withColumn("log_estimate", updated_estimate)
                .drop("effect")
            )
        return df
