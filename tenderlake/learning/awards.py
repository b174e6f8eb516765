"""Predict the award amount of a notice.

The model is the median log ratio of award to estimate among similar historical notices. It starts
from the global median and is refined by method, then segment, then size band. Each group's median
is shrunk towards its parent's ratio, with less shrinkage for groups with more awards. Medians are
used because a few estimates are mistyped by a factor of a thousand.
"""

import sys
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    floor,
    grouping_id,
    lit,
    log,
    log10,
    percentile_approx,
    when,
)

from tenderlake.functions.predicates import published_before
from tenderlake.operators.joins import MAX_BROADCAST_ROWS, join_null_safe
from tenderlake.schema import AWARD, ESTIMATE, KEY, LABEL, METHOD
from tenderlake.sources.versions import VersionedFolder

ROLLUP_COLUMNS = (METHOD, LABEL, "size_band")

# A group with this many awards has the same weight as its parent group.
SHRINKAGE_PRIOR_COUNT = 5

_MEDIAN_ACCURACY = 1000


@dataclass(frozen=True)
class AwardForecast:
    """One row per notice with its estimate, actual award and `predicted_award`."""

    rows: DataFrame

    @property
    def errors(self) -> DataFrame:
        """Median absolute log errors of the model and the estimate on known awards, as one row."""

        def median_error(prediction_column: str) -> Column:
            return percentile_approx(F.abs(log(prediction_column) - log(AWARD)), 0.5)

        return self.rows.filter(col(AWARD) > 0).agg(
            count("*").alias("held_out"),
            median_error("predicted_award").alias("model_error"),
            median_error(ESTIMATE).alias("baseline_error"),
        )


def _fit(train_df: DataFrame) -> DataFrame:
    log_ratio = log(AWARD) - log(ESTIMATE)
    return train_df.rollup(*ROLLUP_COLUMNS).agg(
        (len(ROLLUP_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        count("*").alias("awards"),
        percentile_approx(log_ratio, 0.5, _MEDIAN_ACCURACY).alias("median"),
    )


def _predict(notices: DataFrame, model: DataFrame) -> DataFrame:
    global_median_expr = F.max(when(col("depth") == 0, col("median")))
    num_groups, global_median = model.agg(count("*"), global_median_expr).first()
    df = notices.withColumn("log_ratio", lit(global_median or 0.0))
    weight = col("awards") / (col("awards") + SHRINKAGE_PRIOR_COUNT)
    smoothed = coalesce(
        weight * col("median") + (1 - weight) * col("log_ratio"), "log_ratio"
    )
    for depth in range(1, len(ROLLUP_COLUMNS) + 1):
        join_keys = ROLLUP_COLUMNS[:depth]
        level_stats = model.filter(col("depth") == depth).select(
            *join_keys, "awards", "median"
        )
        level_stats = (
            broadcast(level_stats) if num_groups <= MAX_BROADCAST_ROWS else level_stats
        )
        df = join_null_safe(df, level_stats, join_keys, "left")
        df = df.withColumn("log_ratio", smoothed).drop("awards", "median")
    award = col(ESTIMATE) * exp("log_ratio")
    bounded = when((award > 0) & (award <= sys.float_info.max), award).otherwise(
        col(ESTIMATE)
    )
    return df.select(KEY, ESTIMATE, AWARD, bounded.alias("predicted_award"))


def forecast_awards(
    notices: DataFrame, train_before: date, output: str
) -> AwardForecast:
    """Train on awards published before `train_before` and predict all other priced notices.

    With no training data, the prediction falls back to the estimate. The model and its held-out
    error are saved under `output`.
    """
    spark = notices.sparkSession
    priced = notices.filter(col(ESTIMATE) > 0).withColumn(
        "size_band", floor(log10(ESTIMATE))
    )
    is_training = (col(AWARD) > 0).eqNullSafe(True) & published_before(train_before)
    model = VersionedFolder(spark, output, "model").save(
        _fit(priced.filter(is_training))
    )
    forecast = AwardForecast(_predict(priced.filter(~is_training), model))
    VersionedFolder(spark, output, "errors").save(forecast.errors)
    return forecast
