"""Approximate aggregates from fixed-size sketches, for when exact computation is too expensive."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    substring,
)

from tenderlake.functions.dates import day_of
from tenderlake.schema import AGENCY, ESTIMATE, KEY, LABEL, PUBLISHED, STATE
from tenderlake.sources.versions import VersionedFolder

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def write_daily_sketches(records: DataFrame, path: str) -> DataFrame:
    """Write HyperLogLog sketches of notices and agencies for each publication day."""
    sketches = (
        records.select(day_of(col(PUBLISHED)).alias("publication_day"), KEY, AGENCY)
        .dropna(subset="publication_day")
        .groupBy("publication_day")
        .agg(
            hll_sketch_agg(KEY, SKETCH_BITS).alias("notices"),
            hll_sketch_agg("cnpj", SKETCH_BITS).alias("agencies"),
        )
    )
    return VersionedFolder(records.sparkSession, path).save(sketches)


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct notices and agencies per day, per month and overall from daily sketches."""
    day = col("publication_day").cast("string")
    periods = map_from_arrays(
        lit(["day", "month", "all"]), array(day, substring(day, 1, 7), lit("all"))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("notices", "agencies")
    ]
    exploded = sketches.select("*", explode(periods).alias("grain", "period_name"))
    return exploded.groupBy("grain", "period_name").agg(*estimates)


def amount_quantiles(notices: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quantiles of positive amounts per segment and state, without interpolation."""
    quantiles = percentile_approx(
        ESTIMATE, list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        notices.filter(col(ESTIMATE) > 0)
        .groupBy(LABEL, STATE)
        .agg(
            count("*").alias("notices"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_hitter_agencies(
    records: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return all agencies with at least `share` of the rows, and none below `share - error`.

    Uses a single pass with a frequent-items sketch. Its count error, as a fraction of all rows, is
    at most 3.5 divided by the sketch size. The size is chosen to keep this below `error / 2`.
    """
    if not 0 < error < share <= 1:
        raise ValueError("error must be positive and below share")
    top_k = math.ceil(1 / (share - error / 2))
    sketch_size = math.ceil(10 / error)
    return (
        records.select(AGENCY)
        .dropna()
        .agg(
            expr(f"approx_top_k(cnpj, {top_k}, {sketch_size})").alias("frequent"),
            count("*").alias("total_rows"),
        )
        .select(inline("frequent").alias("cnpj", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= (share - error / 2) * col("total_rows"))
    )
