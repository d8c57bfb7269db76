"""Fleet-wide analytics: active assets, heavy hitters, value quantiles and linked assets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from eventlake.functions.assets import mentioned_assets
from eventlake.functions.clock import epoch_to_utc_date
from eventlake.operators.events import filter_dated_readings, filter_measured_readings
from eventlake.schemas import FOLDER_DATE_COLUMNS
from eventlake.skew.components import connected_components
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_active_assets(readings: DataFrame) -> DataFrame:
    """Estimate distinct assets per day and trailing week. Weekly estimates use the union of the daily sketches."""
    daily_sketches_df = (
        filter_dated_readings(readings).groupBy(
            epoch_to_utc_date(col("ts")).alias("day")
        )
        # Hash the asset numbers because the sketch ignores empty strings.
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("asset_number"), _HLL_PRECISION).alias("sketch"),
        )
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches_df.withColumn("age", explode(lit(list(range(7)))))
        .groupBy(date_add("day", "age").alias("event_day"))
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("reading_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "daily_assets"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_assets"),
        )
        .filter(col("reading_count").isNotNull())
    )


def find_heavy_hitters(readings: DataFrame, min_percent: int = 5) -> DataFrame:
    """Return assets that account for at least ``min_percent`` of a folder date's rows.

    Partial aggregation already reduces the data to one row per asset and task, so the counts can be exact.
    """
    non_null_df = readings.filter(col("asset_number").isNotNull())
    counts_df = materialize(
        non_null_df.groupBy(*FOLDER_DATE_COLUMNS, "asset_number").agg(
            count("*").alias("estimated_rows")
        )
    )
    daily_totals_lookup = SkewAwareLookup(
        counts_df.groupBy(*FOLDER_DATE_COLUMNS).agg(
            F.sum("estimated_rows").alias("day_rows")
        ),
        FOLDER_DATE_COLUMNS,
    )
    return (
        daily_totals_lookup.join(counts_df)
        .filter(col("estimated_rows") * 100 >= col("day_rows") * min_percent)
        .select(*FOLDER_DATE_COLUMNS, "asset_number", "day_rows", "estimated_rows")
    )


def estimate_value_quantiles(readings: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate each asset's value quantiles using mergeable sketches, with relative rank error up to 1 / ``accuracy``."""
    estimates = percentile_approx("sensor_value", list(QUANTILES.values()), accuracy)
    return (
        filter_measured_readings(readings)
        .groupBy("asset_number")
        .agg(
            count("*").alias("reading_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def group_linked_assets(readings: DataFrame) -> DataFrame:
    """Find connected components of assets linked by mentions in descriptions. A group's id is its minimum asset."""
    mentions_df = materialize(
        readings.filter(col("asset_number").isNotNull())
        .select(
            "asset_number",
            explode_outer(mentioned_assets(col("description"))).alias("named"),
        )
        .distinct()
    )
    nodes_df = mentions_df.select(
        explode(array("asset_number", "named")).alias("node")
    ).dropna()
    members_df = materialize(
        nodes_df.withColumn("root", col("node"))
        .unionByName(connected_components(mentions_df, "asset_number", "named"))
        .groupBy(col("node").alias("asset_number"))
        .agg(F.min("root").alias("group_id"))
    )
    return SkewAwareLookup(
        members_df.groupBy("group_id").agg(count("*").alias("group_size")), ["group_id"]
    ).join(members_df)
