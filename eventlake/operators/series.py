"""Operations on each asset's irregular time series.

No single task processes an asset's full series. Readings are first aggregated to one point per second, and windows
are then partitioned by asset and hour or day, carrying over only what is needed from adjacent partitions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    avg,
    bool_or,
    col,
    collect_list,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from eventlake.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from eventlake.functions.numbers import floor_div, is_finite
from eventlake.operators.events import filter_dated_readings, filter_valid_readings
from eventlake.operators.summaries import hourly_means
from eventlake.skew.lookup import SkewAwareLookup

# Block length for exponential smoothing. After 46 blocks a weight underflows the smallest positive double, 2^-1074.
_HALF_LIVES_PER_BLOCK = 24
_LOOKBACK_BLOCKS = 46


def fill_hourly_gaps(readings: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Compute hourly means per asset, linearly interpolating gaps of up to ``max_gap_hours``."""
    asset_window = Window.partitionBy("asset_number").orderBy("hour")
    hours_to_next = lead("hour").over(asset_window) - col("hour")
    step = col("step")
    steps = col("steps")
    mean = col("mean")
    return (
        hourly_means(filter_valid_readings(readings))
        .withColumns(
            {
                "steps": when(
                    hours_to_next <= max_gap_hours + 1, hours_to_next
                ).otherwise(1),
                "next_mean": lead(mean).over(asset_window),
            }
        )
        .withColumn("step", explode(sequence(lit(0), steps - 1)))
        .select(
            "asset_number",
            timestamp_seconds((col("hour") + step) * SECONDS_PER_HOUR).alias(
                "event_hour"
            ),
            when(step == 0, col("reading_count")).otherwise(0).alias("reading_count"),
            when(step == 0, mean)
            .otherwise(mean + (col("next_mean") - mean) * step / steps)
            .alias("hourly_value"),
        )
    )


def rolling_average(
    readings: DataFrame, window_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute the count, mean and maximum over the trailing ``window_seconds`` for each asset and timestamp.

    Time is split into blocks of the window length. Each window is a prefix of the current block plus a suffix of
    the previous one, so two running aggregates compute it in constant time per point. A sliding frame would
    rescan the whole window for every row.
    """
    points = (
        filter_valid_readings(readings)
        .groupBy("asset_number", "ts")
        .agg(
            F.count("*").alias("rows"),
            F.sum("sensor_value").alias("total"),
            F.max("sensor_value").alias("peak"),
        )
    )
    is_original = col("shift") == 0

    def build_partial_aggregates(
        agg_func: Callable[[Column], Column], name: str
    ) -> tuple[Column, Column, Column]:
        column = col(name)
        current_block_prefix = agg_func(when(is_original, column)).over(
            _preceding_rows_window(asc("offset"), desc("shift"))
        )
        previous_block_suffix = agg_func(when(~is_original, column)).over(
            _preceding_rows_window(desc("offset"), asc("shift"))
        )
        return column, current_block_prefix, previous_block_suffix

    window_aggregates = {
        "window_count": _null_safe_add(*build_partial_aggregates(F.sum, "rows")),
        "window_sum": _null_safe_add(*build_partial_aggregates(F.sum, "total")),
        "window_max": greatest(*build_partial_aggregates(F.max, "peak")),
    }
    mean = (col("window_sum") / col("window_count")).alias("window_avg")
    rolling_stats = (
        _replicate_to_blocks(points, window_seconds, lit([0, 1]))
        .withColumns(window_aggregates)
        .filter(is_original)
    )
    return rolling_stats.select(
        "asset_number", "ts", "window_count", mean, "window_max"
    )


def summarise_around_notes(
    readings: DataFrame, window_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute the count and mean of an asset's values in the ``window_seconds`` before and after each operator note.

    Both windows exclude the note's timestamp. As in `rolling_average`, each is a suffix of one block plus a prefix
    of the next. Points with a note are replicated to both adjacent blocks to compute the partial aggregates there.
    """
    readings = filter_dated_readings(readings)
    is_note = trim("description") != ""
    finite_value = when(is_finite(col("sensor_value")), col("sensor_value"))
    points = readings.groupBy("asset_number", "ts").agg(
        F.count(finite_value).alias("rows"),
        F.sum(finite_value).alias("total"),
        bool_or(is_note).alias("has_note"),
    )
    shift, partial_aggregates = col("shift"), {}
    for name in ("rows", "total"):
        block_sum = F.sum(when(shift == 0, col(name)))
        prefix_sum = block_sum.over(_preceding_rows_window(asc("offset"), shift.asc()))
        suffix_sum = block_sum.over(
            _preceding_rows_window(desc("offset"), shift.desc())
        )
        partial_aggregates[f"before_{name}"] = when(shift == -1, suffix_sum).when(
            shift == 0, prefix_sum
        )
        partial_aggregates[f"after_{name}"] = when(shift == 0, suffix_sum).when(
            shift == 1, prefix_sum
        )

    def build_count_and_mean(side: str) -> list[Column]:
        count = zeroifnull(F.sum(f"{side}_rows"))
        return [
            count.alias(f"{side}_count"),
            try_divide(F.sum(f"{side}_total"), count).alias(f"{side}_avg"),
        ]

    before_after_stats = (
        _replicate_to_blocks(
            points,
            window_seconds,
            when(col("has_note"), lit([-1, 0, 1])).otherwise(lit([0])),
        )
        .withColumns(partial_aggregates)
        .filter("has_note")
        .groupBy("asset_number", "ts")
        .agg(*build_count_and_mean("before"), *build_count_and_mean("after"))
    )
    notes = (
        readings.filter(is_note).select("asset_number", "ts", "description").distinct()
    )
    return SkewAwareLookup(before_after_stats, ["asset_number", "ts"]).join(notes)


def time_weighted_average(
    readings: DataFrame, max_hold_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute the daily time-weighted mean per asset, forward-filling each value for up to ``max_hold_seconds``."""
    ts, day = col("ts"), col("day")
    days_spanned = sequence(
        floor_div(ts, SECONDS_PER_DAY),
        floor_div(ts + (max_hold_seconds - 1), SECONDS_PER_DAY),
    )
    next_ts = lead(ts).over(Window.partitionBy(day, "asset_number").orderBy(ts))
    hold_seconds = least(
        next_ts, ts + max_hold_seconds, (day + 1) * SECONDS_PER_DAY
    ) - greatest(ts, day * SECONDS_PER_DAY)
    return (
        _average_per_second(readings)
        .withColumn("day", explode(days_spanned))
        .withColumn("held", hold_seconds)
        .filter(col("held") > 0)
        .groupBy("asset_number", day)
        .agg(
            F.sum("held").alias("covered_seconds"),
            F.sum(col("held") * col("point_value")).alias("area"),
        )
        .select(
            "asset_number",
            date_from_unix_date(day.cast("int")).alias("event_day"),
            "covered_seconds",
            (col("area") / col("covered_seconds")).alias("weighted_avg"),
        )
    )


def exponential_moving_average(
    readings: DataFrame, half_life_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute the exponential moving average per asset. The previous level's weight halves every half-life.

    The recurrence is linear, so it needs no loop over the series. Each time block is smoothed independently
    with a running sum. The global level differs from this local level only by a correction that decays from the
    end of the previous block, which is computed by a short fold over the last point of each preceding block.
    """
    block_seconds = _HALF_LIVES_PER_BLOCK * half_life_seconds
    ts = col("ts")
    value = col("point_value")
    block_keys = ["block", "asset_number"]

    def decay(elapsed_seconds: Column) -> Column:
        return F.pow(0.5, elapsed_seconds / half_life_seconds)

    def compute_global_level(point: Column, previous: Column) -> Column:
        correction = (previous["level"] - point["first_value"]) * decay(
            point["ts"] - previous["ts"]
        )
        return point["level"] + zeroifnull(correction)

    block_window = Window.partitionBy(*block_keys).orderBy(ts)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gain = 1 - zeroifnull(decay(ts - lag(ts).over(block_window)))
    local_level = F.sum(col("gain") * value * col("scale")).over(
        cumulative_window
    ) / col("scale")
    points = (
        _average_per_second(readings)
        .withColumn("block", floor_div(ts, block_seconds))
        .withColumns(
            {"gain": gain, "scale": decay((col("block") + 1) * block_seconds - ts)}
        )
        .withColumn(
            "point",
            struct(
                ts,
                local_level.alias("level"),
                F.first(value).over(cumulative_window).alias("first_value"),
            ),
        )
    )

    lookback_window = (
        Window.partitionBy("asset_number")
        .orderBy("block")
        .rowsBetween(-_LOOKBACK_BLOCKS, -1)
    )
    previous_block_end = aggregate(
        collect_list("end").over(lookback_window),
        lit(None).cast(points.schema["point"].dataType),
        lambda acc, block_end: block_end.withField(
            "level", compute_global_level(block_end, acc)
        ),
    )
    initial_states = (
        points.groupBy(*block_keys)
        .agg(F.max("point").alias("end"))
        .select(*block_keys, previous_block_end.alias("previous"))
    )
    smoothed = compute_global_level(col("point"), col("previous")).alias(
        "smoothed_value"
    )
    return points.join(initial_states, block_keys, "left").select(
        "asset_number", ts, value, smoothed
    )


def _average_per_second(readings: DataFrame) -> DataFrame:
    return (
        filter_valid_readings(readings)
        .groupBy("asset_number", "ts")
        .agg(avg("sensor_value").alias("point_value"))
    )


def _replicate_to_blocks(
    points: DataFrame, block_seconds: int, shifts: Column
) -> DataFrame:
    """Replicate each point to the blocks at the given relative ``shifts``, preserving its offset within the block."""
    ts = col("ts")
    return points.withColumn("shift", explode(shifts)).withColumns(
        {
            "block": floor_div(ts, block_seconds) + col("shift"),
            "offset": pmod(ts, lit(block_seconds)),
        }
    )


def _preceding_rows_window(*order_columns: Column) -> WindowSpec:
    return (
        Window.partitionBy("block", "asset_number")
        .orderBy(*order_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(first: Column, *nullable_columns: Column) -> Column:
    return sum(map(zeroifnull, nullable_columns), first)
