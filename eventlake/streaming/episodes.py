"""Sessionize each asset's above-threshold readings into overload episodes."""

from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.clock import SECONDS_PER_DAY
from eventlake.functions.numbers import floor_div
from eventlake.operators.events import filter_valid_readings
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize
from eventlake.streaming.runner import StreamConfig, stream_to_tables
from eventlake.tables.changes import append
from eventlake.tables.pinned import DataFile, CommitMetadata, SnapshotTable


def keep_overload_episodes(
    readings: DataFrame,
    location: str,
    run: StreamConfig,
    *,
    threshold: float = 0.9,
    max_gap_seconds: int = 1_800,
) -> StreamingQuery:
    """Maintain one row per episode of readings above ``threshold`` with gaps of at most ``max_gap_seconds``.

    Readings can arrive arbitrarily late and extend an episode or merge two. Spark's session windows would need
    a watermark and could not retract the merged episodes, so each batch is merged with nearby stored episodes.
    The table is partitioned by each episode's first and last day so that unrelated days can be pruned.
    """
    overloads = (
        filter_valid_readings(readings)
        .filter(col("sensor_value") > threshold)
        .select(
            "asset_number",
            col("ts").alias("start_ts"),
            col("ts").alias("end_ts"),
            lit(1).cast("bigint").alias("reading_count"),
            col("sensor_value").alias("peak_value"),
        )
    )

    def write_batch(
        table: SnapshotTable, batch_df: DataFrame, marks: CommitMetadata
    ) -> None:
        # Readings in the same gap-sized time bucket share an episode, so pre-aggregate them to reduce the sort.
        partial_episodes = _aggregate_episodes(
            batch_df.withColumn("episode", floor_div(col("start_ts"), max_gap_seconds))
        )
        if table.files:
            _upsert_episodes(
                table, materialize(partial_episodes), max_gap_seconds, marks
            )
        else:
            append(
                table,
                _with_day_columns(_sessionize(partial_episodes, max_gap_seconds)),
                marks,
            )

    table = SnapshotTable.create(
        readings.sparkSession,
        location,
        _with_day_columns(overloads).schema,
        ["first_day", "last_day"],
    )
    return stream_to_tables(overloads, run, {table: write_batch})


def _upsert_episodes(
    table: SnapshotTable,
    partial_episodes: DataFrame,
    max_gap: int,
    marks: CommitMetadata,
) -> None:
    asset_ranges = partial_episodes.groupBy("asset_number").agg(
        (F.min("start_ts") - max_gap).alias("reach_from"),
        (F.max("end_ts") + max_gap).alias("reach_to"),
        count("*").alias("pieces"),
    )
    range_lookup = SkewAwareLookup(asset_ranges, ["asset_number"], weight="pieces")
    overlaps_range = (
        (col("end_ts") >= col("reach_from")) & (col("start_ts") <= col("reach_to"))
    ).eqNullSafe(True)
    affected_files = table.files_holding(
        range_lookup.join(
            table.scan(_find_affected_files(table, partial_episodes, max_gap))
        ).filter(overlaps_range)
    )
    existing_df = range_lookup.join(table.read(affected_files), "left")
    overlapping_df, unchanged_df = (
        existing_df.filter(condition).select(*partial_episodes.columns)
        for condition in (overlaps_range, ~overlaps_range)
    )
    episodes = unchanged_df.unionByName(
        _sessionize(overlapping_df.unionByName(partial_episodes), max_gap)
    )
    table.commit(
        add=table.write(_with_day_columns(episodes)), remove=affected_files, marks=marks
    )


def _with_day_columns(episodes: DataFrame) -> DataFrame:
    day_columns = {
        "first_day": floor_div(col("start_ts"), SECONDS_PER_DAY),
        "last_day": floor_div(col("end_ts"), SECONDS_PER_DAY),
    }
    return episodes.withColumns(day_columns)


def _find_affected_files(
    table: SnapshotTable, partial_episodes: DataFrame, max_gap: int
) -> list[DataFile]:
    day_range = sequence(
        floor_div(col("start_ts") - max_gap, SECONDS_PER_DAY),
        floor_div(col("end_ts") + max_gap, SECONDS_PER_DAY),
    )
    affected_days = sorted(
        day
        for (day,) in partial_episodes.select(explode(day_range)).distinct().collect()
    )

    def overlaps_affected_days(first_day: int, last_day: int) -> bool:
        return bisect_left(affected_days, first_day) < bisect_left(
            affected_days, last_day + 1
        )

    return [
        file
        for file in table.files
        if overlaps_affected_days(*map(int, file.partition))
    ]


def _sessionize(partial_episodes: DataFrame, max_gap: int) -> DataFrame:
    asset_window = Window.partitionBy("asset_number").orderBy("start_ts", "end_ts")
    previous_max_end = F.max("end_ts").over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_episodes.withColumn(
        "begins", col("start_ts") - previous_max_end > max_gap
    )
    return _aggregate_episodes(
        flagged_df.withColumn("episode", count_if("begins").over(asset_window))
    )


def _aggregate_episodes(partial_episodes: DataFrame) -> DataFrame:
    return (
        partial_episodes.groupBy("asset_number", "episode")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("reading_count").alias("reading_count"),
            F.max("peak_value").alias("peak_value"),
        )
        .drop("episode")
    )
