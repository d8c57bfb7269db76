"""Match readings to delete requests, each of which targets an asset and a time range.

A request covers ``from_ts <= ts < to_ts``. A null bound is open-ended, and a reading with a null timestamp matches
only requests with both bounds null. Joining on asset alone would produce a Cartesian product of readings and
requests for each hot key. Instead, the request bounds split each asset's timeline into numbered *segments*. A request
covers a segment fully or not at all, so readings are counted per segment and requests are matched to those counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    countDistinct,
    explode,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from eventlake.functions.clock import SECONDS_PER_DAY
from eventlake.functions.numbers import floor_div
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.skew.running import max_before, sum_before, with_running_aggregates
from eventlake.storage.scratch import materialize

# Segment ids for null timestamps and for times before an asset's first bound, and a sentinel above all segment ids.
_UNTIMED, _FIRST_TIMED, _BEYOND = 1, 2, 2**40

_DAY_KEY = ["asset_number", "_day"]
_SEGMENT_KEY = ["asset_number", "_segment"]


class DeleteRequestQueue:
    """Computes the effect of applying ``requests`` to ``readings`` sequentially in ``request_id`` order."""

    def __init__(self, readings: DataFrame, requests: DataFrame) -> None:
        self._requests = requests
        self._segments = _SegmentIndex(readings, requests)
        self._covered = SkewAwareLookup(
            _first_covering_request(self._segments.sizes(), self._segments.ranges()),
            _SEGMENT_KEY,
        )

    def assign(self, readings: DataFrame, output_col: str) -> DataFrame:
        """Add the id of the request that deletes each row, or null if none does. Accepts any subset of the readings."""
        assigned_df = self._covered.join(self._segments.locate(readings), "left")
        return assigned_df.select(
            *readings.columns, col("_first_request").alias(output_col)
        )

    def report(self) -> DataFrame:
        """Return ``removed_rows`` for each ``request_id``, with the total for earlier requests in ``removed_before``."""
        segment_counts_df = self._covered.rows.select(
            col("_first_request").alias("request_id"), "_rows"
        )
        removed_counts = segment_counts_df.union(
            self._requests.select("request_id", lit(0))
        ).groupBy("request_id")
        removed_counts = removed_counts.agg(F.sum("_rows").alias("removed_rows"))
        return with_running_aggregates(
            removed_counts,
            [],
            ["request_id"],
            removed_before=sum_before(col("removed_rows")),
        )


def compute_delete_impact_per_user(
    readings: DataFrame, requests: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute what each user's requests would delete from an independent copy of the readings.

    Each time range is converted to row offsets: the number of readings before its start and before its end. With a
    user's ranges sorted by start, each contributes only the rows past the maximum end of the preceding ranges.
    """
    segment_index = _SegmentIndex(readings, requests)
    request_key = ["user_id", "asset_number", "request_id"]
    endpoints_df = segment_index.ranges().select(
        *request_key, explode(array("start", "end")).alias("_segment")
    )
    # Range endpoints have a null row count, so they sort before the segment with the same id.
    timeline_df = materialize(
        endpoints_df.unionByName(segment_index.sizes(), allowMissingColumns=True)
    )
    row_ranges_df = (
        with_running_aggregates(
            timeline_df,
            ["asset_number"],
            ["_segment", "_rows", "request_id"],
            before=sum_before(col("_rows")),
        )
        .filter(col("request_id").isNotNull())
        .groupBy(*request_key)
        .agg(F.min("before").alias("start"), F.max("before").alias("end"))
    )
    impact_df = (
        with_running_aggregates(
            row_ranges_df,
            ["user_id", "asset_number"],
            ["start", "request_id"],
            reached=max_before(col("end")),
        )
        .withColumn("rows", col("end") - greatest("start", "reached"))
        .filter(col("rows") > 0)
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("removed_rows"),
            countDistinct("asset_number").alias("touched_assets"),
        )
    )
    return (
        users.select("user_id")
        .join(
            requests.groupBy("user_id").agg(count("*").alias("request_count")),
            "user_id",
            "left",
        )
        .join(impact_df, "user_id", "left")
        .fillna(0)
        .withColumn(
            "remaining_rows", readings.agg(count("*")).scalar() - col("removed_rows")
        )
    )


class _SegmentIndex:
    """Maps any timestamp in the readings or requests to its segment.

    The index has one row per asset and day, holding that day's sorted distinct bounds (at most one per second)
    and the count of the asset's bounds on earlier days.
    """

    def __init__(self, readings: DataFrame, requests: DataFrame) -> None:
        is_empty_range = (col("from_ts") >= col("to_ts")).eqNullSafe(True)
        self._requests = requests.filter(
            col("asset_number").isNotNull() & ~is_empty_range
        )
        self._readings = readings.select("asset_number", "ts").dropna(
            subset="asset_number"
        )
        bounds_df = self._requests.select(
            "asset_number", explode(array("from_ts", "to_ts")).alias("ts")
        )
        reading_days_df = _with_day(self._readings).select(*_DAY_KEY).distinct()
        daily_bounds_df = (
            _with_day(bounds_df)
            .unionByName(reading_days_df, allowMissingColumns=True)
            .groupBy(*_DAY_KEY)
            .agg(sort_array(collect_set("ts")).alias("_bounds"))
        )
        daily_bounds_df = with_running_aggregates(
            daily_bounds_df,
            ["asset_number"],
            ["_day"],
            _earlier=sum_before(F.size("_bounds")),
        )
        self._index = SkewAwareLookup(daily_bounds_df, _DAY_KEY)
        self._most_bounds = (
            self._index.rows.agg(F.max(F.size("_bounds"))).first()[0] or 0
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add each row's segment id using an unrolled binary search over that day's bounds."""
        ts, position = col("ts"), col("_passed")
        search_df = self._index.join(_with_day(df), "left").withColumn(
            "_passed", lit(0)
        )
        for step in (2**bit for bit in reversed(range(self._most_bounds.bit_length()))):
            should_advance = get("_bounds", position + (step - 1)) <= ts
            search_df = search_df.withColumn(
                "_passed", position + when(should_advance, step).otherwise(0)
            )
        segment_id = when(ts.isNull(), _UNTIMED).otherwise(
            _FIRST_TIMED + col("_earlier") + position
        )
        return search_df.select(*df.columns, segment_id.alias("_segment"))

    def sizes(self) -> DataFrame:
        """Return the reading count for each non-empty segment."""
        return (
            self.locate(self._readings)
            .groupBy(*_SEGMENT_KEY)
            .agg(count("*").alias("_rows"))
        )

    def ranges(self) -> DataFrame:
        """Return the half-open segment range ``[start, end)`` covered by each request."""
        request_key = ["request_id", "user_id", "asset_number"]
        bounds_df = self._requests.select(
            *request_key, posexplode(array("from_ts", "to_ts")).alias("side", "ts")
        )
        start, end = (
            F.max(when((col("side") == side) & isnotnull("ts"), col("_segment")))
            for side in (0, 1)
        )
        unbounded_start = when(end.isNull(), _UNTIMED).otherwise(_FIRST_TIMED)
        return (
            self.locate(bounds_df)
            .groupBy(*request_key)
            .agg(
                coalesce(start, unbounded_start).alias("start"),
                coalesce(end, lit(_BEYOND)).alias("end"),
            )
        )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("_day", floor_div(col("ts"), SECONDS_PER_DAY))


def _first_covering_request(segments_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return the lowest ``request_id`` covering each segment, omitting uncovered segments.

    Uses dyadic decomposition: a segment range is the union of at most two aligned blocks of each size 1, 2, 4, ...,
    and a segment belongs to one block of each size. This turns the range join into an equi-join on blocks, with
    O(log n) rows per range and segment regardless of overlap. Segment ids start at 1, so blocks larger than a
    segment's id can be skipped.
    """
    level = col("level")

    def explode_levels(size: Column) -> Column:
        return explode(sequence(lit(0), length(F.bin(size)) - 1))

    def get_block_id(segment_id: Column) -> Column:
        return call_function("shiftright", segment_id, level)

    start_block = get_block_id(col("start") - 1) + 1
    end_block = get_block_id(col("end"))
    boundary_blocks = array(
        when(start_block % 2 == 1, start_block), when(end_block % 2 == 1, end_block - 1)
    )
    block_key = ["asset_number", "level", "block"]
    first_request_df = (
        ranges_df.withColumn("level", explode_levels(col("end") - col("start")))
        .filter(start_block < end_block)
        .withColumn("block", explode(boundary_blocks))
        .filter(col("block").isNotNull())
        .groupBy(*block_key)
        .agg(F.min("request_id").alias("request_id"))
    )
    segment_levels_df = segments_df.withColumn("level", explode_levels(col("_segment")))
    return (
        SkewAwareLookup(first_request_df, block_key)
        .join(segment_levels_df.withColumn("block", get_block_id(col("_segment"))))
        .groupBy(*segments_df.columns)
        .agg(F.min("request_id").alias("_first_request"))
    )
