"""Synthetic sensor feeds of any size, for demos and load tests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from eventlake.functions.clock import SECONDS_PER_HOUR, is_valid_epoch
from eventlake.functions.numbers import floor_div
from eventlake.session import get_shuffle_partitions

# Default asset numbers, and the note attached to every 13th event in an hour.
DEFAULT_ASSETS = range(15820, 15960)
NOTE_INTERVAL = 13
NOTE_TEXT = "Routine inspection logged, asset: "

_DOUBLE_BITS = 53

# Generate high-volume hours in slices of this many rows to spread the work across tasks.
_SLICE_ROWS = 10_000


def generate_readings(
    spark: SparkSession,
    start: datetime,
    hours: int,
    assets: range = DEFAULT_ASSETS,
    seed: int = 0,
) -> DataFrame:
    """Generate one reading per second from ``start``, with a uniformly sampled asset and a uniform value in [0, 1).

    Random values are hashes of the seed and timestamp. The output is therefore deterministic across partition
    counts and retries, and a shorter feed is a prefix of a longer one.
    """
    if start.tzinfo is None:
        raise ValueError("start needs a time zone")
    if hours < 0 or not assets:
        raise ValueError(
            "A feed needs at least one asset and no negative number of hours"
        )
    offset_seconds = col("id")
    ts = offset_seconds + int(start.timestamp())
    asset = (
        assets.start + assets.step * (_draw(seed, "asset", ts) % len(assets))
    ).cast("string")
    return spark.range(hours * SECONDS_PER_HOUR).select(
        _build_reading_columns(
            asset, ts, _draw(seed, "value", ts), offset_seconds % SECONDS_PER_HOUR
        )
    )


def generate_load_test_readings(
    readings: DataFrame, volume: int = 1, seed: int = 0
) -> DataFrame:
    """Generate ``volume`` times as many readings per asset and hour as the input, with synthetic content.

    The output reproduces the real load distribution, including skew across assets and hours. Readings with a
    null asset or an invalid timestamp are ignored.
    """
    if volume < 1:
        raise ValueError("volume must be at least 1")
    asset = col("asset_number")
    hour = col("hour")
    row_index = col("place")
    slices = (
        readings.filter(asset.isNotNull() & is_valid_epoch(col("ts")))
        .groupBy(asset, floor_div(col("ts"), SECONDS_PER_HOUR).alias("hour"))
        .agg((count("*") * volume - 1).alias("last"))
        .withColumn("first", explode(sequence(lit(0), "last", lit(_SLICE_ROWS))))
        # Set the partition count explicitly, or Spark would size partitions from the few rows before the final explode.
        .repartition(
            get_shuffle_partitions(readings.sparkSession), asset, hour, "first"
        )
    )
    row_indices = sequence("first", least("last", col("first") + (_SLICE_ROWS - 1)))
    ts = (
        hour * SECONDS_PER_HOUR
        + _draw(seed, "second", asset, hour, row_index) % SECONDS_PER_HOUR
    )
    reading_cols = _build_reading_columns(
        asset, ts, _draw(seed, "value", asset, hour, row_index), row_index
    )
    return slices.withColumn("place", explode(row_indices)).select(reading_cols)


def _draw(seed: int, salt: str, *row_key: Column) -> Column:
    """Hash the inputs to a uniform 53-bit integer, which a double can represent exactly."""
    return shiftrightunsigned(
        xxhash64(lit(seed), lit(salt), *row_key), 64 - _DOUBLE_BITS
    )


def _build_reading_columns(
    asset: Column, ts: Column, value_hash: Column, index_in_hour: Column
) -> list[Column]:
    return [
        asset.alias("asset_number"),
        ts.alias("ts"),
        (value_hash / 2**_DOUBLE_BITS).alias("sensor_value"),
        when(index_in_hour % NOTE_INTERVAL == 0, concat(lit(NOTE_TEXT), asset)).alias(
            "description"
        ),
    ]
