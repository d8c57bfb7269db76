"""Sort-based exact deduplication, using only DataFrame operations.

The corpus is range-partitioned on sampled bounds. Spark's external sort makes equal texts adjacent within a range,
and each text is compared in full with the previous one, so hash collisions cannot cause false matches.

Range bounds are short sort keys: a text prefix, the text's hash, and a tie-breaker. The hash separates texts with a
common prefix, and the tie-breaker lets a large duplicate group span multiple ranges. The group's first row in each
range then goes through a second, small sort that merges the partial results.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    first,
    lag,
    lit,
    lower,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    spark_partition_id,
    struct,
    substring,
    trim,
    unhex,
    when,
    xxhash64,
)

from eventlake.session import get_shuffle_partitions
from eventlake.storage.scratch import materialize_as_parquet

Keep = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

SAMPLES_PER_RANGE = 40

_PREFIX_BYTES = 16
_CONTENT_KEY_BYTES = _PREFIX_BYTES + 8
_SORT_KEY_BYTES = _CONTENT_KEY_BYTES + 8


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def ignore_case_and_spacing(text: Column) -> Column:
    """Lowercase the text, collapse repeated whitespace and trim it."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def group_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    normalise: Normaliser = unchanged,
    keep: Keep = "smallest",
) -> DataFrame:
    """Group documents by normalised text and mark the one with the smallest or largest key as kept.

    Returns one row per input row: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Null text is
    treated as empty. Exactly one row per group is kept, even among identical rows; null keys rank last.
    """
    content = normalise(coalesce(text, lit("")))
    content_df = docs.select(col(key).alias("id"), content.alias("content"))
    digest = sha2("content", 256).alias("text_sha256")
    return _group_by_content(content_df, keep, digest).select(
        col("id").alias(key), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    normalise: Normaliser = unchanged,
    keep: Keep = "smallest",
) -> DataFrame:
    """Return the rows that `group_exact_duplicates` keeps, unchanged. Full rows are sorted to avoid a join back."""
    content = normalise(coalesce(text, lit("")))
    # Shuffle only one copy of a text that is already normalised.
    is_normalised = content.eqNullSafe(col(text))
    content_df = docs.select(
        col(key).alias("id"),
        content.alias("content"),
        is_normalised.alias("is_normal"),
        struct("*").withField(text, when(~is_normalised, col(text))).alias("row"),
    )
    original_row = when(
        col("is_normal"), col("row").withField(text, col("content"))
    ).otherwise(col("row"))
    return (
        _group_by_content(
            content_df, keep, when(col("leads"), original_row).alias("row")
        )
        .filter("kept")
        .select("row.*")
    )


def _group_by_content(df: DataFrame, keep: Keep, payload: Column) -> DataFrame:
    """Sort rows by ``content`` and return ``id``, ``keep_id``, ``group_size``, ``kept`` and the payload column."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"Keep the 'smallest' or the 'largest' key, not {keep!r}")
    id_order = asc_nulls_last("id") if keep == "smallest" else desc_nulls_last("id")
    runs = materialize_as_parquet(
        _number_sorted_runs(_partition_by_range(df), id_order, payload)
    )

    group_window = Window.partitionBy("border_content").orderBy(id_order, "range")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_runs = runs.filter(col("border_content").isNotNull()).select(
        "range",
        "run",
        first("id").over(unbounded_window).alias("winner"),
        F.sum("run_size").over(unbounded_window).alias("total"),
        (row_number().over(group_window) == 1).alias("wins"),
    )
    # Only the runs at a range's two bounds can extend into another range, so this broadcasts two rows per range.
    return runs.join(broadcast(boundary_runs), ["range", "run"], "left").withColumns(
        {
            "keep_id": coalesce("winner", "run_leader"),
            "group_size": coalesce("total", "run_size"),
            "kept": col("leads") & coalesce("wins", lit(True)),
        }
    )


def _number_sorted_runs(
    partitioned_df: DataFrame, id_order: Column, payload: Column
) -> DataFrame:
    """Number the runs of equal texts in each range. Only the first row of a boundary run retains its text."""
    content_window = Window.partitionBy("range").orderBy("content", id_order)
    position_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    return (
        partitioned_df.withColumns(
            {
                "leads": ~col("content").eqNullSafe(
                    lag("content").over(content_window)
                ),
                "place": row_number().over(content_window),
            }
        )
        .withColumn(
            "border_content", when(col("leads") & col("at_border"), col("content"))
        )
        .select("id", "range", "place", "leads", "border_content", payload)
        .withColumn("run", count_if("leads").over(position_window))
        .withColumns(
            {
                "run_leader": F.max(when(col("leads"), col("id"))).over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
        .drop("place")
    )


def _partition_by_range(df: DataFrame) -> DataFrame:
    """Partition rows by ``range`` and flag those whose content key matches a range bound."""
    keyed_df = df.withColumn("sort_key", _sort_key())
    bounds = _sample_range_bounds(df)
    packed_bounds = lit(b"".join(bounds))

    def get_bound_prefix(index: Column, width: int) -> Column:
        """Return the first ``width`` bytes of the bound at the 1-based ``index``, or null if there is none."""
        start = ((index - 1) * _SORT_KEY_BYTES + 1).cast("int")
        return when(
            index.between(1, len(bounds)), substring(packed_bounds, start, width)
        )

    def bisect(index: Column, step: Column) -> Column:
        return when(
            get_bound_prefix(index + step, _SORT_KEY_BYTES) <= col("sort_key"),
            index + step,
        ).otherwise(index)

    steps = lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])
    content_key = substring("sort_key", 1, _CONTENT_KEY_BYTES)
    lower_bound, upper_bound = (
        get_bound_prefix(col("range") + offset, _CONTENT_KEY_BYTES) for offset in (0, 1)
    )
    return (
        keyed_df.withColumn("range", aggregate(steps, lit(0), bisect))
        .withColumn(
            "at_border",
            content_key.eqNullSafe(lower_bound) | content_key.eqNullSafe(upper_bound),
        )
        .drop("sort_key")
        .repartitionById(len(bounds) + 1, "range")
    )


def _sample_range_bounds(df: DataFrame) -> list[bytes]:
    """Sample bounds for one range per shuffle partition. They affect partition balance, never the result."""
    num_ranges = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_RANGE * num_ranges / max(df.count(), 1))
    sampled_keys = sorted(
        bytes(row[0])
        for row in df.sample(fraction, seed=0).select(_sort_key()).collect()
    )
    return sampled_keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def _sort_key() -> Column:
    def long_to_bytes(value: Column) -> Column:
        return unhex(lpad(F.hex(value), 16, "0"))

    prefix = rpad(
        substring("content", 1, _PREFIX_BYTES).cast("binary"), _PREFIX_BYTES, lit(b"\0")
    )
    # Salt with the input partition id: it is stable across task retries and spreads even identical rows.
    tie_breaker = xxhash64("id", spark_partition_id())
    return concat(
        prefix, long_to_bytes(xxhash64("content")), long_to_bytes(tie_breaker)
    )
