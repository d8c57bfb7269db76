"""Exact medians for groups of any size.

Spark's ``median`` keeps a count for every distinct value of a group in one task's memory. Clamping the values
to bounds around the median preserves the median while reducing cardinality. For large groups, these bounds are
first derived from quantile sketches, whose error guarantee ensures that the median lies between them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from eventlake.session import get_group_size_limit
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.skew.running import sum_after, sum_before, with_running_aggregates
from eventlake.storage.scratch import materialize

_NUM_QUANTILES = 1_000
_SKETCH_ACCURACY = 4 * _NUM_QUANTILES

# Narrowed bounds span at most four quantile intervals, and the sketch error adds less than one more.
_SHRINK_FACTOR = _NUM_QUANTILES // 5


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Return ``keys``, ``value_count`` and the exact ``median`` of ``value_col`` for each group.

    Values must be finite. For an even count, the median is the mean of the two middle values. Passing
    precomputed group ``sizes`` (``keys`` and ``value_count``) saves one pass.
    """
    max_group_size = get_group_size_limit(df.sparkSession)
    values = df.select(*keys, col(value_col).cast("double").alias("_value"))
    if sizes is None:
        sizes = values.groupBy(*keys).agg(F.count("*").alias("value_count"))
    large_groups = sizes.filter(col("value_count") > max_group_size).select(
        *keys, "value_count"
    )
    initial_bounds = large_groups.withColumns(
        {"_low": lit(-math.inf), "_high": lit(math.inf)}
    )
    bounds = SkewAwareLookup(initial_bounds, keys, weight="value_count")
    if bounds.count:
        max_values_in_bounds = bounds.rows.agg(F.max("value_count")).first()[0]
        while max_values_in_bounds > max_group_size:
            bounds = SkewAwareLookup(
                _narrow_median_bounds(bounds.join(values), keys),
                keys,
                weight="value_count",
            )
            max_values_in_bounds //= _SHRINK_FACTOR
        values = bounds.join(values, "left").withColumn(
            "_value", least(greatest("_value", "_low"), "_high")
        )
    return values.groupBy(*keys).agg(
        F.count("*").alias("value_count"), median("_value").alias("median")
    )


def weighted_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute medians like `exact_medians`, treating ``weight_col`` as the frequency of each row's value."""
    counts = df.groupBy(struct(*keys).alias("group"), value_col).agg(
        F.sum(weight_col).alias("count")
    )
    count = col("count")
    ranked = with_running_aggregates(
        materialize(counts),
        ["group"],
        [value_col],
        below=sum_before(count),
        above=sum_after(count),
    )
    return (
        ranked.filter(F.abs(col("below") - col("above")) <= count)
        .groupBy("group")
        .agg(
            F.max(col("below") + count + col("above")).alias("value_count"),
            avg(value_col).alias("median"),
        )
        .select("group.*", "value_count", "median")
    )


def _narrow_median_bounds(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate quantiles within each group's bounds, and narrow the bounds to those around the median rank."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    value_in_bounds = when((value > low) & (value < high), value)
    probabilities = expr(
        f"array({', '.join(f'{i / _NUM_QUANTILES}D' for i in range(_NUM_QUANTILES + 1))})"
    )
    sketches = values.groupBy(*keys, low, high).agg(
        F.count("*").alias("value_count"),
        count_if(value <= low).alias("below"),
        F.count(value_in_bounds).alias("inside"),
        percentile_approx(value_in_bounds, probabilities, _SKETCH_ACCURACY).alias(
            "cuts"
        ),
    )
    median_rank = (col("value_count") + 1) / 2 - col("below")
    lower_index = floor(try_divide(floor(median_rank) * _NUM_QUANTILES, "inside")) - 1
    upper_index = ceil(try_divide(ceil(median_rank) * _NUM_QUANTILES, "inside")) + 1
    new_low = get(
        "cuts",
        when(lower_index >= 0, least(lower_index, lit(_NUM_QUANTILES))).cast("int"),
    )
    new_high = get(
        "cuts",
        when(upper_index <= _NUM_QUANTILES, greatest(upper_index, lit(0))).cast("int"),
    )
    bounds = coalesce(new_low, low).alias("_low"), coalesce(new_high, high).alias(
        "_high"
    )
    return sketches.select(*keys, "value_count", *bounds)
