"""Exact-size stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    isnull,
    lit,
    pmod,
    row_number,
    sqrt,
    xxhash64,
    zeroifnull,
)

from eventlake.functions.numbers import floor_div
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize_as_parquet


def stratified_sample(
    df: DataFrame, strata: Sequence[str], downsample_factor: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly ``ceil(n / downsample_factor)`` of each stratum's n distinct rows.

    A seeded hash of each row's values assigns it to one of sqrt(n) buckets and orders it within that bucket, so
    the sample is independent of input order and partitioning. Whole buckets are selected up to the cutoff bucket,
    where the quota is reached. Only the cutoff bucket is sorted.
    """
    if downsample_factor < 1:
        raise ValueError("one_in must be at least 1")
    # xxhash64 skips nulls, so include null flags to distinguish (1, null) from (null, 1).
    row_hash = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
    population = materialize_as_parquet(df.distinct().withColumn("_draw", row_hash))
    quotas = population.groupBy(*strata).agg(
        floor_div(count("*") + (downsample_factor - 1), downsample_factor).alias(
            "_quota"
        ),
        ceil(sqrt(count("*"))).alias("_lots"),
    )
    bucketed = (
        SkewAwareLookup(quotas, strata)
        .join(population)
        .withColumn("_lot", pmod("_draw", "_lots"))
    )
    with_cutoffs = SkewAwareLookup(_find_cutoff_buckets(bucketed, strata), strata).join(
        bucketed
    )

    full_bucket_rows = with_cutoffs.filter(col("_lot") < col("_cut_lot"))
    rank = row_number().over(Window.partitionBy(*strata).orderBy("_draw", *df.columns))
    cutoff_bucket_rows = with_cutoffs.filter(col("_lot") == col("_cut_lot")).withColumn(
        "_place", rank
    )
    cutoff_sample = cutoff_bucket_rows.filter(col("_place") <= col("_still_wanted"))
    return full_bucket_rows.select(*df.columns).unionByName(
        cutoff_sample.select(*df.columns)
    )


def _find_cutoff_buckets(bucketed: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Find the bucket where each stratum reaches its quota, and the number of rows to sample from it."""
    preceding_buckets = (
        Window.partitionBy(*strata)
        .orderBy("_lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed.groupBy(*strata, "_quota", "_lot")
        .agg(count("*").alias("_size"))
        .withColumn(
            "_still_wanted",
            col("_quota") - zeroifnull(F.sum("_size").over(preceding_buckets)),
        )
        .filter(col("_still_wanted").between(1, col("_size")))
        .select(*strata, col("_lot").alias("_cut_lot"), "_still_wanted")
    )
