"""Skew-aware many-to-one lookup joins, such as joining readings to per-asset statistics."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from eventlake.session import get_broadcast_limit, get_shuffle_partitions
from eventlake.storage.scratch import materialize

# A key is hot if it has more than this fraction of the rows. Hot key detection returns at most 1 / fraction keys.
HOT_KEY_FRACTION = 0.002

_FIELD_BYTES = 16


class SkewAwareLookup:
    """A materialized lookup table with one row per key, for joining to skewed data.

    If its estimated size is within the broadcast limit, it is broadcast and the fact side is not shuffled.
    Otherwise a sort-merge join is used, with each hot key salted across all shuffle partitions. The join is
    null-safe, and null keys are always treated as hot.

    ``weight`` optionally names a column with the number of fact rows per key. If given, hot keys are derived from
    it; otherwise detecting them takes a pass over the fact side. A key missing from the lookup table can also be
    hot, so for a table with only some of the keys, pass ``sizes`` with the ``keys`` and ``weight`` of all of them.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        sizes: DataFrame | None = None,
    ) -> None:
        self.rows = materialize(rows)
        self.keys = list(keys)
        self._weight = weight
        self._sizes = self.rows if sizes is None else sizes
        self.count, size_bytes = self.rows.agg(
            count("*"), F.sum(_estimate_row_bytes(self.rows))
        ).first()
        self._fits_broadcast = (size_bytes or 0) <= get_broadcast_limit(
            rows.sparkSession
        )

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` (the left side) to this table. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'."""
        facts, lookup_df, join_keys = (
            (facts, self.rows, self.keys) if self._fits_broadcast else self._salt(facts)
        )
        aliases = {key: f"_lookup_{key}" for key in join_keys}
        lookup_df = lookup_df.withColumnsRenamed(aliases)
        join_conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
        ]
        joined = facts.join(
            broadcast(lookup_df) if self._fits_broadcast else lookup_df.hint("merge"),
            join_conditions,
            how,
        )
        return joined.drop("_salt", *aliases.values())

    @cached_property
    def _heaviest_hashes(self) -> list[int]:
        total_weight = self._sizes.agg(zeroifnull(F.sum(self._weight))).first()[0]
        hot_keys = self._sizes.filter(
            col(self._weight) > HOT_KEY_FRACTION * total_weight
        )
        return [row[0] for row in hot_keys.select(xxhash64(*self.keys)).collect()]

    def _salt(self, facts: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
        key_hash = xxhash64(*self.keys)
        if self._weight:
            hot_hashes = self._heaviest_hashes
        else:
            hot_hashes = (
                facts.select(key_hash.alias("key_hash"))
                .freqItems(["key_hash"], HOT_KEY_FRACTION)
                .first()[0]
            )
        is_hot = key_hash.isin(xxhash64(lit(None)), *hot_hashes)
        num_salts = when(is_hot, get_shuffle_partitions(facts.sparkSession)).otherwise(
            1
        )
        # Salt by input partition ID: it is stable across task retries and distributes even identical rows.
        salt = pmod(spark_partition_id(), num_salts)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        return (
            facts.withColumn("_salt", salt),
            self.rows.withColumn("_salt", all_salts),
            [*self.keys, "_salt"],
        )


def _estimate_row_bytes(df: DataFrame) -> Column:
    size_bytes = lit(_FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            size_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size_bytes
