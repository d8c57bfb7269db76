"""Pack document chunks into training sequences with little padding.

Only the length histogram is collected to the driver, where the packing patterns are planned. Each chunk's sequence
and offset are then computed from its rank among chunks of the same length. Ranking does not shuffle token ids.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eventlake.llm.packing_plan import PackingPattern, plan_sequences
from eventlake.llm.tokenizing import ID_BYTES
from eventlake.skew.running import sum_before, with_running_aggregates
from eventlake.storage.scratch import materialize_as_parquet

_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "size",
        "first_rank",
        "stop_rank",
        "first_sequence",
        "first_offset",
        "abreast",
    )
)


def pack_sequences(
    chunks_df: DataFrame, window: int, *, length: str = "length", depth: int = 3
) -> DataFrame:
    """Assign a zero-based ``sequence_id`` and an ``offset`` to each chunk, overwriting those columns if present.

    Chunks in a sequence are contiguous from offset 0 and total at most ``window`` tokens. Chunks are never split,
    and duplicate rows are placed separately. Raises ValueError if a length is null, below 1 or above ``window``.
    """
    indexed_df = materialize_as_parquet(
        chunks_df.select(
            struct("*").alias("piece"),
            col(length).alias("size"),
            xxhash64("*").alias("lot"),
        ).withColumn("number", monotonically_increasing_id())
    )
    valid_size = when(col("size").between(1, window), col("size")).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for size, count in indexed_df.groupBy(valid_size).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")

    # Safe to broadcast: each length starts only a few patterns, so the slot count depends only on the window size.
    slots_df = chunks_df.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, depth))
    )
    assignments_df = (
        with_running_aggregates(
            indexed_df.drop("piece"),
            ["size"],
            ["lot", "number"],
            rank=sum_before(lit(1)),
        )
        .join(broadcast(slots_df), "size")
        .filter("first_rank <= rank AND rank < stop_rank")
        .selectExpr(
            "number",
            "first_sequence + (rank - first_rank) div abreast AS sequence_id",
            "first_offset + (rank - first_rank) % abreast * size AS offset",
        )
    )
    packed_chunk = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        indexed_df.join(assignments_df, "number")
        .select(packed_chunk.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed_df: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into one row per sequence, with ``lengths`` for attention masks.

    Sequences are padded to ``window``, unless their token count is a power of two and thus already a usable size.
    """
    padded_size = when(bit_count("tokens") == 1, col("tokens")).otherwise(window)
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("tokens"),
            sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            col("pieces.length").alias("lengths"),
            (padded_size - col("tokens")).alias("padding"),
            rpad(
                ids,
                (padded_size * ID_BYTES).cast("int"),
                lit(pad_id.to_bytes(ID_BYTES, "little")),
            ).alias("ids"),
        )
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Assign a rank range to each (pattern, length) pair. ``abreast`` is the number of such chunks per sequence."""
    slots = []
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for size, chunk_count in Counter(lengths).items():
            values = (
                size,
                next_rank[size],
                next_rank[size] + chunk_count * repeats,
                sequence_id,
                offset,
                chunk_count,
            )
            slots.append(dict(zip(_SLOT_SCHEMA.names, values, strict=True)))
            next_rank[size] += chunk_count * repeats
            offset += chunk_count * size
        sequence_id += repeats
    return pa.Table.from_pylist(slots, _SLOT_SCHEMA)
