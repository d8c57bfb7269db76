"""Hamming-distance similarity join on 64-bit values, using anchor points.

See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014). The anchors
are the codewords of a covering code. Each value is assigned to the anchor that covers it (its home anchor) and probes
all anchors within the covering radius plus the threshold, which include the home anchors of all its neighbours.

The code is the perfect Hamming code of length 31 and radius 1, applied to each half of a value. Values within
four bits differ in at most one bit of the low half or two of the high half, which limits the probes to 172 of
2^27 anchors. Half of those are skipped, because in each pair only the value with the lower home anchor needs to probe.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from eventlake.llm.batches import batch_slices
from eventlake.llm.links import reduce_to_star_edges
from eventlake.session import get_shuffle_partitions
from eventlake.skew.lookup import SkewAwareLookup

CODE_BITS = 31
COVERING_RADIUS = 1
MAX_DISTANCE = 6

_COMPARISONS_PER_BATCH = 500_000


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, cell_size: int = 512
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    ``nodes`` must have distinct longs in ``node``. Values at a skewed anchor are salted into cells of about
    ``cell_size``, which are spread across tasks. Probe rows are streamed against each cell and never collected.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The distance must lie between 0 and {MAX_DISTANCE}, not {max_distance}"
        )
    anchor_masks = _build_anchor_masks(nodes.sparkSession, max_distance)
    home_anchors = _assign_anchors(
        nodes, anchor_masks.filter(col("step") == col("step_home"))
    )
    # Repartition for parallelism: few tasks would read this small input, and each row fans out into many probes.
    probes = _assign_anchors(
        nodes.repartition(get_shuffle_partitions(nodes.sparkSession), "node"),
        anchor_masks,
    )

    anchor_sizes = home_anchors.groupBy("anchor").agg(count("*").alias("size"))
    skewed_anchors = SkewAwareLookup(
        anchor_sizes.filter(col("size") > cell_size), ["anchor"], weight="size"
    )
    cell_count = coalesce(ceil(col("size") / cell_size), lit(1))
    first_cell = shiftleft("anchor", CODE_BITS)
    cells = (
        skewed_anchors.join(home_anchors, "left")
        .groupBy((first_cell + pmod(xxhash64("node"), cell_count)).alias("cell"))
        .agg(collect_list("node").alias("residents"))
    )
    cell_probes = skewed_anchors.join(probes, "left").select(
        "node", explode(sequence(first_cell, first_cell + cell_count - 1)).alias("cell")
    )
    candidates = (
        cell_probes.join(cells, "cell")
        .filter(col("residents") != array("node"))
        .select("node", "residents")
    )
    return candidates.mapInArrow(
        partial(_compare_candidates, max_distance), "node long, other long"
    )


def _build_anchor_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build the XOR masks for all anchors within the probe radius, per half and syndrome (under 42,000 rows)."""
    rows = []
    for half, threshold in enumerate([(max_distance - 1) // 2, max_distance // 2]):
        for num_flips in range(
            COVERING_RADIUS + threshold + 1 if threshold >= 0 else 0
        ):
            for bits in combinations(range(CODE_BITS), num_flips):
                syndrome = reduce(xor, (bit + 1 for bit in bits), 0)
                rows.append(
                    (
                        half,
                        syndrome,
                        sum(1 << bit for bit in bits),
                        (1 << syndrome) >> 1,
                    )
                )
    columns = [pa.array(column) for column in zip(*rows, strict=True)]
    return spark.createDataFrame(
        pa.table(columns, names=["half", "syndrome", "step", "step_home"])
    )


def _assign_anchors(nodes: DataFrame, anchor_masks: DataFrame) -> DataFrame:
    """Pair each node with the anchors given by ``anchor_masks``, skipping those below its home anchor."""
    halves = array(
        *(
            shiftrightunsigned("node", shift).bitwiseAND(2**CODE_BITS - 1)
            for shift in (0, 32)
        )
    )
    word = col("word")
    anchor = word.bitwiseXOR(col("step"))
    return (
        nodes.select("node", posexplode(halves).alias("half", "word"))
        .withColumn("syndrome", _syndrome(word))
        .join(broadcast(anchor_masks), ["half", "syndrome"])
        .filter(anchor >= word.bitwiseXOR(col("step_home")))
        .select("node", (anchor * 2 + col("half")).alias("anchor"))
    )


def _syndrome(word: Column) -> Column:
    """Return the Hamming syndrome: the 1-based position of the bit to flip to get a codeword, or 0 for a codeword."""
    parity_checks = range(CODE_BITS.bit_length())
    masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check & 1)
        for check in parity_checks
    ]
    return reduce(
        add,
        (
            bit_count(word.bitwiseAND(masks[check])) % 2 * 2**check
            for check in parity_checks
        ),
    )


def _compare_candidates(
    max_distance: int, meetings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in meetings:
        cell_sizes = batch["residents"].value_lengths().to_numpy()
        for chunk in batch_slices(cell_sizes, _COMPARISONS_PER_BATCH):
            probes = np.repeat(batch["node"][chunk].to_numpy(), cell_sizes[chunk])
            candidates = batch["residents"][chunk].flatten().to_numpy()
            is_match = (
                np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
            )
            yield pa.record_batch(
                list(reduce_to_star_edges(probes[is_match], candidates[is_match])),
                names=["node", "other"],
            )
