"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) implemented with aggregations and joins.

A byte is encoded as eight bits. Each of the 255 bit prefixes has a tree that branches on the preceding bytes, most
recent first. A node holds a Krichevsky-Trofimov estimate of the bits observed in its context and averages it with
the product of its children. This gives a mixture over all prunings of the tree, at all depths, weighted by fit.

A *gram* is a long with a byte in its lowest eight bits and the preceding bytes in the higher bits. A node has at most
256 children, so group sizes do not grow with the corpus, and the tree stays distributed.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    lit,
    ln,
    log1p,
    log2,
    sequence,
    when,
)

from eventlake.storage.scratch import materialize

MAX_DEPTH = 6

# Broadcast depths 0 and 1: they have at most 255 and 65,280 nodes, and every bit is joined against them.
_BROADCAST_DEPTH = 1


@dataclass(frozen=True)
class ContextTree:
    """One DataFrame per depth from 0: ``node``, ``zeros``, ``ones`` and ``trust`` (weight of the node's estimate)."""

    levels: list[DataFrame]

    @classmethod
    def fit(cls, gram_counts: DataFrame, depth: int) -> "ContextTree":
        """Fit the tree bottom-up from the ``count`` of each ``gram``, using ``depth`` bytes of context."""
        if not 0 <= depth <= MAX_DEPTH:
            raise ValueError(
                f"The depth must lie between 0 and {MAX_DEPTH}, not {depth}"
            )
        nodes = _explode_bits(gram_counts.filter(col("count") > 0)).select(
            "node",
            ((1 - col("bit")) * col("count")).alias("zeros"),
            (col("bit") * col("count")).alias("ones"),
            lit(None).cast("double").alias("weighted"),
        )
        log_kt = col("own")
        log_children = col("children")
        log_mixture = (
            greatest(log_kt, log_children)
            + log1p(exp(-F.abs(log_kt - log_children)))
            - math.log(2)
        )
        levels = []
        for level in range(depth, -1, -1):
            nodes = materialize(
                nodes.groupBy(_ancestor(level).alias("node"))
                .agg(
                    F.sum("zeros").alias("zeros"),
                    F.sum("ones").alias("ones"),
                    F.sum("weighted").alias("children"),
                )
                .withColumn("own", _kt_log_probability(col("zeros"), col("ones")))
                .select(
                    "node",
                    "zeros",
                    "ones",
                    coalesce(log_mixture, log_kt).alias("weighted"),
                    coalesce(1 / (1 + exp(log_children - log_kt)), lit(1.0)).alias(
                        "trust"
                    ),
                )
            )
            levels.insert(0, nodes.drop("weighted"))
        return cls(levels)

    def code_lengths(self, grams: DataFrame) -> DataFrame:
        """Return the code length (``bits``) of the last byte of each distinct ``gram``, given its context.

        Scoring does not update the tree. Below the deepest observed context, both bit values are equally likely,
        so every code length is finite and the probabilities of the 256 byte values sum to 1.
        """
        bits_df = _explode_bits(grams.select("gram")).withColumn("chance", lit(0.5))
        for level, nodes in reversed(list(enumerate(self.levels))):
            observed_count = when(col("bit") == 1, col("ones")).otherwise(col("zeros"))
            kt_estimate = (observed_count + 0.5) / (col("zeros") + col("ones") + 1)
            mixture_prob = col("trust") * kt_estimate + (1 - col("trust")) * col(
                "chance"
            )
            bits_df = (
                bits_df.withColumn("node", _ancestor(level))
                .join(
                    broadcast(nodes) if level <= _BROADCAST_DEPTH else nodes,
                    "node",
                    "left",
                )
                .select(
                    "gram",
                    "node",
                    "bit",
                    coalesce(mixture_prob, "chance").alias("chance"),
                )
            )
        return bits_df.groupBy("gram").agg((-F.sum(log2("chance"))).alias("bits"))


def _explode_bits(grams: DataFrame) -> DataFrame:
    """Explode each gram into one row per ``bit`` of its last byte, with the leaf ``node`` (context and bit prefix)."""
    byte_with_sentinel = "((gram & 255) | 256)"
    return grams.withColumn("shift", explode(sequence(lit(0), lit(7)))).withColumns(
        {
            "bit": expr("shiftright(gram, shift) & 1"),
            "node": expr(
                f"(gram & ~255L) | shiftright({byte_with_sentinel}, shift + 1)"
            ),
        }
    )


def _ancestor(level: int) -> Column:
    return col("node").bitwiseAND(256 ** (level + 1) - 1)


def _kt_log_probability(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of a bit string with the given counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma, which Spark lacks, using Stirling's series at x + 8, where it is accurate to 1e-10."""
    z = x + 8
    series = (z - 0.5) * ln(z) - z + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return (
        series
        + math.log(2 * math.pi) / 2
        - ln(math.prod((x + offset for offset in range(1, 8)), start=x))
    )
