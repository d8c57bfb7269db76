"""Temperature-based sampling of a corpus's sources, using only DataFrame operations.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the natural distribution and 0 weights all
sources equally. Its token budget is then sampled in epochs. Each epoch iterates over the source's document blocks in
a new random order, and the last epoch stops once the budget is exhausted.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from eventlake.skew.lookup import SkewAwareLookup
from eventlake.skew.running import sum_before, with_running_aggregates
from eventlake.storage.scratch import materialize, materialize_as_parquet

# The default target entropy is interpolated by this factor from the natural entropy towards the uniform entropy.
DEFAULT_FLATTENING = 0.75

# Each Spark job evaluates every candidate exponent for seven bisection steps; three jobs bring the error below 1e-6.
_BISECTION_STEPS_PER_JOB = 7
_BISECTION_JOBS = 3
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a training data mixture.

    ``target_entropy`` is the entropy of the source weights, in bits. ``max_epochs`` caps how often a source is
    repeated and takes precedence over it. ``budget`` is the number of tokens to sample, by default the corpus size.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 65_536
    seed: int = 0


def estimate_token_count(text: Column) -> Column:
    """Cheaply estimate tokens as words split on ASCII whitespace, plus one for EOS. Null is treated as empty."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))) + 1


def compute_source_weights(
    source_totals: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget``, given one row per source with a positive ``tokens`` count.

    Uses the largest exponent in [0, 1] that reaches the target entropy, increased as needed to respect
    ``max_epochs``. Raises ``ValueError`` if even the natural distribution cannot fill the budget within that limit.
    """
    total_tokens, min_tokens = source_totals.agg(
        F.sum("tokens"), F.min("tokens")
    ).first()
    if total_tokens is None:
        return source_totals.withColumns(
            {"exponent": lit(1.0), "weight": lit(0.0), "budget": lit(0).cast("long")}
        )
    budget = total_tokens if config.budget is None else config.budget
    if not 0 <= budget <= config.max_epochs * total_tokens:
        raise ValueError(
            f"{config.max_epochs} epochs of {total_tokens} tokens cannot give a budget of {budget}"
        )
    share_counts = materialize(
        source_totals.groupBy((col("tokens") / total_tokens).alias("share")).agg(
            count("*").alias("sources")
        )
    )
    target_entropy = config.target_entropy
    if target_entropy is None:
        (_, uniform_entropy), (_, natural_entropy) = _scales_and_entropies(
            share_counts, [0.0, 1.0]
        )
        target_entropy = natural_entropy + DEFAULT_FLATTENING * (
            uniform_entropy - natural_entropy
        )

    def is_too_uniform(exponents: list[float]) -> list[bool]:
        return [
            entropy > target_entropy + _TOLERANCE
            or (min_tokens / total_tokens) ** exponent / scale * budget / min_tokens
            > config.max_epochs + _TOLERANCE
            for exponent, (scale, entropy) in zip(
                exponents, _scales_and_entropies(share_counts, exponents), strict=True
            )
        ]

    exponent = _bisect(is_too_uniform)
    [(scale, _)] = _scales_and_entropies(share_counts, [exponent])
    weight = F.pow(col("tokens") / total_tokens, exponent) / scale
    return source_totals.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
    )


def _scales_and_entropies(
    share_counts: DataFrame, exponents: list[float]
) -> list[tuple[float, float]]:
    """Return the normalising constant and the entropy of the source weights for each exponent."""
    candidates = from_json(lit(str(exponents)), "array<double>")
    raw_weight = F.pow("share", "exponent")
    scale = F.sum(col("sources") * raw_weight)
    entropy = (
        log2(scale) - F.sum(col("sources") * raw_weight * log2(raw_weight)) / scale
    )
    results = (
        share_counts.select("*", posexplode(candidates).alias("trial", "exponent"))
        .groupBy("trial")
        .agg(scale, entropy)
    )
    return [(scale, entropy) for _, scale, entropy in sorted(results.collect())]


def _bisect(is_too_low: Callable[[list[float]], list[bool]]) -> float:
    """Return the smallest value in [0, 1] for which ``is_too_low`` is false, or 1 if there is none."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_JOBS):
        num_intervals = 2**_BISECTION_STEPS_PER_JOB
        candidates = [
            low + (high - low) * i / num_intervals for i in range(num_intervals + 1)
        ]
        first_valid = [*is_too_low(candidates[:-1]), False].index(False)
        if first_valid == 0:
            return low
        low, high = candidates[first_valid - 1], candidates[first_valid]
    return high


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    *,
    key: str = "doc_id",
    source: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Sample documents so that each source gets its weighted share of the token budget, to within half a document.

    Returns one row per sample: ``doc`` (the input row as a struct, to avoid column name collisions), ``epoch``,
    ``block``, ``position``, and the source's ``weight`` and ``exponent``. Sorting by ``position``, which ranges from
    0 to 1, yields each source's block permutations and interleaves the sources. The documents are not shuffled.

    ``tokens`` defaults to `estimate_token_count` of ``text``; nulls and values below 1 count as 1. Null is treated
    as its own source. Rows with the same source and key, including a null key, are sampled together. The result
    depends only on the rows and the seed, not on row order or partitioning.
    """
    tokens = estimate_token_count(col("text")) if tokens is None else tokens
    hashed_docs = docs.select(
        struct("*").alias("doc"),
        struct(col(source).alias("name")).alias("source"),
        xxhash64(key, lit(config.seed)).alias("lot"),
        greatest(tokens.cast("long"), lit(1)).alias("size"),
    )
    doc_metadata = materialize_as_parquet(hashed_docs.drop("doc"))
    source_totals = doc_metadata.groupBy("source").agg(
        F.sum("size").alias("tokens"), count("*").alias("docs")
    )
    source_budgets = compute_source_weights(
        materialize(source_totals), config
    ).withColumns(
        {
            "blocks": ceil(col("tokens") / config.block_tokens),
            "last_epoch": expr("budget div tokens"),
            "rest": col("budget") % col("tokens"),
        }
    )
    block_id = pmod("lot", "blocks")

    def get_block_sort_key(epoch_col: str) -> Column:
        """Return a block's sort key in an epoch's permutation, as a hash between -2^63 and 2^63."""
        return xxhash64("source", "block", epoch_col, lit(config.seed))

    last_epoch_candidates = (
        SkewAwareLookup(source_budgets, ["source"], weight="docs")
        .join(doc_metadata)
        .withColumn("block", block_id)
    )
    cutoffs = _find_sampling_cutoffs(
        last_epoch_candidates.withColumn("turn", get_block_sort_key("last_epoch"))
    )
    sampling_plan = SkewAwareLookup(
        source_budgets.join(cutoffs, "source", "left"), ["source"], weight="docs"
    )
    elapsed_epochs = col("epoch") + col("turn") / 2.0**64 + 0.5
    total_epochs = col("last_epoch") + zeroifnull(col("stop.turn") / 2.0**64 + 0.5)
    return (
        sampling_plan.join(hashed_docs.drop("size"))
        .withColumn("block", block_id)
        .withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
        .withColumn("turn", get_block_sort_key("epoch"))
        .filter(
            (col("epoch") < col("last_epoch")) | (struct("turn", "lot") <= col("stop"))
        )
        .select(
            "doc",
            "epoch",
            "block",
            (elapsed_epochs / total_epochs).alias("position"),
            "weight",
            "exponent",
        )
    )


def _find_sampling_cutoffs(doc_metadata: DataFrame) -> DataFrame:
    """Find each source's cutoff in its last epoch, as a block sort key (``turn``) and document hash (``lot``).

    The cutoff is the last document with at least half of its tokens within the remaining budget.
    """
    blocks = materialize(
        doc_metadata.filter(col("rest") > 0)
        .groupBy("source", "turn", "rest")
        .agg(F.sum("size").alias("n"))
    )
    blocks = with_running_aggregates(
        blocks, ["source"], ["turn"], before=sum_before(col("n"))
    )
    remaining_budget = col("rest") - col("before")
    cutoff_blocks = blocks.filter(
        (remaining_budget > 0) & (remaining_budget <= col("n"))
    ).select("source", "turn", "n", remaining_budget.alias("room"))
    cumulative_tokens = F.sum("size").over(
        Window.partitionBy("source", "turn").orderBy("lot")
    )
    return (
        SkewAwareLookup(cutoff_blocks, ["source", "turn"], weight="n")
        .join(doc_metadata)
        .groupBy("source", "turn", "room", "lot")
        .agg(F.sum("size").alias("size"))
        .withColumn("fits", cumulative_tokens - col("size") / 2 <= col("room"))
        .groupBy("source", "turn")
        .agg(F.max(when(col("fits"), col("lot"))).alias("lot"))
        .select("source", struct("turn", "lot").alias("stop"))
    )
