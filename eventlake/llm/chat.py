"""Convert logged conversations to training text using only DataFrame operations.

A chat service logs the full conversation on every request, so most logged conversations are prefixes of a longer
one. A rolling hash identifies each prefix of turns, and an anti-join keeps the conversations whose full hash matches
no proper prefix. Deduplication uses only digests; the texts are shuffled once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from eventlake.skew.lookup import SkewAwareLookup
from eventlake.skew.running import RunningAggregate, sum_before, with_running_aggregates
from eventlake.storage.scratch import materialize, materialize_as_parquet

UNKNOWN_ROLE = "unknown"

# A prefix hash has two 64-bit lanes. Each is the XOR of per-turn hashes of position and content.
_LANES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``after_role``, text, ``closing`` and ``after_turn``.

    Defaults to ChatML. The training loss covers the text and closing marker of turns in ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so that the text cannot inject another turn."""
        for marker in (self.opening, self.closing):
            if len(marker.strip()) > 1:
                text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render conversations, dropping prefixes of longer ones and keeping the smallest key among duplicates.

    Returns ``key``, ``part``, ``n_turns``, ``copies`` (the number of identical conversations, including this one),
    ``text`` and ``trained_spans`` (``start`` and exclusive ``end`` in code points). Each conversation is one row,
    unless it exceeds ``turns_per_part`` turns. It is then split into parts that concatenate in order to the full text.

    Conversations are compared by their ordered roles and texts, regardless of the actual turn numbers. Duplicate rows
    count once. Null turn numbers sort last, and ties are broken by role and then by a digest of the text.
    Null text is treated as empty, a null role as ``unknown``, and rows with a null key as one conversation.
    """
    if turns_per_part < 1:
        raise ValueError(f"A part needs at least one turn, not {turns_per_part}")
    df = turns.select(
        struct(col(key).alias("id")).alias("chat"),
        col(turn).isNull().alias("unnumbered"),
        col(turn).alias("turn"),
        coalesce(role, lit(UNKNOWN_ROLE)).alias("role"),
        coalesce(text, lit("")).alias("text"),
    ).withColumn("digest", unhex(substring(sha2("text", 256), 1, 32)))
    sort_cols = ["unnumbered", "turn", "role", "digest"]

    deduped = materialize(df.select("chat", *sort_cols).distinct())
    indexed = materialize_as_parquet(
        with_running_aggregates(deduped, ["chat"], sort_cols, place=sum_before(lit(1)))
    )
    overflow_parts = indexed.filter(col("place") >= turns_per_part).select(
        "chat", *sort_cols, floor(col("place") / turns_per_part).alias("part")
    )
    df = _find_prefixes_and_duplicates(indexed).join(df, "left")
    df = SkewAwareLookup(overflow_parts, ["chat", *sort_cols]).join(
        df.filter("copies IS DISTINCT FROM 0"), "left"
    )
    copies = coalesce("copies", lit(1)).alias("copies")
    return (
        df.groupBy("chat", zeroifnull("part").alias("part"), copies)
        .agg(
            sort_array(
                collect_set(struct(*sort_cols[:-1], F.hex("digest"), "text"))
            ).alias("turns")
        )
        .withColumn(
            "turns", transform("turns", lambda turn: _render_turn(turn, template))
        )
        .select(
            col("chat.id").alias(key),
            "part",
            size("turns").cast("long").alias("n_turns"),
            "copies",
            array_join(col("turns.text"), "").alias("text"),
            _loss_spans(col("turns"), template).alias("trained_spans"),
        )
    )


def _find_prefixes_and_duplicates(indexed_turns: DataFrame) -> SkewAwareLookup:
    """Build a lookup of conversations to drop (``copies`` = 0) and retained ones with duplicates (``copies`` > 1)."""
    turn_hashes = {
        lane: xxhash64(lit(lane), "place", "role", "digest") for lane in _LANES
    }
    rolling_hashes = {
        lane: RunningAggregate(turn_hash, bit_xor, _xor)
        for lane, turn_hash in turn_hashes.items()
    }
    prefixes = (
        with_running_aggregates(indexed_turns, ["chat"], ["place"], **rolling_hashes)
        .filter(col("place") > 0)
        .select(*_LANES)
        .distinct()
    )
    hash_aggs = [
        bit_xor(turn_hash).alias(lane) for lane, turn_hash in turn_hashes.items()
    ]
    chats = materialize(
        indexed_turns.groupBy("chat").agg(count("*").alias("turns"), *hash_aggs)
    )
    retained = (
        chats.groupBy(*_LANES)
        .agg(
            struct(F.min("chat.id").alias("id")).alias("chat"),
            count("*").alias("copies"),
        )
        .join(prefixes, list(_LANES), "left_anti")
    )
    copy_counts = chats.join(retained, "chat", "left").select(
        "chat", "turns", zeroifnull("copies").alias("copies")
    )
    return SkewAwareLookup(
        copy_counts.filter(col("copies") != 1), ["chat"], weight="turns", sizes=chats
    )


def _xor(left: Column, right: Column) -> Column:
    return zeroifnull(left).bitwiseXOR(zeroifnull(right))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    header = concat(
        lit(template.opening), template.defused(turn["role"]), lit(template.after_role)
    )
    return struct(
        concat(
            header,
            template.defused(turn["text"]),
            lit(template.closing + template.after_turn),
        ).alias("text"),
        length(header).alias("head"),
        turn["role"].isin(*template.trained_roles).alias("trained"),
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["offset"] + length(turn["text"])
        span = struct(
            (acc["offset"] + turn["head"]).alias("start"),
            (end - len(template.after_turn)).alias("end"),
        )
        spans = when(turn["trained"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(end.alias("offset"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial_state = struct(
        lit(0).cast("long").alias("offset"), empty_spans.alias("spans")
    )
    return aggregate(turns, initial_state, accumulate_spans, lambda acc: acc["spans"])
