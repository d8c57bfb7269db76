"""Spark API for fitting a PII detector on a corpus, detecting spans and redacting them."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    arrow_udf,
    col,
    concat,
    count,
    greatest,
    lit,
    signum,
    struct,
    substr,
    substring,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from eventlake.llm.pii.labellers import LABELLERS, Mention, votes
from eventlake.llm.pii.learning import (
    FEATURES,
    SpanClassifier,
    estimate_reliabilities,
    features,
)
from eventlake.llm.pii.patterns import (
    KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
)
from eventlake.storage.scratch import materialize_as_parquet

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
        }
    )
)

_EXAMPLE_SCHEMA = pa.schema(
    {"votes": pa.list_(pa.int32()), "traits": pa.list_(pa.int32())}
)
_EXAMPLES_PER_BATCH = 10_000


@dataclass(frozen=True)
class PiiDetector:
    """A span classifier and the labeller reliabilities used to train it."""

    reliabilities: dict[str, float]
    classifier: SpanClassifier

    def spans(self, text: Column, threshold: float = 0.5) -> Column:
        """Return all PII spans in the full text as `SPANS_TYPE`, sorted in `KINDS` order and then by start offset.

        ``base`` flags strict pattern matches, which are always included. The classifier adds spans whose probability
        exceeds ``threshold``; these never overlap another span. Null and empty texts return an empty array.
        """

        @arrow_udf(from_arrow_type(SPANS_TYPE))
        def detect_pii(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._find(text.as_py() or "", threshold) for text in texts],
                SPANS_TYPE,
            )

        return detect_pii(text)

    def _find(self, text: str, threshold: float) -> list[tuple]:
        base_spans = find_base_spans(text)
        spans = [(*span, True) for span in base_spans]
        if candidates := find_candidate_spans(text, base_spans):
            mentions = [Mention.at(text, span) for span in candidates]
            probs = self.classifier.chances(
                np.array([*map(votes, mentions)]), np.array([*map(features, mentions)])
            )
            spans += [
                (*span, False)
                for span in _merge_overlapping_spans(
                    list(compress(candidates, probs > threshold))
                )
            ]
        return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def fit_detector(
    docs_df: DataFrame, *, text: str = "text", sample_size: int = 50_000
) -> PiiDetector:
    """Fit a detector on unlabelled texts, falling back to the prior reliability if they contain no candidates.

    Reliabilities are estimated from the votes on all candidates, aggregated into at most 27 vote patterns. The
    classifier is trained on a hash-based sample of at most ``sample_size`` distinct candidates.
    """
    candidates_df = docs_df.select(col(text).alias("text")).mapInArrow(
        _extract_examples, from_arrow_schema(_EXAMPLE_SCHEMA)
    )
    examples_df = materialize_as_parquet(
        candidates_df.groupBy("votes", "traits").count()
    )
    vote_counts = sorted(
        examples_df.groupBy("votes").agg(F.sum("count"), count("*")).collect()
    )
    vote_patterns = np.array([row[0] for row in vote_counts], float).reshape(
        -1, len(LABELLERS)
    )
    reliabilities = estimate_reliabilities(
        vote_patterns, np.array([row[1] for row in vote_counts])
    )

    sample_key = xxhash64("votes", "traits") / 2.0**64 + 0.5
    sample_fraction = 1.1 * sample_size / max(1, sum(row[2] for row in vote_counts))
    sample = (
        examples_df.where(sample_key <= sample_fraction)
        .orderBy(sample_key)
        .limit(sample_size)
        .collect()
    )
    classifier = SpanClassifier.train(
        np.array([row.votes for row in sample], float).reshape(-1, len(LABELLERS)),
        np.array([row.traits for row in sample], int).reshape(-1, FEATURES),
        reliabilities,
    )
    return PiiDetector(
        dict(zip(LABELLERS, reliabilities.tolist(), strict=True)), classifier
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans share one."""

    def mask_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(text, acc["done"] + 1, span["start"] - acc["done"])
        masked = concat(preceding_text, lit("["), upper(span["kind"]), lit("]"))
        parts = when(
            span["start"] >= acc["done"], array_append(acc["parts"], masked)
        ).otherwise(acc["parts"])
        return struct(
            parts.alias("parts"), greatest(acc["done"], span["end"]).alias("done")
        )

    def build_redacted_text(acc: Column) -> Column:
        return concat(array_join(acc["parts"], ""), substr(text, acc["done"] + 1))

    sorted_spans = array_sort(
        spans, lambda left, right: signum(left["start"] - right["start"]).cast("int")
    )
    initial_state = struct(
        array().cast("array<string>").alias("parts"), lit(0).cast("long").alias("done")
    )
    return aggregate(sorted_spans, initial_state, mask_span, build_redacted_text)


def _merge_overlapping_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans, keeping the kind of the span that starts first."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = (text.as_py() or "" for batch in batches for text in batch["text"])
    mentions = (
        Mention.at(text, span)
        for text in texts
        for span in find_candidate_spans(text, find_base_spans(text))
    )
    while mention_batch := list(islice(mentions, _EXAMPLES_PER_BATCH)):
        yield pa.record_batch(
            [[*map(votes, mention_batch)], [*map(features, mention_batch)]],
            _EXAMPLE_SCHEMA,
        )
