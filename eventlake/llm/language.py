"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit TF-IDF vector over hashed character n-grams. Spherical k-means fits several
centroids per language to cover its scripts and styles, and the centroid with the highest cosine similarity gives the
prediction. A text is rejected if it scores far below what is typical for texts of that language and size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    greatest,
    least,
    row_number,
    stddev_pop,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from eventlake.skew.lookup import SkewAwareLookup

UNDETERMINED = "und"
PREDICTION = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "size_class": pa.int32(),
    }
)

# The rejection threshold is the class's mean score minus this many stddevs, clamped to these fractions of the mean.
REJECTION_DEVIATIONS = 4.0
REJECTION_SHARES = (0.2, 0.5)

_ORDERS = 3
_CHARACTERS_AT_ONCE = 2**20
_SIZE_CLASSES = 32
_TEXTS_PER_CENTROID = 20
_CLUSTERING_STEPS = 15
_SPACE = ord(" ")
_PLANES_WITH_LETTERS = 4
# The odd number nearest to 2^32 divided by the golden ratio, as in multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    chars = map(chr, range(_PLANES_WITH_LETTERS << 16))
    return np.array(
        [ord(char.lower()[0]) if char.isalpha() else _SPACE for char in chars],
        np.uint32,
    )


@dataclass(frozen=True)
class Vectoriser:
    """Converts full texts to TF-IDF vectors over hashed 1-, 2- and 3-grams of letters and word boundaries."""

    folding: np.ndarray
    idf: np.ndarray

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets of a text's n-grams and their counts. Both are empty if it has no letters."""
        text = f"{text or ''} "
        counts = np.zeros(len(self.idf), np.int64)
        context = np.full(_ORDERS - 1, _SPACE, np.uint32)
        for start in range(0, len(text), _CHARACTERS_AT_ONCE):
            code_points = np.frombuffer(
                text[start : start + _CHARACTERS_AT_ONCE].encode("utf-32-le"), np.uint32
            )
            chars = np.concatenate(
                [context[-1:], self.folding.take(code_points, mode="clip")]
            )
            is_letter = chars != _SPACE
            chars = np.concatenate([context, chars[1:][is_letter[1:] | is_letter[:-1]]])
            hashes = np.uint32(0)
            for offset in range(_ORDERS):
                hashes = (
                    hashes ^ chars[len(context) - offset : len(chars) - offset]
                ) * _MULTIPLIER
                counts += np.bincount(
                    hashes // np.uint32(2**32 // len(counts)), minlength=len(counts)
                )
            context = chars[-len(context) :]
        buckets = np.flatnonzero(counts > 0)
        return buckets, counts[buckets]

    def sparse(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's hash buckets and their L2-normalised TF-IDF weights."""
        buckets, counts = self.counts(text)
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf[buckets]
        return buckets, weights / (np.linalg.norm(weights) or 1)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one per column), their language labels, and rejection thresholds per language and size class."""

    vectoriser: Vectoriser
    centroids: np.ndarray
    languages: list[str]
    limits: dict[str, np.ndarray]

    def predict(self, text: Column) -> Column:
        """Return a `PREDICTION` per full text: the nearest ``lang``, its cosine similarity ``score``, and ``rejected``.

        Ties go to the language that sorts first. Null texts and texts without letters are labelled ``und`` with
        score 0 and rejected. A model with no languages labels every text ``und``, but rejects only those two cases.
        """

        @arrow_udf(from_arrow_type(PREDICTION))
        def nearest_centroid(texts: pa.Array) -> pa.Array:
            return pa.array([self._predict(text.as_py()) for text in texts], PREDICTION)

        # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each struct field accessed.
        return nearest_centroid.asNondeterministic()(text)

    def _predict(self, text: str | None) -> tuple[str, float, bool, int]:
        buckets, weights = self.vectoriser.sparse(text)
        size_class = len(buckets).bit_length()
        if not size_class or not self.languages:
            return UNDETERMINED, 0.0, not size_class, size_class
        similarities = weights @ self.centroids.take(buckets, axis=0)
        language = self.languages[similarities.argmax()]
        score = min(1.0, float(similarities.max()))
        return (
            language,
            score,
            language in self.limits and bool(score < self.limits[language][size_class]),
            size_class,
        )


def fit_language_model(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    bucket_bits: int = 14,
) -> LanguageModel:
    """Fit a model on the labelled rows, ignoring texts without letters.

    Document frequencies and rejection thresholds are computed over all these rows. Only clustering uses a sample,
    of at most ``sample_per_language`` rows per language, selected by a hash of ``key``.
    """
    labelled_docs = docs.where(
        col(label).isNotNull() & col(text).rlike(r"\p{L}")
    ).select(
        col(text).alias("text"),
        col(label).alias("lang"),
        (xxhash64(key) / 2.0**64 + 0.5).alias("draw"),
    )
    vectoriser = _fit_vectoriser(labelled_docs, 2**bucket_bits)
    fit_centroids = partial(
        _fit_spherical_kmeans, centroids_per_language, 2**bucket_bits
    )
    centroid_table = (
        _sample_vectors(labelled_docs, vectoriser, sample_per_language)
        .groupBy("lang")
        .applyInArrow(
            lambda sample: fit_centroids(sample),
            "lang string, number long, centroid array<float>",
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("number", "ascending")])
    )
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2**bucket_bits)
    )
    model = LanguageModel(
        vectoriser,
        np.ascontiguousarray(centroids.T),
        centroid_table["lang"].to_pylist(),
        {},
    )
    return replace(model, limits=_fit_rejection_thresholds(labelled_docs, model))


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Return the rows that the model does not reject, unchanged and without a shuffle."""
    return docs.where(~model.predict(col(text))["rejected"])


def _fit_vectoriser(labelled_docs: DataFrame, buckets: int) -> Vectoriser:
    unweighted = Vectoriser(_build_case_fold_table(), np.ones(buckets, np.float32))

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's document frequency per bucket, with its total document count in one extra bucket."""
        doc_freqs = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            doc_freqs[buckets] += len(batch)
            for text in batch["text"]:
                doc_freqs[unweighted.counts(text.as_py())[0]] += 1
        nonzero_buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "documents": doc_freqs[nonzero_buckets]}
        )

    partial_counts = labelled_docs.select("text").mapInArrow(
        count_documents, "bucket long, documents long"
    )
    doc_freqs = np.zeros(buckets + 1)
    for bucket, count in partial_counts.groupBy("bucket").sum("documents").collect():
        doc_freqs[bucket] = count
    return replace(
        unweighted,
        idf=(1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32),
    )


def _sample_vectors(
    labelled_docs: DataFrame, vectoriser: Vectoriser, size: int
) -> DataFrame:
    """Sample between one and ``size`` texts per language and return their sparse vectors."""
    vector_type = pa.struct(
        {"buckets": pa.list_(pa.int64()), "weights": pa.list_(pa.float32())}
    )

    @arrow_udf(from_arrow_type(vector_type))
    def vectorise(texts: pa.Array) -> pa.Array:
        return pa.array(
            [vectoriser.sparse(text.as_py()) for text in texts], vector_type
        )

    sampling_rates = labelled_docs.groupBy("lang").agg(
        F.count("*").alias("texts"),
        greatest(size / F.count("*"), F.min("draw")).alias("rate"),
    )
    return (
        SkewAwareLookup(sampling_rates, ["lang"], weight="texts")
        .join(labelled_docs)
        .where(col("draw") <= col("rate"))
        .select(
            "lang",
            "draw",
            xxhash64("text").alias("tie"),
            vectorise("text").alias("vector"),
        )
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy("draw", "tie")),
        )
        .where(col("place") <= size)
        .select("lang", "place", "vector.*")
    )


def _fit_spherical_kmeans(wanted: int, buckets: int, sample: pa.Table) -> pa.Table:
    """Run spherical k-means on one language's sample, initialised with a random cluster assignment."""
    sample = sample.sort_by("place")
    vectors = np.zeros((len(sample), buckets), np.float32)
    for vector, indices, weights in zip(
        vectors, sample["buckets"], sample["weights"], strict=True
    ):
        vector[indices.values.to_numpy()] = weights.values.to_numpy()
    assignments = np.arange(len(vectors)) % max(
        1, min(wanted, len(vectors) // _TEXTS_PER_CENTROID)
    )
    for _ in range(_CLUSTERING_STEPS):
        centroids = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(min=1e-30)
        assignments = (vectors @ centroids.T).argmax(axis=1)
    num_centroids = len(centroids)
    return pa.table(
        {
            "lang": sample["lang"][:num_centroids],
            "number": np.arange(num_centroids),
            "centroid": list(centroids),
        }
    )


def _fit_rejection_thresholds(
    labelled_docs: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Fit a threshold per language and size class (log2 of distinct n-grams), since short texts score lower."""
    mean = avg("score")
    stddev = stddev_pop("score")
    min_threshold, max_threshold = (mean * fraction for fraction in REJECTION_SHARES)
    # The standard deviation is unreliable for a class with few texts, so fall back to the minimum threshold.
    margin = when(
        F.count("*") >= _TEXTS_PER_CENTROID, REJECTION_DEVIATIONS * stddev
    ).otherwise(mean)
    class_thresholds = (
        labelled_docs.select(
            col("lang").alias("label"), model.predict(col("text")).alias("guess")
        )
        .select("label", "guess.*")
        .where(col("label") == col("lang"))
        .groupBy("lang", "size_class")
        .agg(F.round(greatest(min_threshold, least(max_threshold, mean - margin)), 6))
    )
    points_by_language: dict[str, list[tuple[int, float]]] = {}
    for language, size_class, threshold in sorted(class_thresholds.collect()):
        points_by_language.setdefault(language, [(0, 0.0)]).append(
            (size_class, threshold)
        )
    return {
        lang: np.interp(range(_SIZE_CLASSES), *zip(*points, strict=True))
        for lang, points in points_by_language.items()
    }
