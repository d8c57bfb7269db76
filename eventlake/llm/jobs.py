"""Jobs that run each operator, with its production settings, on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from eventlake.llm.chat import format_chats
from eventlake.llm.embeddings import group_similar_embeddings
from eventlake.llm.exact_copies import Keep, group_exact_duplicates
from eventlake.llm.language import fit_language_model
from eventlake.llm.mixing import mix_sources, estimate_token_count
from eventlake.llm.packing import assemble_sequences, pack_sequences
from eventlake.llm.pii.detector import fit_detector
from eventlake.llm.pii.patterns import BASE_KINDS
from eventlake.llm.scoring import Scorer
from eventlake.llm.simhash import group_near_duplicates
from eventlake.llm.tokenizing import tokenize_and_chunk
from eventlake.llm.warc.reader import read_warc, resolve_revisits
from eventlake.llm.warc.writer import write_warc
from eventlake.storage.scratch import RunFolder

DEDUP_KEEP_POLICY: Keep = "largest"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHash fingerprints over four-word shingles and group documents within a Hamming distance of four."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the one with the largest id as kept."""
    return group_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep=DEDUP_KEEP_POLICY
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read back each page's record metadata."""
    archive_dir = RunFolder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir.path)
    records = read_warc(spark, archive_dir.path, with_payload=False).drop(
        "fields", "url"
    )
    return resolve_revisits(records).select(
        col("key").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("revisited_key").cast("long").alias("refers_to"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity threshold of 0.9."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mixture with rebalanced sources, with one row per sampled document and epoch."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = docs.select(
        "doc_id", "source", estimate_token_count(col("text")).alias("tokens")
    )
    samples = mix_sources(token_counts, tokens=col("tokens"))
    return samples.select("doc.*", "epoch", "block", "position", "weight", "exponent")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's PII spans, with counts and a digest of those matched by the strict patterns."""
    docs = read_table(spark, data_dir, "documents")
    detections = docs.select(
        "doc_id", fit_detector(docs).spans(col("text")).alias("spans")
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = fit_language_model(docs.filter(~held_out)).predict(col("text"))
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.rejected",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, holding out a tenth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=10)
    scorer = Scorer.fit(docs.filter(~held_out))
    return scorer.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(scorer.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents, replacing each chunk's ids with a checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    chunks = _chunk_documents(docs, tokenizer_dir)
    checksummed_chunks = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_sequences(checksummed_chunks, SEQUENCE_LENGTH)


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into one row of token ids per sequence. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return assemble_sequences(
        pack_sequences(_chunk_documents(docs, tokenizer_dir), SEQUENCE_LENGTH),
        SEQUENCE_LENGTH,
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping duplicates and earlier snapshots of other conversations."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def _chunk_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return tokenize_and_chunk(
        docs, vocabulary_path, window=SEQUENCE_LENGTH, end_id=EOS_TOKEN_ID
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document hashes to the given fold. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
