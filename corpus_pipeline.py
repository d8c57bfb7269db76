"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input columns, including any extra ones. Every stage accepts an empty DataFrame.

``python corpus_pipeline.py DATA_DIR OUTPUT`` runs the pipeline and writes the sequences with their token ids.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm import jobs
from eventlake.llm.exact_copies import drop_exact_duplicates
from eventlake.llm.language import filter_known_languages, fit_language_model
from eventlake.llm.mixing import mix_sources
from eventlake.llm.simhash import drop_near_duplicates
from eventlake.session import build_session
from eventlake.storage import filesystem
from eventlake.storage.scratch import materialize_as_parquet, tidy_run

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in the labelled documents."""
    return filter_known_languages(docs, fit_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs, keep=jobs.DEDUP_KEEP_POLICY)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster, linked by SimHash Hamming distance <= 4."""
    return drop_near_duplicates(docs)


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources at the same token budget: downsample large ones and upsample small ones up to four times."""
    return mix_sources(docs).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences of length 4096. A document sampled twice is packed twice."""
    return jobs.packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("source_mixing", even_out_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    return _apply_stages(STAGES, spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Filter, de-duplicate and mix a folder's documents, and write them as packed sequences of token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    parser.add_argument(
        "--tokenizer-dir",
        help=f"the folder of {jobs.VOCABULARY_FILE} (default: $TOKENIZER_DIR)",
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if filesystem.exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    with tidy_run():
        mixed_docs = _apply_stages(STAGES[:-1], spark, options.data_dir)
        jobs.training_sequences(mixed_docs, options.tokenizer_dir).write.parquet(
            options.output
        )


def _apply_stages(
    stages: Sequence[Stage], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main()
