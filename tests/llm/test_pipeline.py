"""Test that each pipeline stage takes effect and that all stages handle edge-case rows."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eventlake.storage.scratch import materialize_as_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def test_injected_documents_are_dropped_at_expected_stage(
    spark, sample_dir, sample_documents
):
    lang_by_text = {doc["text"]: doc["lang"] for doc in sample_documents[:300]}
    rows = [
        (n, text, lang, "small" if n % 10 == 0 else "large")
        for n, (text, lang) in enumerate(lang_by_text.items())
    ]
    long_text = " ".join(text for text, lang in lang_by_text.items() if lang == "en")
    rows += [
        (1000, "12 34", "en", "large"),
        (1001, long_text, "en", None),
        (1002, long_text, None, None),
    ]
    rows += [
        (1003, long_text + " more", "en", None),
        rows[0],
        *((None, text, None, None) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    input_dtypes, id_counts = docs_df.dtypes, {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_as_parquet(stage(spark, docs_df, sample_dir))
        doc_starts_df = (
            docs_df.filter("start = 0") if stage_name == "packing" else docs_df
        )
        id_counts[stage_name] = Counter(
            row.doc_id for row in doc_starts_df.select("doc_id").collect()
        )

    def get_remaining_injected_ids(stage_name):
        return sorted(set(id_counts[stage_name]) & {1000, 1001, 1002, 1003})

    assert (
        get_remaining_injected_ids("language_id") == [1001, 1002, 1003]
        and id_counts["language_id"][0] == 2
    )
    assert set(range(len(lang_by_text))) <= set(id_counts["language_id"])
    assert (
        get_remaining_injected_ids("exact_dedup") == [1002, 1003]
        and id_counts["exact_dedup"][0] == 1
    )
    assert get_remaining_injected_ids("simhash_near_dedup") == [1002]
    assert id_counts["source_mixing"][0] > 1 and set(id_counts["source_mixing"]) < set(
        id_counts["simhash_near_dedup"]
    )
    assert id_counts["packing"] == id_counts["source_mixing"]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_writes_token_ids_of_retained_documents_and_refuses_to_overwrite(
    spark, vocabulary, tmp_path
):
    texts = [generate_text(seed, 300) for seed in range(30)]
    rows = [
        (n, text, "en", "web")
        for n, text in enumerate([*texts, texts[0], texts[1].upper(), None])
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    arguments = [str(tmp_path), f"{tmp_path}/sequences"]
    corpus_pipeline.main(arguments)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(arguments)

    written_token_ids = [
        segment.tolist()
        for sequence in spark.read.parquet(f"{tmp_path}/sequences").collect()
        for segment in np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )[:-1]
    ]
    encodings = Tokenizer.from_file(vocabulary).encode_batch(
        texts, add_special_tokens=False
    )
    assert sorted(written_token_ids) == sorted(
        [*encoding.ids, 2] for encoding in encodings
    )
