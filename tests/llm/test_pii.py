"""Tests for PII detection, redaction and false positives. All names, numbers, addresses and keys are synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from eventlake.llm import jobs
from eventlake.llm.pii.detector import fit_detector, redact
from eventlake.llm.pii.learning import estimate_reliabilities
from eventlake.llm.pii.patterns import find_base_spans, find_candidate_spans
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_luhn_valid(text):
    return (
        sum(
            d if n % 2 == 0 else 2 * d - 9 * (d > 4)
            for n, d in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    "a",
    "é",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "0",
    "1",
    "25",
    "256",
    "0000",
    "1.2",
    "4111",
    "a@b.c",
]

MASKING_CASES = {
    "🙂 write to ann@mail.example.com.": "🙂 write to [EMAIL].",
    "both 1.2.3.4@host.example at once": "both [EMAIL] at once",
    "pay 4111 1111 1111 1111 or ring +1 (555) 555-0100": "pay [CARD] or ring [PHONE]",
    "ann [at] example [dot] org answers": "[EMAIL] answers",
    "call (555) 555-0100 today": "call [PHONE] today",
    "amex 3782 822463 10005 expired": "amex [CARD] expired",
    "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
    "ssn 078-05-1120": "ssn [SSN]",
    "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
    "log in with password=9f8e7d6c5b4a3c2d": "log in with password=[SECRET]",
    "Dear Maria Exampleton, ask Dr. Nobody about it": "Dear [NAME], ask Dr. [NAME] about it",
}
NON_PII_TEXTS = [
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 fixed it",
    "order 4111111111111112 left on 2024-01-31 for 1 250 000 euros",
    "the GNU General Public License, version 3",
    "no such address as 300.1.2.3, at 12:30:45 in New York",
]


def find_reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def masked(docs, detector):
    spans_df = docs.select("text", detector.spans(col("text")).alias("spans"))
    return spans_df.select("text", redact(col("text"), col("spans")).alias("masked"))


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "4111111111111111", "+4930123456"]), max_size=20
    ).map("".join)
)
def test_base_spans_match_reference_patterns(text):
    assert sorted(find_base_spans(text)) == sorted(find_reference_spans(text))


@pytest.mark.parametrize(
    "piece",
    ["a", "1", "1.", "1 ", "a@", "+1(", "a.", "Aa", "a1-", "a:", "a dot ", "a@b.c "],
)
def test_scans_repetitive_input_in_linear_time(piece):
    text = piece * (300_000 // len(piece)) + " 1"
    start_time = time.process_time()
    find_candidate_spans(text, find_base_spans(text))
    assert time.process_time() - start_time < 5


def test_job_reports_all_base_spans_without_flagging_clean_documents(
    spark, sample_dir, sample_documents
):
    rows_by_id = {
        row.doc_id: row for row in jobs.personal_data(spark, sample_dir).collect()
    }
    for doc in sample_documents:
        row, spans = rows_by_id[doc["doc_id"]], find_reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PII_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        has_secret = 'token = "' in doc["text"].lower()
        assert ("secret" in row.spans) == has_secret
        assert (
            not row.spans or spans or has_secret or re.search("[0-9]{4}", doc["text"])
        )


def test_redacts_additional_pii_types_without_false_positives(spark):
    expected = [
        *MASKING_CASES.items(),
        *((text, text) for text in NON_PII_TEXTS + EDGE_CASE_TEXTS),
    ] * 2
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text, _ in expected])
    )
    assert_same_rows(masked(docs, fit_detector(docs)), expected)


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    labels = np.where(rng.random((50_000, 1)) < 0.25, 1, -1)
    votes = (
        labels
        * np.where(rng.random((50_000, 3)) < [0.95, 0.8, 0.6], 1, -1)
        * (rng.random((50_000, 3)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        [0.95, 0.8, 0.6], abs=0.02
    )


def test_classifier_detects_pii_missed_by_labeling_functions(spark):
    train_df = documents(
        spark, [(n, f"ring me on {500 + n}-555-0100 tonight") for n in range(100)]
    )
    test_df = documents(spark, [(0, "ring me on 555 555 0100 tonight")])
    assert (
        masked(test_df, fit_detector(train_df.limit(0))).first().masked
        == "ring me on 555 555 0100 tonight"
    )
    assert (
        masked(test_df, fit_detector(train_df)).first().masked
        == "ring me on [PHONE] tonight"
    )
