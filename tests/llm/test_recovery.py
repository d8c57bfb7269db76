"""Test that every job returns the same rows under large-data query plans and repeated executor loss."""

from pathlib import Path

import pytest

from eventlake.llm import jobs
from eventlake.storage.scratch import materialize_as_parquet
from tests.comparing import assert_same_rows
from tests.failures import losing_executors
from tests.settings import LARGE_DATA_CONF, overridden

JOBS = [
    jobs.near_duplicate_documents,
    jobs.exact_duplicate_documents,
    jobs.archived_pages,
    jobs.near_duplicate_embeddings,
    jobs.mixed_documents,
    jobs.personal_data,
    jobs.document_languages,
    jobs.document_scores,
    jobs.packed_documents,
    jobs.formatted_conversations,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_executor_loss_does_not_change_results(spark, sample_dir, vocabulary, job):
    smallest_sample_dir = str(Path(sample_dir).with_name("sf0.001"))
    with overridden(spark, LARGE_DATA_CONF), losing_executors(spark):
        recovered_df = materialize_as_parquet(job(spark, smallest_sample_dir))
    assert_same_rows(recovered_df, job(spark, smallest_sample_dir))
