"""Every corpus job on empty tables: no rows, and no failure."""

import pytest

from dropwise.llm import jobs

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
JOBS = [
    jobs.repeated_lines_job, jobs.document_shards_job, jobs.page_archive_job, jobs.near_vectors_job, jobs.benchmark_leaks_job,
    jobs.token_files_job, jobs.toxicity_scores_job, jobs.personal_data_job, jobs.near_duplicate_documents_job, jobs.packed_sequences_job,
    jobs.benchmark_search_job, jobs.exact_duplicate_documents_job,
]


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_rows_give_no_rows(spark, empty, job):
    found = job(spark, empty)
    assert found.columns and found.isEmpty()
