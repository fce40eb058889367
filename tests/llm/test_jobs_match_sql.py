import duckdb
import pytest

from cohortwise.llm import jobs, jobs_sql
from tests.support import assert_rows, data_folder

SQL_BY_JOB = {
    jobs.url_verdicts: jobs_sql.URL_VERDICTS,
    jobs.near_duplicate_documents: jobs_sql.NEAR_DUPLICATE_DOCUMENTS,
    jobs.near_duplicate_embeddings: jobs_sql.NEAR_DUPLICATE_EMBEDDINGS,
}


@pytest.mark.parametrize("corpus_job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, corpus_job):
    source = data_folder("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_JOB[corpus_job]).to_arrow_table()
    actual = corpus_job(spark, source).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows(actual, expected)
