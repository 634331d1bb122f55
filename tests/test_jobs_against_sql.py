"""Verify that each job with a companion SQL file returns the same result as that query."""

import pytest

from tests.support import assert_same_rows, run_sql, sql_file
from wardlens.plans.jobs import discover_jobs

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if sql_file(job).exists()
}


@pytest.fixture(scope="module")
def results(spark, sample_dir, odd_dir, side_by_side):
    data_dirs = {"sample": sample_dir, "odd": odd_dir}

    def run_job_and_sql(name, tables):
        job = JOBS_WITH_SQL[name]
        data_dir = data_dirs[tables]
        return job(spark, data_dir).toArrow(), run_sql(
            data_dir, sql_file(job).read_text(encoding="utf-8")
        )

    return side_by_side(test_job_matches_its_sql, run_job_and_sql)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_job_matches_its_sql(results, name, tables):
    actual, expected = results[frozenset([name, tables])].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def test_every_sql_file_belongs_to_a_job():
    job_sql_files = {sql_file(job) for job in JOBS_WITH_SQL.values()}
    package_dir = next(iter(job_sql_files)).parents[2]
    # Exclude the corpus jobs, whose SQL files are all run by their own tests.
    assert (
        set(package_dir.rglob("*.sql")) - set(package_dir.glob("llm/*.sql"))
        == job_sql_files
    )
