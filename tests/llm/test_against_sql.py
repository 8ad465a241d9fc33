from pathlib import Path

import duckdb
import pytest

from shelfscope.llm import jobs, plain_sql
from shelfscope.llm.tables import SCHEMAS


@pytest.mark.parametrize(
    "name",
    [
        "url_verdicts",
        "inner_product_matches",
        "lines_deduplicated",
        "importance_sample",
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{Path(sample_dir, table)}.parquet'"
        )
    expected = connection.sql(getattr(plain_sql, name.upper()))
    result_df = getattr(jobs, name)(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
