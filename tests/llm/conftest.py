import pytest

from shelfscope.llm.tokenizing import TokenEncoder


@pytest.fixture(scope="session")
def encoder():
    return TokenEncoder()


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that each task processes multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
