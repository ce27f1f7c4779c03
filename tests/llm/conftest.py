import pytest

from tests.llm.corpora import documents, make_edge_case_rows


@pytest.fixture
def odd_docs(spark):
    return documents(spark, make_edge_case_rows())


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def small_batches(configure):
    """Shrink the Arrow batch size so that groups and pools span multiple batches."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
