import pytest
from pyspark.sql import DataFrame

from tests.llm.support import EDGE_CASE_ROWS, documents


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
