import pandas as pd
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS).coalesce(2))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_docs(sample) -> pd.DataFrame:
    return pd.read_parquet(f"{sample}/documents.parquet").set_index("doc_id")
