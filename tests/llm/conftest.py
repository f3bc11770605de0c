import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_df, with_conflicting_columns
from tests.support import read_rows


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_df(spark, [])
