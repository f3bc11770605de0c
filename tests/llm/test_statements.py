"""Compare queries that are fully expressible in SQL against their reference SQL."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from seasongap.llm import queries
from tests.support import bag


@pytest.mark.parametrize("name", ["archived_pages", "benchmark_contamination"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = pa.table(conn.sql(queries.get_reference_sql(name)))

    result = getattr(queries, name)(spark, sample_dir)

    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert bag(result.collect()) == bag(expected)
