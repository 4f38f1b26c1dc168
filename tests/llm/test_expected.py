import duckdb
import pyarrow as pa
import pytest

from searchtrail.llm import queries
from searchtrail.llm.expected import NEAREST_VECTORS_SQL, REPEATED_PASSAGES_SQL
from tests.support import assert_same_table, data_dir


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        pytest.param(
            queries.nearest_vectors,
            "embeddings",
            NEAREST_VECTORS_SQL,
            id="nearest vectors",
        ),
        pytest.param(
            queries.repeated_passages,
            "documents",
            REPEATED_PASSAGES_SQL,
            id="repeated passages",
        ),
    ],
)
def test_query_matches_reference_sql(spark, query, table, sql):
    input_dir = data_dir("sf0.001")
    conn = duckdb.connect()
    conn.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
    assert_same_table(query(spark, input_dir).toArrow(), pa.table(conn.sql(sql)))
