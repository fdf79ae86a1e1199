"""Tests that the corpus queries match their DuckDB SQL equivalents."""

import duckdb
import pytest

from calmroads.llm import queries, sql
from calmroads.llm.corpus import read_corpus_table
from tests.llm.corpora import collect_sorted_by_id

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "MIT\nlicense, mit license_mit licenseé",
    "not released under the Apache  License",
    "a\x0cb",
]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, sql.EXACT_DEDUP),
        (queries.license_scan, sql.PLAIN_LICENSE_NAMES),
    ],
    ids=["exact_dedup", "license_scan"],
)
def test_query_matches_duckdb_sql(spark, data_dir, tmp_path, query, statement):
    edge_case_df = spark.createDataFrame(
        list(enumerate(EDGE_CASE_TEXTS, -10)), "doc_id bigint, text string"
    )
    docs = read_corpus_table(spark, data_dir).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
    )
    expected = connection.sql(statement)
    assert collect_sorted_by_id(
        query(spark, str(tmp_path)).select(*expected.columns)
    ) == sorted(expected.fetchall())
