"""Tests that corpus queries match their reference SQL, where available."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import queries
from tests.comparison import assert_same_rows, load_reference_sql
from tests.llm.corpus import make_edge_case_documents, generate_text


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """Write synthetic tables with nulls, duplicates, short benchmark items and IDs that sort differently as strings."""
    items = [
        (10, generate_text(5, 30)),
        (9, generate_text(5, 20)),
        (9, "ONE"),
        (None, generate_text(6, 15)),
        (1, None),
        (2, "?!"),
    ]
    urls = [
        None,
        None,
        "net/",
        "a://NET",
        "a://X.Example.NET/en/?q",
        "a://myexample.net/en/",
        "a://example.com/de/#",
    ]
    tables = {
        "documents": (["doc_id", "text"], make_edge_case_documents()),
        "benchmark": (["item_id", "text"], items),
        "pages": (
            ["page_id", "url"],
            [(i // 2 or None, url) for i, url in enumerate(urls)],
        ),
    }
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, (columns, rows) in tables.items():
        pq.write_table(
            pa.table([*map(list, zip(*rows))], names=columns),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("corpus", ["medium_data", "odd_corpus"])
@pytest.mark.parametrize("query", [queries.url_verdicts, queries.benchmark_overlap])
def test_query_matches_reference_sql(spark, request, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            query(spark, data_dir), conn.sql(load_reference_sql(query)).to_arrow_table()
        )
