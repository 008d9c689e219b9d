"""Tests that sharding assigns each row exactly once, balances shard sizes and partitions by metadata."""

import zlib
from collections import Counter, defaultdict
from unittest.mock import Mock

from shelfcast.llm import queries, sharding
from shelfcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    read_sample_rows,
)


def get_validated_shard_sizes(assignments):
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_sample_corpus_shards_are_complete_and_balanced(spark, medium_data):
    assignments = queries.kd_tree_shards(spark, medium_data).collect()
    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in rows
    ]
    assert sort_rows(row[:4] for row in assignments) == sort_rows(expected)
    sizes = get_validated_shard_sizes(assignments)
    assert sorted(sizes) == list(range(8))
    assert all(
        abs(size - sizes.total() / 8) <= max(row.size for row in assignments)
        for size in sizes.values()
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )


def test_splits_widest_dimension_at_median(spark):
    grid_df = spark.range(64).selectExpr(
        "id AS doc_id",
        "string(id + 100) AS text",
        "id % 8 AS x",
        "10 * (id DIV 8) AS y",
    )
    assignments = assign_shards(grid_df, ["x", "y"], 4, carry=["x", "y"]).collect()
    assert all(
        row.shard == 2 * (row.row.x >= 4) + (row.row.y >= 40) for row in assignments
    )


def test_splits_duplicate_rows_exceeding_shard_size(spark, as_on_a_cluster):
    rows = [(1, "same text")] * 300 + [
        (doc_id, f"text {doc_id}") for doc_id in range(1000, 1300)
    ]
    assignments = assign_shards(
        documents(spark, rows), ["n_chars", "host"], 3
    ).collect()
    assert get_validated_shard_sizes(assignments) == dict.fromkeys(range(3), 2000)


def test_empty_texts_share_a_shard_without_partition_skew(
    spark, as_on_a_cluster, monkeypatch
):
    materialize_spy = Mock(wraps=sharding.materialize)
    monkeypatch.setattr(sharding, "materialize", materialize_spy)
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 1500, '', repeat(string(id), 50)) AS text"
    )
    assignments = assign_shards(docs_df, ["doc_id"], 2).collect()
    assert get_validated_shard_sizes(assignments).total() == 1500 + 1500 * 201
    assert len({row.shard for row in assignments if row.size == 1}) == 1
    rows_per_task = Counter(
        materialize_spy.call_args.args[0].selectExpr("spark_partition_id()").collect()
    )
    assert rows_per_task.total() == 3000 and max(rows_per_task.values()) < 750


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_documents())
    write_shards(docs_df, ["n_chars"], 500_000, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sort_rows(written_df.drop("_shard")) == sort_rows(docs_df)
    assert len(list(tmp_path.glob("shards/_shard=*/*.parquet"))) == 2


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), ["n_chars"], 2).collect() == []
