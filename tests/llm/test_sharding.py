"""Tests for stratified sharding."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq

from emberlake.llm.sharding import assign_shards, write_shards
from tests.llm.support import CLASHING_COLUMNS, with_clashing_columns
from tests.support import rows, table

COLUMNS = "doc_id long, source string"


def test_shards_are_balanced_and_stratified_by_source(spark, tmp_path):
    sources = Random(1).choices(["web", "books", "code", None], [60, 25, 10, 5], k=2003)
    documents = table(spark, list(enumerate(sources)), COLUMNS)
    sharded_df = assign_shards(documents, 7)
    assignments = rows(sharded_df)
    totals = Counter(sources)
    assert [row[:2] for row in assignments] == list(enumerate(sources))
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(7):
        shard_rows = sorted(
            (slot, doc_id, source)
            for doc_id, source, shard_id, slot in assignments
            if shard_id == shard
        )
        assert [row[0] for row in shard_rows] in (list(range(286)), list(range(287)))
        for subset in (shard_rows, shard_rows[:50]):
            counts = Counter(source for *_, source in subset)
            assert all(
                abs(counts[name] - n * len(subset) / 2003) < 2.5
                for name, n in totals.items()
            )
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert written_ids == [row[1] for row in shard_rows] != sorted(written_ids)
    assert rows(assign_shards(documents.repartition(3), 7)) == assignments
    assert rows(assign_shards(documents, 7, seed=1)) != assignments


def test_null_and_duplicate_rows_keep_columns_and_get_distinct_shards(spark):
    edge_cases = [
        (None, None, "old"),
        (None, None, "old"),
        (1, "a", "old"),
        (1, "a", "old"),
        (1, "b", "old"),
    ]
    documents = with_clashing_columns(
        table(spark, edge_cases, f"{COLUMNS}, shard string")
    )
    sharded_df = assign_shards(documents, 8)
    assert sharded_df.columns == [*documents.columns, "slot"]
    assignments = rows(sharded_df)
    assert [row[:2] for row in assignments] == [row[:2] for row in edge_cases]
    assert len({row[2] for row in assignments} & set(range(8))) == 5
    assert {row[3:] for row in assignments} == {(*["extra"] * len(CLASHING_COLUMNS), 0)}
