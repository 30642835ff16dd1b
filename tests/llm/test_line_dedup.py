"""Tests for line deduplication and its index of sorted runs."""

import pyarrow.parquet as pq
import pytest

from strongroom.llm.line_dedup import HASH_COLUMNS, LineIndex, Run, drop_frequent_lines
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_dirty_docs
from tests.support import tuples


def test_drops_line_from_all_documents_at_min_docs_threshold(spark):
    texts = {
        1: "Menu\nÉ\n\nown",
        2: " menu\r\né\n\nMENU",
        3: "menu",
        4: "É\n\ntwice\ntwice\ntwice",
    }
    assert tuples(
        drop_frequent_lines(documents(spark, texts), min_docs=3, batches=1)
    ) == [
        (1, 4, 1, "É\n\nown"),
        (2, 4, 2, "é\n"),
        (3, 1, 1, ""),
        (4, 5, 0, texts[4]),
    ]


def test_batching_and_compaction_do_not_change_result(spark, rng, as_if_huge):
    def generate_line() -> str:
        return rng.choice(["", " ", "\t"]) + rng.choice(["a", "A", "é", "Éa"]) * int(
            30 ** rng.random()
        )

    texts = EDGE_CASE_TEXTS | {
        n: "\n".join(generate_line() for _ in range(rng.randrange(6)))
        for n in range(150)
    }
    actual = drop_frequent_lines(make_dirty_docs(spark, texts), min_docs=6, batches=5)
    assert tuples(actual) == brute_force.remove_frequent_lines(texts, 6)


def test_empty_input_returns_no_rows(spark):
    assert tuples(drop_frequent_lines(documents(spark, {}), batches=2)) == []


def test_index_compacts_runs_into_levels_across_sessions(spark, tmp_path):
    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), min_docs=2, runs_per_level=2)

    def make_batch(batch_id: int):
        return documents(spark, {batch_id: f"footer\nown {batch_id}\nmore {batch_id}"})

    assert tuples(open_index().strip(make_batch(0)), "n_dropped") == [(0,)]
    for batch_id in (0, 1, 1, 2):
        open_index().add(make_batch(batch_id), batch_id)
    assert open_index().runs() == [Run(1, 0, 1), Run(0, 2, 2)]
    assert tuples(open_index().strip(make_batch(1)), "text") == [("own 1\nmore 1",)]

    (latest_run_dir,) = tmp_path.glob("runs/level-0-batches-2-2-*")
    assert pq.read_table(latest_run_dir).num_rows == 2
    for path in tmp_path.glob("runs/*/*.parquet"):
        hashes = [
            tuple(row.values())
            for row in pq.read_table(path, columns=HASH_COLUMNS).to_pylist()
        ]
        assert hashes == sorted(hashes)

    open_index().add(make_batch(5), 5)
    assert open_index().runs() == [Run(2, 0, 5)]
    with pytest.raises(ValueError, match="batch 4"):
        open_index().add(make_batch(4), 4)


def test_stored_runs_are_merged_without_a_shuffle(spark, tmp_path, as_if_huge):
    index_dir = tmp_path / "the crawl's lines"
    tables_before = spark.catalog.listTables()
    for batch_id, buckets in enumerate((3, 5, None)):
        index = LineIndex(spark, str(index_dir), min_docs=3, buckets=buckets)
        index.add(
            documents(spark, {batch_id: "\n".join(map(str, range(batch_id, 50)))}),
            batch_id,
        )
    assert [len(list(run.glob("*.parquet"))) for run in index_dir.glob("runs/*")] == [
        3,
        3,
        3,
    ]
    assert spark.catalog.listTables() == tables_before

    frequent_lines = index.frequent()
    assert len(tuples(frequent_lines)) == 48
    assert (
        "Exchange" not in frequent_lines._jdf.queryExecution().executedPlan().toString()
    )


def test_reopening_index_with_different_min_docs_raises(spark, tmp_path):
    LineIndex(spark, str(tmp_path), min_docs=2)
    with pytest.raises(ValueError, match="was made with"):
        LineIndex(spark, str(tmp_path), min_docs=3)
