"""Tests comparing generic operators with brute-force results on data with skew, ties and nulls."""

import random
from datetime import timedelta
from functools import cache
from itertools import accumulate, combinations, groupby
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql import functions as F

from strongroom.operators import intervals
from strongroom.operators.combine import with_group_aggregates
from strongroom.operators.components import connected_components
from strongroom.operators.edit_distance import find_similar_pairs
from strongroom.operators.kmeans import kmeans
from strongroom.operators.ranking import lower_median, number_rows, running_totals
from tests.sales import arrival
from tests.support import tuples


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def skewed(spark, rng):
    """Return a DataFrame with two hot keys (one of them null) and mostly tied values."""
    keys = ["hot"] * 150 + [None] * 60 + list("abcdefgh") * 3
    rows = [
        (key, rng.choice([5, 5, 5, rng.randrange(-20, 20)]), n)
        for n, key in enumerate(keys)
    ]
    return spark.createDataFrame(rows, "key string, value long, id long")


def collect_groups(df) -> dict[str | None, list[int]]:
    by_key = groupby(tuples(df, "key", "value"), key=lambda row: row[0])
    return {key: [value for _, value in group] for key, group in by_key}


def test_number_rows_with_groups_split_across_tasks(tiny_tasks, skewed):
    numbered_df = number_rows(skewed.drop("id"), ["key"], [F.desc("value")], "number")
    assert tuples(numbered_df, "key", "number", "value") == [
        (key, row_number, value)
        for key, values in collect_groups(skewed).items()
        for row_number, value in enumerate(reversed(values), 1)
    ]


def test_number_rows_without_partition_keys(tiny_tasks, skewed):
    numbered_rows = tuples(number_rows(skewed, [], ["id"], "number"), "id", "number")
    assert numbered_rows == [(n, n + 1) for n in range(skewed.count())]


def test_running_totals_with_groups_split_across_tasks(tiny_tasks, skewed):
    sum_exprs = {"rank": F.lit(1), "total": F.col("value")}
    assert tuples(
        running_totals(skewed, ["key"], ["value"], sum_exprs), "key", "rank", "total"
    ) == [
        (key, rank, total)
        for key, values in collect_groups(skewed).items()
        for rank, total in enumerate(accumulate(values), 1)
    ]


def test_lower_median_per_group(tiny_tasks, skewed):
    df = skewed.filter("key IS NOT NULL")
    expected = [(key, median_low(values)) for key, values in collect_groups(df).items()]
    assert tuples(lower_median(df, ["key"], "value", "median")) == expected


def test_group_aggregates_are_added_to_every_row(skewed):
    df = skewed.filter("key IS NOT NULL")
    result_df = with_group_aggregates(
        df, ["key"], "id", {"n": ("sum", "1"), "low": ("min", "value")}
    )
    expected = [
        (key, len(v), min(v)) for key, v in collect_groups(df).items() for _ in v
    ]
    assert tuples(result_df, "key", "n", "low") == expected


@pytest.mark.parametrize("count", [0, 9, intervals.MAX_INLINE_SNAPSHOTS + 50])
def test_join_snapshots_below_and_above_inline_limit(spark, rng, count):
    def random_ts(min_hours: int, max_hours: int):
        return arrival(0) + timedelta(hours=rng.randint(min_hours, max_hours))

    spans = [
        (n, random_ts(-50, 250), rng.choice([None, random_ts(-50, 250)]))
        for n in range(40)
    ]
    snapshots = [(-1, None), *((n, random_ts(0, 200)) for n in range(count))]
    joined_df = intervals.join_snapshots(
        spark.createDataFrame(spans, "id long, since timestamp, till timestamp"),
        spark.createDataFrame(snapshots, "snapshot_id long, as_of timestamp"),
        "since",
        "till",
    )
    assert tuples(joined_df, "id", "snapshot_id") == [
        (span_id, snapshot_id)
        for span_id, valid_from, valid_to in spans
        for snapshot_id, as_of in snapshots[1:]
        if valid_from <= as_of and (valid_to is None or as_of < valid_to)
    ]


def test_finds_overlapping_interval_pairs(spark, rng):
    spans = [
        (key, start, start + rng.randint(-1, 9))
        for key in "ab"
        for start in range(0, 40, 2)
    ]
    df = spark.createDataFrame(spans, "key string, valid_from long, valid_to long")
    assert tuples(intervals.find_overlapping_pairs(df, ["key"])) == [
        (a[0], a[1], b[1], min(a[2], b[2]))
        for a, b in combinations(spans, 2)
        if a[0] == b[0] and min(a[2], b[2]) > b[1]
    ]


def test_connected_components_on_path_star_and_cycle_graphs(spark, rng):
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((100, leaf) for leaf in range(101, 150)),
        *[(150, 151), (151, 152), (152, 150), (151, 150), (153, 153)],
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    expected = (range(100), range(100, 150), range(150, 153))
    assert tuples(components_df, "nodes") == [(list(nodes),) for nodes in expected]


@cache
def edits(a: str, b: str) -> int:
    if not (a and b):
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_finds_all_pairs_within_edit_distance(spark, rng, limit):
    words = [
        "".join(rng.choices("ab\U0001f31f", k=rng.randint(0, 7))) for _ in range(90)
    ]
    rows = [(n, rng.choice(["x", None]), word) for n, word in enumerate(words)]
    df = spark.createDataFrame(rows, "id long, area string, word string")
    pairs_df = find_similar_pairs(df, ["area"], "word", limit)
    assert tuples(
        pairs_df, "least(a.id, b.id)", "greatest(a.id, b.id)", "distance"
    ) == [
        (a[0], b[0], edits(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and edits(a[2], b[2]) <= limit
    ]


@pytest.mark.parametrize(("distinct", "clusters"), [(0, 0), (2, 2), (60, 4)])
def test_kmeans_converges_without_empty_clusters(spark, rng, distinct, clusters):
    points = np.array(
        [[rng.random(), rng.random() * (n % 2)] for n in range(distinct)] * 3
    )
    entries = [
        (n, 0, axis, float(value))
        for (n, axis), value in np.ndenumerate(points)
        if value
    ]
    df = spark.createDataFrame(
        entries, "point long, label int, axis long, value double"
    )
    assignments, means = map(tuples, kmeans(df, 4))
    labels = np.array([label for _, label, _ in assignments])
    centroids = np.zeros((clusters, 2))
    for label, axis, mean in means:
        centroids[label, axis] = mean
    assert set(labels) == set(range(clusters))
    for point_id, label, distance in assignments:
        assert centroids[label] == pytest.approx(points[labels == label].mean(axis=0))
        assert distance == pytest.approx(
            min(((centroids - points[point_id]) ** 2).sum(axis=1))
        )
