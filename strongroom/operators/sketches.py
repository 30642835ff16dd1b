"""Fixed-size sketches that avoid shuffling all distinct values."""

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import row_hash
from strongroom.operators.ranking import number_rows
from strongroom.sources.records import to_records
from strongroom.sources.scratch import materialize

# 2 ** 14 HyperLogLog registers: 0.8% standard error.
HLL_LOG_SIZE = 14
# KLL sketch size: rank error is under 0.04% with 99% confidence. Exact up to this many values.
KLL_SIZE = 8192
# Number of hash buckets used for heavy hitter detection.
NUM_COUNTERS = 1 << 15
# 2 ** 12 hashes per theta sketch: similarity is exact up to that many rows, and has a standard
# error of at most 0.008 for larger inputs.
THETA_LOG_SIZE = 12


def distinct_sketch(column: Column) -> Column:
    """Aggregate a column into a mergeable HyperLogLog sketch of its distinct values."""
    return F.hll_sketch_agg(column, HLL_LOG_SIZE)


def estimate_distinct_count(sketch_column: str) -> Column:
    """Merge ``distinct_sketch`` results and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))


def estimate_quantiles(column: Column, probabilities: Iterable[float]) -> Column:
    """Aggregate integers into an array of approximate quantiles, each an actual input value."""
    return F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint(column, KLL_SIZE), F.lit(list(probabilities))
    )


def find_heavy_hitter_candidates(
    df: DataFrame, key: Column, min_fraction: Fraction
) -> tuple[DataFrame, int]:
    """Return rows whose key may account for ``min_fraction`` of all rows, and the total row count.

    Keys are counted in a fixed number of hash buckets. A heavy hitter's bucket always reaches the
    threshold, so there are no false negatives. At most ``1 / min_fraction`` buckets qualify, which
    leaves few enough candidates to count exactly.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(NUM_COUNTERS))
    bucket_counts = to_records(df.groupBy(bucket.alias("counter")).count())
    total_rows = sum(record["count"] for record in bucket_counts)
    threshold = min_fraction * total_rows
    heavy_buckets = [
        record["counter"] for record in bucket_counts if record["count"] >= threshold
    ]
    return df.filter(bucket.isin(heavy_buckets)), total_rows


def pairwise_similarity(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate the Jaccard ``similarity`` of distinct rows for each pair of groups ``a < b``.

    A single scan reduces each group to a theta sketch of its smallest row hashes. Only the
    sketches are joined, once per output row, which avoids a row-level self-join.
    """
    sketch = F.theta_sketch_agg(row_hash(columns), THETA_LOG_SIZE).alias("sketch")
    sketches = number_rows(
        materialize(df.groupBy(group_column).agg(sketch)), [], [group_column], "number"
    )
    pairs = (
        sketches.filter("number > 1")
        .selectExpr(
            "number AS number_b", "explode(sequence(1, number - 1)) AS number_a"
        )
        .repartition("number_a", "number_b")
        .join(sketches.toDF("a", "sketch_a", "number_a"), "number_a")
        .join(sketches.toDF("b", "sketch_b", "number_b"), "number_b")
    )
    # Sum the union's three disjoint parts so that identical groups have a similarity of exactly 1.
    intersection = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    only_a = F.theta_sketch_estimate(F.theta_difference("sketch_a", "sketch_b"))
    only_b = F.theta_sketch_estimate(F.theta_difference("sketch_b", "sketch_a"))
    return pairs.select(
        "a", "b", (intersection / (intersection + only_a + only_b)).alias("similarity")
    )
