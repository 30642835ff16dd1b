"""Range joins on validity intervals, implemented as equi-joins that scale with output size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Up to this many snapshots are inlined into the query plan, which avoids a shuffle.
MAX_INLINE_SNAPSHOTS = 256
# Above that limit, snapshots are joined on salted time buckets.
TIME_BUCKETS = 64
SALT_BUCKETS = 64


def join_snapshots(
    df: DataFrame, snapshots: DataFrame, start: str, end: str = "NULL"
) -> DataFrame:
    """Join each row to every snapshot with ``start <= as_of < end``; a null end is unbounded.

    ``start`` and ``end`` are SQL expressions. Adds the columns ``snapshot_id`` and ``as_of``.
    Snapshots with a null ``as_of`` match nothing.
    """
    end = f"CAST({end} AS TIMESTAMP)"
    snapshot_times = snapshots.filter("as_of IS NOT NULL").selectExpr(
        "snapshot_id", "as_of", "unix_micros(as_of) AS _micros"
    )
    head = sorted(
        snapshot_times.select("_micros", "snapshot_id").take(MAX_INLINE_SNAPSHOTS + 1)
    )
    use_buckets = len(head) > MAX_INLINE_SNAPSHOTS
    times = [micros for micros, _ in head]
    bounds = (
        snapshot_times.agg(F.min("_micros"), F.max("_micros")).first()
        if use_buckets
        else times or [0]
    )
    min_ts, max_ts = bounds[0], bounds[-1]

    # This predicate is pushed down to the scan, which enables file skipping.
    df = df.filter(
        f"{start} <= {_timestamp_sql(max_ts)} AND ({end} IS NULL OR {end} > {_timestamp_sql(min_ts)})"
    )
    if use_buckets:
        in_interval = f"{start} <= as_of AND coalesce(as_of < {end}, true)"
        return _join_by_bucket(df, snapshot_times, start, end, min_ts, max_ts).filter(
            in_interval
        )

    literals = ", ".join(f"({key}L, {_timestamp_sql(micros)})" for micros, key in head)
    array_sql = f"CAST(array({literals}) AS ARRAY<STRUCT<snapshot_id: BIGINT, as_of: TIMESTAMP>>)"
    indexed = df.selectExpr(
        "*",
        f"{_count_before_sql(start, times)} AS _low",
        f"{_count_before_sql(end, times)} AS _high",
    ).filter("_high > _low")
    matches_sql = f"inline(slice({array_sql}, _low + 1, greatest(_high - _low, 0)))"
    return indexed.selectExpr("*", matches_sql).drop("_low", "_high")


def _timestamp_sql(micros: int) -> str:
    return f"timestamp_micros({micros}L)"


def _count_before_sql(timestamp: str, times: Sequence[int], offset: int = 0) -> str:
    """Build a SQL binary search counting sorted ``times`` before ``timestamp`` (all if null)."""
    if not times:
        return str(offset)
    middle = len(times) // 2
    lower = _count_before_sql(timestamp, times[:middle], offset)
    upper = _count_before_sql(timestamp, times[middle + 1 :], offset + middle + 1)
    return f"if({timestamp} <= {_timestamp_sql(times[middle])}, {lower}, {upper})"


def _join_by_bucket(
    df: DataFrame,
    snapshot_times: DataFrame,
    start: str,
    end: str,
    min_ts: int,
    max_ts: int,
) -> DataFrame:
    bucket_width = (max_ts - min_ts) // TIME_BUCKETS + 1

    def bucket_sql(micros: str) -> str:
        return f"(greatest(least({micros}, {max_ts}L), {min_ts}L) - {min_ts}L) DIV {bucket_width}L"

    bucketed_rows = df.selectExpr(
        "*", f"pmod(xxhash64(*), {SALT_BUCKETS}) AS _salt"
    ).selectExpr(
        "*",
        f"explode(sequence({bucket_sql(f'unix_micros({start})')}, {bucket_sql(f'unix_micros({end})')}))"
        " AS _bucket",
    )
    bucketed_snapshots = snapshot_times.selectExpr(
        "snapshot_id",
        "as_of",
        f"{bucket_sql('_micros')} AS _bucket",
        f"explode(sequence(0L, {SALT_BUCKETS - 1})) AS _salt",
    )
    return bucketed_rows.join(bucketed_snapshots, ["_bucket", "_salt"]).drop(
        "_bucket", "_salt"
    )


def find_overlapping_pairs(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find overlapping ``[valid_from, valid_to)`` pairs per key; a key's starts must be distinct.

    Returns the keys, ``earlier_from``, ``later_from`` and ``overlap_end``. A sweep line over start
    and end events finds the intervals that start within each interval, so only overlapping pairs
    are generated.
    """
    events = intervals.filter("valid_from < valid_to").selectExpr(
        *keys,
        "valid_from",
        "valid_to",
        "stack(2, valid_from, 1, valid_to, 0) AS (at, is_start)",
    )
    sweep_window = Window.partitionBy(*keys).orderBy("at", "is_start")
    numbered = (
        events.withColumn("started", F.sum("is_start").over(sweep_window))
        .groupBy(*keys, "valid_from", "valid_to")
        .agg(F.min("started").alias("number"), F.max("started").alias("last_within"))
    )
    earlier = numbered.filter("last_within > number").selectExpr(
        *keys,
        "valid_from AS earlier_from",
        "valid_to AS earlier_to",
        "explode(sequence(number + 1, last_within)) AS number",
    )
    return earlier.join(numbered.filter("number > 1"), [*keys, "number"]).selectExpr(
        *keys,
        "earlier_from",
        "valid_from AS later_from",
        "least(earlier_to, valid_to) AS overlap_end",
    )
