"""Compare staged deliveries with each other, before or independently of loading them.

Rows are first aggregated to one per link and delivery, so window partitions are bounded by the
number of deliveries, regardless of how many members a link has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.hashing import (
    multiset_fingerprint,
    hash_diff,
    row_hash,
    set_fingerprint,
)
from strongroom.model import VaultModel
from strongroom.operators.keys import filter_and_hash_keys
from strongroom.sources.scratch import materialize


def change_summary(
    staged: DataFrame, deliveries: DataFrame, model: VaultModel
) -> DataFrame:
    """Count the new, unchanged, changed, reverted and absent links for each delivery.

    A link is absent if it is missing from the delivery but was in an earlier one for the same month.
    """
    link_hash = model.link_hash
    versions = (
        filter_and_hash_keys(staged, model)
        .groupBy(link_hash, "delivery_id")
        .agg(multiset_fingerprint(model.payload).alias("content"))
        .join(
            deliveries.select("delivery_id", "report_period", "load_ts"), "delivery_id"
        )
    )

    def over_clause(*extra_keys: str) -> str:
        return f"OVER (PARTITION BY {', '.join([link_hash, *extra_keys])} ORDER BY load_ts)"

    compared = versions.selectExpr(
        "*", f"lag(content) {over_clause()} AS before"
    ).selectExpr(
        "*",
        f"row_number() {over_clause('content')} > 1 AS was_seen",
        f"row_number() {over_clause('report_period')} = 1 AS joins_month",
    )
    counts = compared.groupBy("delivery_id", "report_period", "load_ts").agg(
        F.expr("count_if(before IS NULL) AS new_links"),
        F.expr("count_if(content = before) AS unchanged_links"),
        F.expr("count_if(content != before) AS changed_links"),
        F.expr("count_if(content != before AND was_seen) AS reverted_links"),
        F.expr("count_if(joins_month) AS joined_links"),
        F.expr("count(*) AS links"),
    )
    cumulative_links = F.sum("joined_links").over(
        Window.partitionBy("report_period").orderBy("load_ts")
    )
    summary = counts.withColumn("absent_links", cumulative_links - F.col("links"))
    return summary.drop("report_period", "load_ts", "joined_links", "links")


def change_feed(
    staged: DataFrame, deliveries: DataFrame, model: VaultModel
) -> DataFrame:
    """Return the net change in row count per payload for each link present in a delivery.

    Each row counts as +1 for its own delivery and -1 for the next delivery containing its link.
    """
    link_hash = model.link_hash
    version_key = [link_hash, "delivery_id"]
    payload_rows = materialize(
        filter_and_hash_keys(
            staged.join(deliveries, "delivery_id", "left_semi"), model
        ).select(*version_key, *model.payload)
    )
    successor = F.lead("delivery_id").over(
        Window.partitionBy(link_hash).orderBy("load_ts")
    )
    successors = materialize(
        payload_rows.select(*version_key)
        .distinct()
        .join(deliveries.select("delivery_id", "load_ts"), "delivery_id")
        .select(*version_key, successor.alias("successor"))
        .filter("successor IS NOT NULL")
    )
    retractions = payload_rows.join(successors, version_key).selectExpr(
        link_hash, "successor AS delivery_id", *model.payload, "-1 AS change"
    )
    return (
        payload_rows.selectExpr("*", "1 AS change")
        .unionByName(retractions)
        .groupBy(*version_key, *model.payload)
        .agg(F.sum("change").alias("copies_change"))
        .filter("copies_change != 0")
        .select(
            "delivery_id",
            link_hash,
            hash_diff(model.payload).alias("hash_diff"),
            *model.payload,
            "copies_change",
        )
    )


def find_duplicate_deliveries(
    staged: DataFrame, deliveries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each non-empty delivery, find the earliest prior one with the same multiset of rows.

    Rows are shuffled as 128-bit hashes, which are as unlikely to collide as the vault's hash keys.
    """
    hash_columns = {"low": row_hash(columns, seed=1), "high": row_hash(columns, seed=2)}
    fingerprints = (
        staged.withColumns(hash_columns)
        .groupBy("delivery_id", *hash_columns)
        .count()
        .groupBy("delivery_id")
        .agg(
            F.sum("count").alias("staged_rows"),
            F.count("*").alias("distinct_rows"),
            set_fingerprint([*hash_columns, "count"]).alias("content"),
        )
        .join(deliveries.select("delivery_id", "load_ts"), "delivery_id")
    )
    content_window = Window.partitionBy(
        "content", "staged_rows", "distinct_rows"
    ).orderBy("load_ts")
    return fingerprints.withColumn(
        "original", F.first("delivery_id").over(content_window)
    ).selectExpr(
        "delivery_id",
        "staged_rows",
        "distinct_rows",
        "nullif(original, delivery_id) AS resend_of",
    )


def link_effectivity(
    staged: DataFrame, deliveries: DataFrame, model: VaultModel
) -> DataFrame:
    """Return each link's effectivity intervals, which end when a full delivery omits the link.

    After each delivery of a link, the next full delivery for its month closes the interval, unless
    the link is delivered again by then.
    """
    link_hash = model.link_hash
    distinct_keys = staged.select("delivery_id", *model.key_columns).distinct()
    link_deliveries = (
        filter_and_hash_keys(distinct_keys, model)
        .select(link_hash, "delivery_id", "report_period")
        .join(
            _next_full_deliveries(staged, deliveries), ["delivery_id", "report_period"]
        )
    )
    over_clause = f"OVER (PARTITION BY {link_hash} ORDER BY load_ts)"
    boundaries = link_deliveries.selectExpr(
        "*",
        f"lag(load_ts) {over_clause} IS NULL OR lag(closer.load_ts) {over_clause} < load_ts AS opens",
        f"lead(load_ts) {over_clause} IS NULL OR closer.load_ts < lead(load_ts) {over_clause} AS is_last",
    ).filter("opens OR is_last")
    return (
        boundaries.withColumn(
            "closer", F.expr(f"if(is_last, closer, lead(closer) {over_clause})")
        )
        .filter("opens")
        .selectExpr(
            link_hash,
            "load_ts AS effective_from",
            "closer.load_ts AS effective_to",
            "delivery_id AS opened_by",
            "closer.delivery_id AS closed_by",
        )
    )


def _next_full_deliveries(staged: DataFrame, deliveries: DataFrame) -> DataFrame:
    """For each listed delivery and month in its rows, find the next full delivery of that month."""
    months = staged.select("delivery_id", "report_period").distinct()
    delivery_months = months.join(
        deliveries.select("delivery_id", "load_ts"), "delivery_id"
    )
    full_deliveries = deliveries.filter("is_full").selectExpr(
        "report_period", "load_ts", "struct(load_ts, delivery_id) AS closer"
    )
    later_loads_window = (
        Window.partitionBy("report_period")
        .orderBy(F.unix_micros("load_ts").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    timeline = delivery_months.unionByName(full_deliveries, allowMissingColumns=True)
    with_next_full = timeline.withColumn(
        "closer", F.min("closer").over(later_loads_window)
    )
    return materialize(with_next_full.filter("delivery_id IS NOT NULL"))
