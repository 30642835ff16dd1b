"""Load sizing estimates: key cardinality, key skew and sales quantiles."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import concat_business_key
from strongroom.model import CONTROL_LAYER, VaultModel
from strongroom.operators.keys import has_null, filter_and_hash_keys, link_fingerprint
from strongroom.operators.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    find_heavy_hitter_candidates,
    estimate_quantiles,
)
from strongroom.retail.model import CALENDAR, LOCATION, MONEY, PRODUCT, RETAIL
from strongroom.sources.table import Table
from strongroom.vault.tables import VaultTables

KEY_SKETCHES = Table(
    CONTROL_LAYER,
    "key_summaries",
    "Sketches of the links and locations of each delivery and month",
)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HOT_KEY_THRESHOLD = Fraction(1, 500)


def key_summaries(staged: DataFrame) -> DataFrame:
    """Build row counts and distinct-key sketches per delivery and month, skipping null keys."""
    return (
        staged.filter(~has_null(RETAIL.key_columns))
        .groupBy("delivery_id", "report_period")
        .agg(
            F.count("*").alias("staged_rows"),
            distinct_sketch(link_fingerprint(RETAIL)).alias("links"),
            distinct_sketch(F.xxhash64(concat_business_key(LOCATION.columns))).alias(
                "locations"
            ),
        )
    )


def key_counts(summaries: DataFrame) -> DataFrame:
    """Merge ``key_summaries`` into monthly estimates, plus a grand total row with a null month."""
    return summaries.rollup("report_period").agg(
        F.sum("staged_rows").alias("staged_rows"),
        estimate_distinct_count("links").alias("links"),
        estimate_distinct_count("locations").alias("locations"),
    )


def find_hot_links(
    staged: DataFrame, model: VaultModel, min_share: Fraction = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find link hashes that account for at least ``min_share`` of the rows with non-null keys."""
    valid_rows = staged.filter(~has_null(model.key_columns))
    candidates, total_rows = find_heavy_hitter_candidates(
        valid_rows, link_fingerprint(model), min_share
    )
    return (
        filter_and_hash_keys(candidates.groupBy(model.key_columns).count(), model)
        .groupBy(model.link_hash)
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= ceil(min_share * total_rows))
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
    )


def sales_quantiles(vault: VaultTables) -> DataFrame:
    """Estimate ``QUANTILES`` of the active members' sales per month and category."""
    # Sketch sales as integer ten-thousandths, since a double can't represent all 16 digits.
    scale_factor = 10**MONEY.scale
    estimates = estimate_quantiles(
        F.expr(f"CAST(sales * {scale_factor} AS BIGINT)"), QUANTILES.values()
    )
    quantile_cols = (
        F.expr(f"CAST(estimates[{n}] AS DECIMAL(20, 0)) / {scale_factor}")
        .cast(MONEY)
        .alias(name)
        for n, name in enumerate(QUANTILES)
    )
    return (
        vault.resolve(vault.active_members("sales IS NOT NULL"), CALENDAR, PRODUCT)
        .groupBy("report_period", "category")
        .agg(F.count("*").alias("members"), estimates.alias("estimates"))
        .select("report_period", "category", "members", *quantile_cols)
    )
