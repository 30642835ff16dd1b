"""Look up business keys in bulk by hashing the keys instead of joining to the hubs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.measures import TOTAL, sum_columns
from strongroom.operators.intervals import join_snapshots
from strongroom.operators.keys import HUB_KEY, explode_hub_references
from strongroom.operators.ranking import running_totals
from strongroom.sources.scratch import materialize
from strongroom.vault.tables import VaultTables
from strongroom.vault.time_travel import effective_intervals


def with_hub_hash(vault: VaultTables, requests: DataFrame) -> DataFrame:
    """Add the ``hub_hash`` of each request's ``key_values``, or null if the key is incomplete."""
    key_hex = vault.model.hashing.listed_key_hex("key_values")
    return requests.withColumn("hub_hash", F.unhex(key_hex))


def lookup_links(vault: VaultTables, requests: DataFrame) -> DataFrame:
    """Return links that reference a requested key, once per hub, with its ``requests`` count."""
    requested_keys = (
        with_hub_hash(vault, requests)
        .groupBy(*HUB_KEY)
        .agg(F.count("*").alias("requests"))
    )
    hub_refs = explode_hub_references(vault.link, vault.model, vault.model.link_hash)
    return hub_refs.join(materialize(requested_keys), HUB_KEY)


def lookup_totals(
    vault: VaultTables, requests: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return the point-in-time link count, member count and sums of ``measures`` for each request.

    Only the links of requested keys are read. Individual requests are never joined to them, because
    a hot key can match most links. Instead, each interval emits a positive delta at its start and a
    negative delta at its end. Deltas are summed per key and timestamp, and each request reads the
    running total for its key.
    """
    link_hash = vault.model.link_hash
    metrics = ["links", "members", *measures, *(f"{name}_terms" for name in measures)]
    hub_refs = materialize(
        lookup_links(vault, requests.filter("as_of IS NOT NULL")).drop("requests")
    )
    deltas = _link_deltas(vault.of_links(hub_refs), measures, metrics)
    key_deltas = (
        deltas.join(hub_refs, link_hash)
        .groupBy(*HUB_KEY, "as_of")
        .agg(*sum_columns(*metrics))
    )

    # A null as_of sorts before every delta, so its running totals are zero.
    hashed_requests = with_hub_hash(vault, requests).select(
        *HUB_KEY, "as_of", "request_id"
    )
    timeline = materialize(
        key_deltas.unionByName(hashed_requests, allowMissingColumns=True)
    )
    delta_exprs = {name: F.expr(f"coalesce({name}, 0)") for name in metrics}
    return (
        running_totals(timeline, HUB_KEY, ["as_of", "request_id"], delta_exprs)
        .filter("request_id IS NOT NULL")
        .selectExpr(
            "request_id",
            "links",
            "members",
            *(
                f"CAST(if({m}_terms > 0, {m}, NULL) AS {TOTAL}) AS {m}"
                for m in measures
            ),
        )
    )


def lookup_versions(
    vault: VaultTables, requests: DataFrame, snapshots: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the effective version and its aggregates per snapshot and link of a requested key."""
    intervals = effective_intervals(
        vault.of_links(lookup_links(vault, requests)), *aggregates
    )
    return join_snapshots(intervals, snapshots, "valid_from", "until")


def _link_deltas(
    vault: VaultTables, measures: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return the signed deltas of each link's ``metrics`` at each ``as_of`` timestamp."""
    link_hash = vault.model.link_hash
    intervals = effective_intervals(
        vault,
        F.count("*").alias("members"),
        *sum_columns(*measures),
        *(F.count(name).alias(f"{name}_terms") for name in measures),
    ).filter("until IS NULL OR until > valid_from")
    # Count a link once per version, for the duration of that version's longest interval.
    version_window = Window.partitionBy(link_hash, "valid_from").orderBy(
        F.desc_nulls_first("until")
    )
    return (
        intervals.withColumn(
            "links", (F.row_number().over(version_window) == 1).cast("long")
        )
        .selectExpr("*", "stack(2, valid_from, 1Y, until, -1Y) AS (as_of, sign)")
        .filter("as_of IS NOT NULL")
        .selectExpr(
            link_hash, "as_of", *(f"sign * {name} AS {name}" for name in metrics)
        )
    )
