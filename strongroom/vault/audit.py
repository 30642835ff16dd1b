"""Integrity checks for constraints file storage can't enforce. A valid vault yields no rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_diff
from strongroom.functions.measures import total
from strongroom.functions.times import END_OF_TIME
from strongroom.model import LOAD_COLUMNS
from strongroom.operators.combine import union_by_name
from strongroom.operators.constraints import KeyCheck
from strongroom.operators.intervals import find_overlapping_pairs
from strongroom.operators.keys import (
    has_null,
    explode_hub_references,
    with_expected_link_hash,
)
from strongroom.operators.ranking import number_rows
from strongroom.vault.tables import VaultTables


def build_row_inventory(vault: VaultTables) -> DataFrame:
    """List each vault row's table, hash key, member position, hash diff and load metadata."""
    model = vault.model
    default_member_exprs = ["0 AS sub_id", "CAST(NULL AS BINARY) AS hash_diff"]
    hash_key_columns = [*model.hub_hashes, model.link_hash, model.link_hash]
    return union_by_name(
        (
            vault.history if table == model.satellite_table else vault.read(table)
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"{hash_key} AS hash_key",
            *(
                ["sub_id", "hash_diff"]
                if table == model.satellite_table
                else default_member_exprs
            ),
            *LOAD_COLUMNS,
        )
        for table, hash_key in zip(model.tables, hash_key_columns, strict=True)
    )


def declared_key_checks(vault: VaultTables) -> list[KeyCheck]:
    """Build checks for the vault's primary keys, business keys and satellite member positions."""
    model = vault.model
    link_df = vault.link
    satellite_df = vault.history
    key_specs = [
        (hub.table, vault.hub(hub), hub.hash_key, hub.columns) for hub in model.hubs
    ]
    key_specs.append((model.link_table, link_df, model.link_hash, model.hub_hashes))
    return [
        *(
            KeyCheck(table.name, "primary", df, [hash_key])
            for table, df, hash_key, _ in key_specs
        ),
        *(
            KeyCheck(table.name, "business", df, business_key)
            for table, df, _, business_key in key_specs
        ),
        KeyCheck(model.satellite_table.name, "primary", satellite_df, model.member_key),
        KeyCheck(
            model.satellite_table.name,
            "member",
            satellite_df,
            [model.link_hash, "sub_id"],
        ),
    ]


def hash_collisions(vault: VaultTables, staged: DataFrame) -> DataFrame:
    """Return staged or stored business keys whose hub hash collides with another key's."""
    collision_dfs = []
    for hub in vault.model.composite_hubs:
        group_columns = [hub.hash_key, *hub.columns]
        staged_keys_df = (
            staged.filter(~has_null(hub.columns))
            .groupBy(hub.columns)
            .count()
            .withColumn(hub.hash_key, F.unhex(vault.model.hashing.key_hex(hub.columns)))
            .selectExpr(*group_columns, "false AS stored", "count")
        )
        collision_dfs.append(
            staged_keys_df.union(
                vault.hub(hub).selectExpr(*group_columns, "true", "0L")
            )
            .groupBy(*group_columns)
            .agg(
                F.max("stored").alias("is_stored"), F.sum("count").alias("staged_rows")
            )
            .selectExpr("*", f"count(*) OVER (PARTITION BY {hub.hash_key}) AS keys")
            .filter("keys > 1")
            .selectExpr("*", f"'{hub.name}' AS hub_name", f"{hub.hash_key} AS hash_key")
        )
    key_columns = [name for hub in vault.model.composite_hubs for name in hub.columns]
    return union_by_name(collision_dfs).select(
        "hub_name", "hash_key", *key_columns, "is_stored", "staged_rows"
    )


def hub_hashes(vault: VaultTables) -> DataFrame:
    """Return the ``hub_name`` and ``hub_hash`` of every hub row."""
    return union_by_name(
        vault.hub(hub).selectExpr(
            f"'{hub.name}' AS hub_name", f"{hub.hash_key} AS hub_hash"
        )
        for hub in vault.model.hubs
    )


def orphans(vault: VaultTables) -> DataFrame:
    """Return orphaned hash references and links with no satellite rows, labeled by ``problem``."""
    model = vault.model
    link_hash = vault.model.link_hash
    agg_exprs = [
        F.count("*").alias("row_count"),
        F.min("s_load_dts").alias("first_load"),
    ]
    missing_hubs_df = (
        explode_hub_references(vault.link, model, "s_load_dts")
        .groupBy("hub_name", "hub_hash")
        .agg(*agg_exprs)
        .join(hub_hashes(vault), ["hub_name", "hub_hash"], "left_anti")
        .selectExpr("'missing_' || hub_name", "hub_hash", "row_count", "first_load")
    )
    unmatched_links_df = (
        vault.history.groupBy(link_hash)
        .agg(*agg_exprs)
        .join(vault.link.select(link_hash, "s_load_dts"), link_hash, "full")
        .filter("row_count IS NULL OR s_load_dts IS NULL")
        .selectExpr(
            "if(row_count IS NULL, 'no_members', 'missing_link') AS problem",
            f"{link_hash} AS hash_key",
            "coalesce(row_count, 1) AS row_count",
            "coalesce(first_load, s_load_dts) AS first_load",
        )
    )
    return unmatched_links_df.union(missing_hubs_df)


def wrong_hashes(vault: VaultTables) -> DataFrame:
    """Return rows whose stored hash differs from the hash recomputed from their values."""
    model = vault.model
    link_hash = vault.model.link_hash

    def find_mismatches(
        table_name: str,
        df: DataFrame,
        key_column: str,
        hash_column: str,
        *extra_columns: str,
    ) -> DataFrame:
        return df.filter(f"{hash_column} != expected_hash").selectExpr(
            f"'{table_name}' AS table_name",
            f"{key_column} AS hash_key",
            *extra_columns,
            f"{hash_column} AS stored_hash",
            "expected_hash",
        )

    members_df = vault.history.withColumn("expected_hash", hash_diff(model.payload))
    links_df = with_expected_link_hash(vault.link, model, "expected_hash")
    member_columns = ("sub_id", "valid_from")
    mismatch_dfs = [
        find_mismatches(
            model.satellite_table.name,
            members_df,
            link_hash,
            "hash_diff",
            *member_columns,
        ),
        find_mismatches(model.link_table.name, links_df, link_hash, link_hash),
    ]
    for hub in model.hubs:
        expected_hash = F.unhex(model.hashing.key_hex(hub.columns))
        hub_df = vault.hub(hub).withColumn("expected_hash", expected_hash)
        mismatch_dfs.append(
            find_mismatches(hub.table.name, hub_df, hub.hash_key, hub.hash_key)
        )
    return union_by_name(mismatch_dfs)


def misnumbered_members(vault: VaultTables) -> DataFrame:
    """Return members whose ``sub_id`` differs from what loading their version's rows would assign.

    A gap in the sequence indicates that a legacy reload omitted members. Redelivering exactly the
    stored rows for such a link is detected as a change.
    """
    model = vault.model
    members_df = vault.history.select(*model.member_key, *model.payload, "is_active")
    order_by = [*map(F.asc_nulls_last, model.payload), "sub_id"]
    numbered_df = number_rows(
        members_df, [model.link_hash, "valid_from"], order_by, "expected_sub_id"
    )
    return numbered_df.filter("sub_id != expected_sub_id").drop(*model.payload)


def validity_overlaps(vault: VaultTables) -> DataFrame:
    """Return pairs of rows for the same member position whose validity intervals overlap."""
    position_key = [vault.model.link_hash, "sub_id"]
    intervals_df = vault.history.withColumn(
        "valid_to", F.expr(f"coalesce(valid_to, {END_OF_TIME})")
    )
    return find_overlapping_pairs(intervals_df, position_key).selectExpr(
        *position_key,
        "earlier_from",
        "later_from",
        "(unix_micros(overlap_end) - unix_micros(later_from)) DIV 1000000 AS overlap_seconds",
    )


def find_lost_members(vault: VaultTables, measures: Sequence[str]) -> DataFrame:
    """Find member positions with no active row and sum their latest ``measures`` per link."""
    link_hash = vault.model.link_hash
    positions_df = vault.history.groupBy(link_hash, "sub_id").agg(
        F.expr("NOT bool_or(is_active) AS is_lost"),
        *(F.max_by(name, "valid_from").alias(name) for name in measures),
    )
    return (
        positions_df.groupBy(link_hash)
        .agg(
            F.count("*").alias("positions"),
            F.count_if("is_lost").alias("lost_positions"),
            F.bool_and("is_lost").alias("all_lost"),
            *(
                total(f"if(is_lost, {name}, NULL)").alias(f"lost_{name}")
                for name in measures
            ),
        )
        .filter("lost_positions > 0")
    )
