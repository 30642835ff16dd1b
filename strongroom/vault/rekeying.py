"""Migrate a vault to another hash scheme, such as one that avoids separator collisions."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from strongroom.functions.hashing import SHA256, HashScheme
from strongroom.model import CONTROL_LAYER, HubSatellite
from strongroom.operators.combine import union_by_name
from strongroom.operators.keys import with_expected_link_hash, with_shard
from strongroom.operators.satellite import restore_hash_diff, strip_hash_diff
from strongroom.sources.records import partition_values
from strongroom.sources.scratch import materialize, scratch_scope
from strongroom.sources.table import Table, column
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.bookkeeping import control_tables
from strongroom.vault.loader import Vault
from strongroom.vault.merge import HASH_COLLISIONS, repartition_by_shard
from strongroom.vault.tables import VaultTables

KEY_MAP = Table(
    CONTROL_LAYER,
    "key_map",
    "The new hash of every hub and link row of the vault that was rekeyed",
    (
        column("table_name", StringType(), "The hub or link"),
        column("old_hash", BinaryType(), "The row's hash before"),
        column(
            "new_hash",
            BinaryType(),
            "Its hash now; null for a link that lacks a hub row",
        ),
    ),
)
UNKEYED_LINKS = Table(
    CONTROL_LAYER, "unkeyed_links", "Links that got no new key, unchanged"
)
UNKEYED_MEMBERS = Table(
    CONTROL_LAYER, "unkeyed_members", "Members that got no new key, unchanged"
)


def unkeyed_table(satellite: HubSatellite) -> Table:
    description = "Versions without a hub row, which got no new key, unchanged"
    return Table(CONTROL_LAYER, f"unkeyed_{satellite.name}", description)


def rekey(
    source: VaultTables, target: Warehouse, hashing: HashScheme = SHA256
) -> Vault:
    """Rehash the stored business keys and write the vault and ``KEY_MAP`` to ``target``.

    A link with a missing hub row has no business key to hash. Such links, their members and
    orphaned members are quarantined. The archive, logs and rejected rows are migrated too, so the
    returned vault resumes loading where the source left off. ``target`` may be the source warehouse.
    """
    model = replace(source.model, hashing=hashing)
    link_hash = model.link_hash
    writes = {
        table: source.read(table)
        for table in control_tables(model)
        if source.has(table)
    }
    if HASH_COLLISIONS in writes:
        kept_key_hash = F.unhex(hashing.listed_key_hex("kept_key"))
        writes[HASH_COLLISIONS] = writes[HASH_COLLISIONS].withColumn(
            "hub_hash", kept_key_hash
        )

    key_maps, link = [], source.link
    for hub in model.hubs:
        rows = source.hub(hub).withColumn(
            "new_hash", F.unhex(hashing.key_hex(hub.columns))
        )
        writes[hub.table] = _replace_hash_key(rows, hub.hash_key)
        key_maps.append(_build_key_map(rows, hub.table, hub.hash_key))
        hashes = rows.select(hub.hash_key, "new_hash")
        link = _replace_hash_key(link.join(hashes, hub.hash_key, "left"), hub.hash_key)
        for satellite in model.hub_satellites:
            if satellite.hub == hub and source.has(satellite.table):
                versions = source.read(satellite.table)
                keyed_versions = versions.join(hashes, hub.hash_key)
                writes[satellite.table] = _replace_hash_key(
                    keyed_versions, hub.hash_key
                )
                unkeyed_versions = versions.join(hashes, hub.hash_key, "left_anti")
                writes[unkeyed_table(satellite)] = unkeyed_versions

    vault = Vault(target, model)
    with scratch_scope(target.spark):
        link = materialize(
            with_shard(with_expected_link_hash(link, model, "new_hash"), model)
        )
        keyed_links = link.filter("new_hash IS NOT NULL")
        hashes = keyed_links.select(link_hash, "new_hash", "shard")
        shards = partition_values(keyed_links, "shard")
        for tier in (model.satellite_table, *filter(source.has, [model.archive_table])):
            members = strip_hash_diff(source.read(tier).drop("shard"), model).join(
                hashes, link_hash
            )
            members = repartition_by_shard(
                _replace_hash_key(members, link_hash), shards
            )
            writes[tier] = restore_hash_diff(members, model)
        # Materialize these so Spark knows they are small and joins without shuffling the tables.
        unkeyed_links = materialize(link.filter("new_hash IS NULL").select(link_hash))
        orphans = (
            source.history.select(link_hash)
            .distinct()
            .join(keyed_links, link_hash, "left_anti")
        )
        orphans = materialize(orphans.withColumnRenamed(link_hash, "_stray"))
        is_orphan = F.expr(f"{link_hash} <=> _stray")
        writes |= {
            model.link_table: repartition_by_shard(
                _replace_hash_key(keyed_links, link_hash), shards
            ),
            UNKEYED_LINKS: source.link.join(unkeyed_links, link_hash, "left_semi"),
            UNKEYED_MEMBERS: source.history.join(orphans, is_orphan, "left_semi"),
            KEY_MAP: union_by_name(
                [*key_maps, _build_key_map(link, model.link_table, link_hash)]
            ),
        }
        vault.overwrite(writes)
    return vault


def rekey_in_place(vault: Vault, hashing: HashScheme = SHA256) -> Vault:
    """Migrate a vault to ``hashing`` in place, in a single commit. Rerunning is a no-op."""
    if vault.model.hashing == hashing:
        return vault
    return rekey(vault.tables(), vault.warehouse, hashing)


def _replace_hash_key(rows: DataFrame, hash_key: str) -> DataFrame:
    return rows.drop(hash_key).withColumnRenamed("new_hash", hash_key)


def _build_key_map(rows: DataFrame, table: Table, hash_key: str) -> DataFrame:
    return rows.selectExpr(
        f"'{table.name}' AS table_name", f"{hash_key} AS old_hash", "new_hash"
    )
