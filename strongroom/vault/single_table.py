"""Load hubs, the link or the satellite individually, for repairs or separately scheduled tables.

All loaders expect rows that include their delivery's load columns, and are idempotent.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from strongroom.model import Hub, VaultModel
from strongroom.operators.keys import key_combinations
from strongroom.operators.legacy_reload import apply_legacy_reload
from strongroom.operators.satellite import build_members
from strongroom.session import run_concurrently
from strongroom.sources.table import Table
from strongroom.sources.warehouse import Transaction, Warehouse
from strongroom.vault.admission import merge_pending_loads
from strongroom.vault.intake import LoadBatch
from strongroom.vault.load_log import (
    REWRITTEN_MARK,
    Counts,
    latest_load_mark,
    log_table,
)
from strongroom.vault.loader import Vault
from strongroom.vault.merge import merge_hubs, merge_link, merge_satellite
from strongroom.vault.quarantine import null_key_table
from strongroom.vault.tables import VaultTables


def legacy_table(model: VaultModel) -> Table:
    satellite = model.satellite_table
    columns = tuple(
        field for field in satellite.columns if field.name != satellite.partition_by
    )
    description = "The satellite as the legacy close-all, insert-changed rule leaves it"
    return Table(satellite.layer, f"{satellite.name}_legacy", description, columns)


def load_hubs(vault: Vault, rows: DataFrame, hubs: Sequence[Hub]) -> None:
    """Insert new keys into the given hubs. Each hub skips only rows with a null in its own key."""
    with vault.loading() as tx:
        merge_hubs(tx, vault.model, rows, hubs)
        tx.marks[REWRITTEN_MARK] = tx.version


def load_link(vault: Vault, rows: DataFrame) -> None:
    """Insert new key combinations into the link, even if their keys are missing from the hubs."""
    with vault.loading() as tx:
        batch = LoadBatch.screen(vault.model, rows)
        combinations = key_combinations(batch.sound_rows, vault.model)
        merge = partial(merge_link, tx, vault.model, combinations, batch.shards)
        _merge_excluding_null_keys(tx, batch, merge)


def load_satellite(vault: Vault, rows: DataFrame) -> None:
    """Merge unprocessed loads into the satellite.

    A load older than one already processed is logged as late, and its rows are quarantined.
    """
    model = vault.model
    watermark = latest_load_mark(vault.model)

    def merge(tx: Transaction, pending_rows: DataFrame) -> None:
        batch = LoadBatch.screen(model, pending_rows)
        _merge_excluding_null_keys(tx, batch, partial(merge_satellite, tx, batch))

    with vault.loading() as tx:
        merge_pending_loads(
            tx,
            rows,
            partial(merge, tx),
            model.satellite_table,
            watermark,
            log_table(model),
        )


def load_legacy_satellite(
    target: Warehouse, source: VaultTables, rows: DataFrame
) -> DataFrame:
    """Apply the legacy reload to the source satellite and write the result to a separate table."""
    model = source.model
    with target.transaction() as tx:
        members = build_members(rows, model).drop("shard")
        reloaded = apply_legacy_reload(members, source.history, model)
        return tx.replace(legacy_table(model), reloaded)


def _merge_excluding_null_keys(
    tx: Transaction, batch: LoadBatch, merge: Callable[[], Counts]
) -> None:
    writes = [merge] if batch.sound_portions else []
    if batch.faulty_loads:
        null_keys = batch.held_rows.drop("reason")
        writes.append(
            partial(tx.replace_their_partitions, null_key_table(batch.model), null_keys)
        )
    run_concurrently(tx.spark, writes)
    tx.marks[REWRITTEN_MARK] = tx.version
