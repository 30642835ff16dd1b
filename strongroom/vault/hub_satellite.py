"""Load a hub's attribute satellite from an independently scheduled source."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_diff
from strongroom.functions.times import END_OF_TIME
from strongroom.model import HubSatellite
from strongroom.operators.keys import has_null
from strongroom.operators.ranking import first_per_key
from strongroom.session import run_concurrently
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import Transaction
from strongroom.vault.admission import merge_pending_loads
from strongroom.vault.loader import Vault
from strongroom.vault.merge import merge_hubs
from strongroom.vault.quarantine import NULL_KEY, set_aside_table


def latest_export_mark(satellite: HubSatellite) -> str:
    """Return the name of the mark that stores the satellite's load watermark, in microseconds."""
    return f"latest_load_{satellite.table.name}"


def load_hub_satellite(
    vault: Vault, satellite: HubSatellite, records: DataFrame, edit: str
) -> None:
    """Merge unprocessed exports into the satellite and insert their new keys into the hub.

    ``records`` contains the hub's key, the attributes and the load columns; records sharing a load
    timestamp form an export. Each export is deduplicated by key, keeping the highest ``edit``. That
    record opens a new version if its attributes changed. Keys missing from an export are left
    unchanged. Records with a null key and late-arriving exports are quarantined.
    """
    hub, table = satellite.hub, satellite.table

    def merge(tx: Transaction, pending: DataFrame) -> None:
        has_null_key = has_null(hub.columns)
        hub_hash = F.unhex(vault.model.hashing.key_hex(hub.columns))
        hashed = pending.filter(~has_null_key).withColumn(hub.hash_key, hub_hash)
        deduplicated = materialize(
            first_per_key(hashed, [hub.hash_key, "s_load_dts"], F.desc(edit))
        )
        null_key_rows = pending.filter(has_null_key).withColumn(
            "reason", F.lit(NULL_KEY)
        )
        writes = [
            partial(merge_hubs, tx, vault.model, deduplicated, [hub]),
            partial(
                tx.replace,
                table,
                _with_new_versions(tx.read(table), deduplicated, satellite),
            ),
            partial(tx.append, set_aside_table(table), null_key_rows),
        ]
        run_concurrently(tx.spark, writes)

    with vault.loading() as tx:
        merge_pending_loads(
            tx, records, partial(merge, tx), table, latest_export_mark(satellite)
        )


def end_date_versions(versions: DataFrame, satellite: HubSatellite) -> DataFrame:
    """End-date each version at the start of its key's next version, leaving the latest open."""
    key_window = Window.partitionBy(satellite.hub.hash_key).orderBy("valid_from")
    next_from = F.lead("valid_from").over(key_window)
    return versions.withColumns(
        {
            "valid_to": F.coalesce(next_from, F.expr(END_OF_TIME)),
            "is_active": next_from.isNull(),
        }
    )


def _with_new_versions(
    existing: DataFrame, records: DataFrame, satellite: HubSatellite
) -> DataFrame:
    """Merge changed records into the existing history as new SCD Type 2 versions.

    Closed versions bypass the window, so a key's partition has only its active version and one row
    per export.
    """
    incoming = records.withColumns(
        {"hash_diff": hash_diff(satellite.columns), "valid_from": F.col("s_load_dts")}
    )
    timeline = existing.filter("is_active").unionByName(
        incoming, allowMissingColumns=True
    )
    key_window = Window.partitionBy(satellite.hub.hash_key).orderBy("valid_from")
    is_unchanged = F.col("hash_diff").eqNullSafe(F.lag("hash_diff").over(key_window))
    changes = timeline.withColumn("_is_repeat", is_unchanged).filter("NOT _is_repeat")
    return existing.filter("NOT is_active").union(
        end_date_versions(changes, satellite).select(existing.columns)
    )
