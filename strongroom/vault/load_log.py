"""Audit log of a vault's completed loads. Records what each changed and makes reruns idempotent."""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from strongroom.model import CONTROL_LAYER, LOAD_FIELDS, VaultModel
from strongroom.sources.records import Record, from_records
from strongroom.sources.table import Table, column
from strongroom.sources.warehouse import Transaction
from strongroom.vault.intake import LoadBatch
from strongroom.vault.quarantine import HASH_COLLISION, NULL_KEY

LOAD_SCHEMA = StructType(
    [column("load_id", LongType(), "The loaded delivery"), *LOAD_FIELDS]
)
QUARANTINE_COUNTERS = {NULL_KEY: "null_key_rows", HASH_COLLISION: "collision_rows"}
# Tracks the last commit that modified the vault outside of a logged load.
REWRITTEN_MARK = "vault_rewritten"
# Statuses of loads that left no rows in the vault: rejected for a null key, arrived after a
# later load, or permanently rolled back.
REJECTED = "rejected"
LATE = "late"
UNDONE = "undone"

# Row counts keyed by load timestamp and log counter name.
type Counts = Counter[tuple[datetime, str]]


def latest_load_mark(model: VaultModel) -> str:
    """Return the name of the mark that stores the satellite's load watermark, in microseconds."""
    return f"latest_load_{model.link.name}"


def shard_mark(model: VaultModel, shard: str) -> str:
    """Return the name of the mark that stores the last commit to deliver a link to a shard.

    ``shard`` is a hash key of the sharding hub.
    """
    return f"delivered_{model.link.name}/{shard}"


def shards_delivered_since(
    marks: Mapping[str, int], model: VaultModel, commit: int
) -> list[str]:
    prefix = shard_mark(model, "")
    newer_marks = (name for name, version in marks.items() if version > commit)
    return [
        name.removeprefix(prefix) for name in newer_marks if name.startswith(prefix)
    ]


def log_table(model: VaultModel) -> Table:
    counters = (
        column(name, LongType(), comment)
        for name, comment in _counter_descriptions(model).items()
    )
    return Table(
        CONTROL_LAYER,
        f"load_log_{model.link.name}",
        "Finished loads and what each one changed",
        (
            *LOAD_SCHEMA,
            column("status", StringType(), "loaded, empty, rejected, late or undone"),
            *counters,
            column(
                "shard_keys",
                ArrayType(StringType()),
                "Keys of the sharding hub it loaded",
            ),
            column(
                "commit", LongType(), "The warehouse version that made the load visible"
            ),
        ),
    )


def satellite_log_table(satellite: Table) -> Table:
    return Table(
        CONTROL_LAYER,
        f"load_log_{satellite.name}",
        "Loads of this satellite alone",
        (
            *LOAD_FIELDS,
            column("status", StringType(), "loaded or late"),
            column("staged_rows", LongType(), "Rows that the load was given"),
        ),
    )


def log_loads(
    tx: Transaction,
    loads: Sequence[Record],
    batch: LoadBatch,
    skipped_loads: Mapping[datetime, str],
    change_counts: Counts,
) -> None:
    """Append a log entry for each load with its status, input row counts and ``change_counts``."""
    counts = Counter(change_counts)
    shard_keys = {load["s_load_dts"]: [] for load in loads}
    for load_slice in batch.portions:
        load_ts = load_slice.s_load_dts
        counts[load_ts, "staged_rows"] += load_slice.rows
        if load_slice.reason:
            counts[load_ts, QUARANTINE_COUNTERS[load_slice.reason]] += load_slice.rows
        elif load_ts not in skipped_loads:
            counts[load_ts, "loaded_rows"] += load_slice.rows
            if load_slice.shard_key is not None:
                shard_keys[load_ts].append(load_slice.shard_key)

    def build_entry(load: Record) -> Record:
        load_ts = load["s_load_dts"]
        status = "loaded" if counts[load_ts, "staged_rows"] else "empty"
        return {
            **load,
            "status": skipped_loads.get(load_ts, status),
            **{
                name: counts[load_ts, name]
                for name in _counter_descriptions(batch.model)
            },
            "shard_keys": sorted(shard_keys[load_ts]),
            "commit": tx.version,
        }

    log = log_table(batch.model)
    tx.append(
        log, from_records(tx.spark, map(build_entry, loads), log.schema).coalesce(1)
    )


def _counter_descriptions(model: VaultModel) -> dict[str, str]:
    return {
        "staged_rows": "Rows that the load was given",
        "null_key_rows": "Rows with a null key column",
        "collision_rows": "Rows quarantined for an ambiguous hash",
        "loaded_rows": "Rows that were merged into the vault",
        **{
            f"hub_{hub.name}_added": f"New rows of {hub.table.name}"
            for hub in model.hubs
        },
        "links_added": "New rows of the link",
        "members_added": "New rows of the satellite",
        "members_closed": "Members that the load replaced",
    }
