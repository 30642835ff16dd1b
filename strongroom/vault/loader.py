"""Load staged rows into a vault. Loads are validated up front, atomic, logged and idempotent."""

import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from enum import Enum
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.errors import LoadOrderError, ModelError, NullKeyError
from strongroom.functions.times import as_utc, micros
from strongroom.model import VaultModel
from strongroom.operators.combine import union_by_name
from strongroom.operators.keys import has_null, with_expected_link_hash, with_shard
from strongroom.operators.satellite import restore_hash_diff, strip_hash_diff
from strongroom.session import run_concurrently
from strongroom.sources.records import Record, from_records, to_records
from strongroom.sources.table import Table
from strongroom.sources.warehouse import Transaction, Warehouse
from strongroom.vault.bookkeeping import control_tables
from strongroom.vault.intake import LoadBatch
from strongroom.vault.load_log import (
    LATE,
    LOAD_SCHEMA,
    REJECTED,
    REWRITTEN_MARK,
    Counts,
    latest_load_mark,
    log_loads,
    log_table,
    satellite_log_table,
    shard_mark,
)
from strongroom.vault.merge import (
    HASH_COLLISIONS,
    repartition_by_shard,
    merge_keys,
    merge_satellite,
)
from strongroom.vault.quarantine import find_colliding_keys, quarantine_table
from strongroom.vault.tables import VaultTables

logger = logging.getLogger(__name__)

DELIVERIES_PER_COMMIT = 64


class BadKeys(Enum):
    """Policy for handling rows whose business keys can't be hashed safely."""

    FAIL = "fail"
    """Raise ``NullKeyError`` on a null key and write nothing."""
    REJECT_DELIVERY = "reject-delivery"
    """Log deliveries with a null key as rejected and load the rest."""
    SET_ASIDE = "set-aside"
    """Quarantine rows with a null key and load the rest."""
    QUARANTINE = "quarantine"
    """Like ``SET_ASIDE``, but also quarantine rows whose business keys have a hash collision."""


class Vault:
    """One model's tables in a warehouse."""

    def __init__(self, warehouse: Warehouse, model: VaultModel):
        self.warehouse = warehouse
        self.model = model

    @classmethod
    def open(cls, warehouse: Warehouse, model: VaultModel) -> Self:
        """Open the vault with its stored hash scheme, which rekeying may have changed."""
        return cls(warehouse, model.as_stored(warehouse.snapshot().marks))

    @contextmanager
    def loading(self) -> Iterator[Transaction]:
        """Open a load transaction. Raise ``ModelError`` if the stored hash width doesn't match."""
        bits = self.model.hashing.bits
        with self.warehouse.transaction() as tx:
            if (
                stored_bits := tx.marks.setdefault(self.model.hashing_mark, bits)
            ) != bits:
                raise ModelError(
                    f"the vault has hashes of {stored_bits} bits, not {bits}"
                )
            yield tx

    def tables(self) -> VaultTables:
        """Return a snapshot of all tables as of the latest commit, isolated from later commits."""
        snapshot = self.warehouse.snapshot()
        return VaultTables(self.model, snapshot.read, snapshot.has_files)

    def log(self) -> DataFrame:
        """Return the load log: one row per completed load, with its change counts."""
        return self.warehouse.read(log_table(self.model))

    def create(self) -> None:
        """Register the tables with their schemas and comments. Existing tables are unchanged."""
        with self.warehouse.transaction() as tx:
            self._create(tx)

    def check_time(self, load_ts: datetime) -> None:
        """Raise ``LoadOrderError`` unless ``load_ts`` is past the watermark or reruns a ``load``."""
        watermark = self.warehouse.snapshot().marks.get(latest_load_mark(self.model))
        existing_entry = self.log().filter(F.col("load_id") == micros(load_ts))
        if (
            watermark is not None
            and watermark >= micros(load_ts)
            and existing_entry.isEmpty()
        ):
            raise LoadOrderError(f"the vault already has a load at or after {load_ts}")

    def load(
        self,
        df: DataFrame,
        load_ts: datetime,
        source: str,
        bad_keys: BadKeys = BadKeys.FAIL,
    ) -> None:
        """Load all rows as a single load identified by ``load_ts``. A rerun is a no-op."""
        self.model.check_source(df.schema)
        self.check_time(load_ts)
        load = {
            "load_id": micros(load_ts),
            "s_load_dts": as_utc(load_ts),
            "s_load_source": source,
        }
        loads = from_records(df.sparkSession, [load], LOAD_SCHEMA)
        df = df.withColumn("load_id", F.lit(load["load_id"]).cast("long"))
        self._load_pending(df, loads, bad_keys, DELIVERIES_PER_COMMIT)

    def load_deliveries(
        self,
        staged: DataFrame,
        deliveries: DataFrame,
        bad_keys: BadKeys = BadKeys.REJECT_DELIVERY,
        per_commit: int = DELIVERIES_PER_COMMIT,
    ) -> None:
        """Load the listed deliveries not yet in the log, as if sequentially in ``load_ts`` order.

        Up to ``per_commit`` deliveries are merged in one pass and committed atomically, so a
        backlog costs one shuffle of its rows instead of one shuffle of the vault per delivery. A
        delivery listed after a later one was loaded would corrupt that load's history, so it is
        logged as late without blocking the others. To load it, relist it with a new id and timestamp.
        """
        self.model.check_source(staged.schema)
        loads = deliveries.select("delivery_id", "load_ts", "load_source").toDF(
            *LOAD_SCHEMA.names
        )
        df = staged.withColumn("load_id", F.col("delivery_id"))
        self._load_pending(df, loads, bad_keys, per_commit)

    def import_tables(
        self, source: VaultTables, tables: Sequence[Table] | None = None
    ) -> None:
        """Replace the given ``tables`` (all by default) with copies from an existing vault.

        Importing a hub includes its satellites. Importing the link's satellite includes its archive
        and the logs that record which deliveries it contains.
        """
        model = self.model
        if source.model.hashing != model.hashing:
            raise ModelError("the source has another hash scheme; rekey it instead")
        copies = {table: source.read(table) for table in tables or model.tables}
        optional_tables = [
            sat.table for sat in model.hub_satellites if sat.hub.table in copies
        ]
        if model.satellite_table in copies:
            optional_tables += [model.archive_table, *control_tables(model)]
            if self.tables().has(model.archive_table):
                copies[model.archive_table] = copies[model.satellite_table].limit(0)
        copies |= {
            table: source.read(table) for table in optional_tables if source.has(table)
        }
        if model.shard_by is not None and model.link_table in copies:
            # An edited link row may point to a different shard than deliveries with its hash go to.
            link = with_shard(
                with_expected_link_hash(source.link, model, "_due"), model
            )
            link = link.withColumn(
                "shard", F.expr(f"if({model.link_hash} = _due, shard, NULL)")
            )
            copies[model.link_table] = repartition_by_shard(link)
            shards = link.select(model.link_hash, "shard")
            for tier in copies.keys() & {model.satellite_table, model.archive_table}:
                members = strip_hash_diff(copies[tier].drop("shard"), model)
                members = repartition_by_shard(
                    members.join(shards, model.link_hash, "left")
                )
                copies[tier] = restore_hash_diff(members, model)
        self.overwrite(copies)

    def overwrite(self, contents: Mapping[Table, DataFrame]) -> None:
        """Overwrite entire tables in one commit, e.g. for a migration.

        Marts are fully rebuilt afterwards, and subsequent loads must be later than the imported ones.
        """
        satellite = self.model.satellite_table
        log = log_table(self.model)
        with self.warehouse.transaction() as tx:
            if log in contents:
                contents = {
                    **contents,
                    log: contents[log].withColumn("commit", F.lit(tx.version)),
                }
            writes = [partial(tx.replace, table, df) for table, df in contents.items()]
            written = dict(
                zip(contents, run_concurrently(tx.spark, writes), strict=True)
            )
            tx.marks[REWRITTEN_MARK] = tx.version
            tx.marks[self.model.hashing_mark] = self.model.hashing.bits
            if satellite in written:
                self._reset_clock(tx, written)

    def _reset_clock(self, tx: Transaction, written: Mapping[Table, DataFrame]) -> None:
        """Reset the watermark to the latest load in these tables. No-op loads appear only in logs."""
        model = self.model
        mark = latest_load_mark(self.model)
        tiers = written.keys() & {model.satellite_table, model.archive_table}
        logs = written.keys() & {
            log_table(model),
            satellite_log_table(model.satellite_table),
        }
        dfs = [written[table] for table in tiers]
        dfs += [written[table].filter("status = 'loaded'") for table in logs]
        load_times = union_by_name(
            df.selectExpr("unix_micros(s_load_dts) AS micros") for df in dfs
        )
        tx.marks.pop(mark, None)
        if latest := load_times.orderBy(F.desc("micros")).first():
            tx.marks[mark] = latest.micros

    def _create(self, tx: Transaction) -> None:
        for table in (*self.model.tables, log_table(self.model), HASH_COLLISIONS):
            tx.create(table)

    def _load_pending(
        self, df: DataFrame, loads: DataFrame, bad_keys: BadKeys, per_commit: int
    ) -> None:
        is_validated = False
        while True:
            with self.loading() as tx:
                pending = loads.join(
                    tx.read(log_table(self.model)), "load_id", "left_anti"
                )
                next_loads = to_records(
                    pending.orderBy("s_load_dts").limit(per_commit + 1)
                )
                if len(next_loads) > per_commit and not is_validated:
                    self._screen_backlog(df, pending, bad_keys)
                    is_validated = True
                if next_loads:
                    self._load_batch(tx, df, next_loads[:per_commit], bad_keys)
            if len(next_loads) <= per_commit:
                return

    def _screen_backlog(
        self, df: DataFrame, pending: DataFrame, bad_keys: BadKeys
    ) -> None:
        """Validate the whole backlog so errors in later batches surface before the first commit."""
        if not pending.groupBy("s_load_dts").count().filter("count > 1").isEmpty():
            raise LoadOrderError("two loads have the same time")
        if bad_keys is BadKeys.FAIL:
            invalid_ids = (
                df.filter(has_null(self.model.key_columns)).select("load_id").distinct()
            )
            for load in to_records(
                pending.join(invalid_ids, "load_id").orderBy("s_load_dts").limit(1)
            ):
                raise NullKeyError(
                    f"null key columns in the load of {load['s_load_dts']}"
                )

    def _load_batch(
        self, tx: Transaction, df: DataFrame, loads: list[Record], bad_keys: BadKeys
    ) -> None:
        """Validate, merge and log a batch of loads, which must be sorted by timestamp."""
        late_loads = self._advance_clock(tx, [load["s_load_dts"] for load in loads])
        self._create(tx)
        df = df.filter(F.col("load_id").isin([load["load_id"] for load in loads]))
        # Safe to broadcast: there is only one row per load in this commit.
        df = df.join(F.broadcast(from_records(tx.spark, loads, LOAD_SCHEMA)), "load_id")
        colliding_keys = None
        if bad_keys is BadKeys.QUARANTINE:
            colliding_keys = find_colliding_keys(
                tx, self.model, df.filter(~F.col("s_load_dts").isin(late_loads))
            )
        batch = LoadBatch.screen(self.model, df, colliding_keys)

        invalid_loads = batch.faulty_loads
        if invalid_loads and bad_keys is BadKeys.FAIL:
            raise NullKeyError(f"null key columns in the load of {min(invalid_loads)}")
        rejected_loads = invalid_loads if bad_keys is BadKeys.REJECT_DELIVERY else ()
        skipped_loads = dict.fromkeys(rejected_loads, REJECTED) | dict.fromkeys(
            late_loads, LATE
        )
        log_loads(
            tx,
            loads,
            batch,
            skipped_loads,
            self._write(tx, batch.without(skipped_loads)),
        )
        for load_ts in sorted(invalid_loads):
            logger.info(
                "the load of %s has bad keys; the policy is %s", load_ts, bad_keys.value
            )
        for load_ts in late_loads:
            logger.warning(
                "the load of %s is late: the vault already has a later one", load_ts
            )

    def _advance_clock(
        self, tx: Transaction, load_times: list[datetime]
    ) -> list[datetime]:
        """Advance the watermark and return the late timestamps, those at or before its old value.

        ``load_times`` must be in ascending order.
        """
        if len(set(load_times)) < len(load_times):
            raise LoadOrderError("two loads have the same time")
        mark = latest_load_mark(self.model)
        watermark = tx.marks.get(mark, micros(load_times[0]) - 1)
        tx.marks[mark] = max(watermark, micros(load_times[-1]))
        return [load_ts for load_ts in load_times if micros(load_ts) <= watermark]

    def _write(self, tx: Transaction, batch: LoadBatch) -> Counts:
        """Write all tables concurrently, since no table's new rows depend on another's.

        The key and satellite merges each scan the input. Parquet dictionary-encodes the key columns,
        so reading them twice is cheaper than materializing a shared, hashed copy of the rows.
        """
        writes = {}
        if batch.sound_portions:
            writes["members"] = partial(merge_satellite, tx, batch)
            writes["keys"] = partial(merge_keys, tx, batch)
        if batch.faulty_loads:
            writes["held"] = partial(
                tx.append, quarantine_table(self.model), batch.held_rows
            )
        results = dict(
            zip(writes, run_concurrently(tx.spark, writes.values()), strict=True)
        )
        keys_added, shards = results.get("keys", (Counter(), []))
        tx.marks.update({shard_mark(self.model, shard): tx.version for shard in shards})
        return keys_added + results.get("members", Counter())
