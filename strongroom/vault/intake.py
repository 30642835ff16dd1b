"""Validate the keys of staged rows and count the rows before anything is written to the vault."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import concat_business_key
from strongroom.model import VaultModel
from strongroom.sources.records import to_records
from strongroom.vault.quarantine import with_quarantine_reason


@dataclass(frozen=True)
class LoadSlice:
    """The row count for one load, shard and quarantine ``reason`` (``None`` for valid rows)."""

    s_load_dts: datetime
    reason: str | None
    rows: int
    shard: str | None = None
    shard_key: str | None = None


@dataclass(frozen=True)
class LoadBatch:
    """Rows with their load columns and quarantine ``reason``, summarized in a few ``portions``."""

    model: VaultModel
    rows: DataFrame
    portions: list[LoadSlice]

    @classmethod
    def screen(
        cls, model: VaultModel, df: DataFrame, colliding_keys: DataFrame | None = None
    ) -> Self:
        """Flag rows with a null key or a key from ``find_colliding_keys``, and count all rows.

        Reads only the key columns and hashes only the shard keys.
        """
        df = with_quarantine_reason(df, model, colliding_keys)
        shard_columns = model.shard_by.columns if model.shard_by else []
        counts = df.groupBy("s_load_dts", "reason", *shard_columns).count()
        counts = counts.withColumnRenamed("count", "rows")
        if shard_columns:
            counts = counts.withColumn("shard", model.hashing.key_hex(shard_columns))
            counts = counts.withColumn("shard_key", concat_business_key(shard_columns))
        slices = [
            LoadSlice(**record) for record in to_records(counts.drop(*shard_columns))
        ]
        return cls(model, df, slices)

    @property
    def faulty_loads(self) -> set[datetime]:
        return {
            load_slice.s_load_dts for load_slice in self.portions if load_slice.reason
        }

    @property
    def sound_portions(self) -> list[LoadSlice]:
        return [load_slice for load_slice in self.portions if not load_slice.reason]

    @property
    def shards(self) -> set[str | None]:
        """The target shards of the valid rows."""
        return {load_slice.shard for load_slice in self.sound_portions}

    @property
    def sound_rows(self) -> DataFrame:
        return self.rows.filter("reason IS NULL").drop("reason")

    @property
    def held_rows(self) -> DataFrame:
        return self.rows.filter("reason IS NOT NULL")

    def without(self, load_times: Collection[datetime]) -> Self:
        """Return a copy of the batch that excludes the loads with the given timestamps."""
        return replace(
            self,
            rows=self.rows.filter(~F.col("s_load_dts").isin(list(load_times))),
            portions=[
                load_slice
                for load_slice in self.portions
                if load_slice.s_load_dts not in load_times
            ],
        )


def get_target_shards(df: DataFrame, model: VaultModel) -> list[str | None]:
    """Return the candidate shards for staged rows, reading only the sharding hub's columns."""
    if model.shard_by is None:
        return [None]
    keys = df.select(model.shard_by.columns).distinct()
    shards = keys.select(model.hashing.key_hex(keys.columns).alias("shard"))
    return [record["shard"] for record in to_records(shards)]
