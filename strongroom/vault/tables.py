"""Read vault tables, resolve hashes to business keys and join links to their members."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.model import Hub, VaultModel
from strongroom.operators.satellite import get_active_members
from strongroom.sources.records import partition_values
from strongroom.sources.scratch import materialize
from strongroom.sources.table import Table


@dataclass(frozen=True)
class VaultTables:
    """Access to a model's tables through ``read``. ``has`` checks if an optional table exists.

    The joins use no broadcast hints, since any hub can be large. Spark broadcasts a table whose
    files are small enough; otherwise it shuffles both sides and splits skewed partitions.
    """

    model: VaultModel
    read: Callable[[Table], DataFrame]
    has: Callable[[Table], bool]

    def hub(self, hub: Hub) -> DataFrame:
        return self.read(hub.table)

    @property
    def link(self) -> DataFrame:
        return self.read(self.model.link_table).drop("shard")

    @property
    def satellite(self) -> DataFrame:
        """Unarchived members, including all active members."""
        return self.read(self.model.satellite_table).drop("shard")

    @property
    def history(self) -> DataFrame:
        """All members, including archived ones. Use this for historical queries."""
        if not self.has(self.model.archive_table):
            return self.satellite
        return self.satellite.unionByName(
            self.read(self.model.archive_table).drop("shard")
        )

    def in_shards(self, shards: Sequence[str | None]) -> Self:
        """Restrict the link and satellite to the given shards and the null partition."""
        shard_filter = F.col("shard").isin(list(shards)) | F.col("shard").isNull()
        return self._narrowed("shard", lambda rows: rows.filter(shard_filter))

    def of_shard_keys(self, condition: Column) -> Self:
        """Filter to links whose sharding hub row matches ``condition``, pruning other shards."""
        hash_key = self.model.shard_by.hash_key
        keys = self.hub(self.model.shard_by).filter(condition)
        hashes = partition_values(keys, hash_key)
        pruned = self.in_shards([value.hex() for value in hashes])
        return pruned._narrowed(
            hash_key, lambda rows: rows.filter(F.col(hash_key).isin(hashes))
        )

    def of_links(self, links: DataFrame) -> Self:
        """Filter to the given link hashes. For a small set, the filter runs before any shuffle."""
        link_hash = self.model.link_hash
        hashes = materialize(links.select(link_hash).distinct())
        return self._narrowed(
            link_hash, lambda rows: rows.join(hashes, link_hash, "left_semi")
        )

    def _narrowed(
        self, column_name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> Self:
        def read(table: Table) -> DataFrame:
            return (
                filter_fn(self.read(table))
                if column_name in table.schema.names
                else self.read(table)
            )

        return replace(self, read=read)

    def resolve(self, rows: DataFrame, *hubs: Hub, how: str = "left") -> DataFrame:
        """Look up the hubs' business keys by stored hash. By default, unmatched rows get nulls."""
        for hub in hubs:
            rows = rows.join(
                self.hub(hub).select(hub.hash_key, *hub.columns), hub.hash_key, how
            )
        return rows

    def with_hub_hashes(self, rows: DataFrame) -> DataFrame:
        """Add hub hashes from the link table, dropping rows with no matching link."""
        link_hash = self.model.link_hash
        return rows.join(self.link.select(link_hash, *self.model.hub_hashes), link_hash)

    def active_members(self, where: str = "true") -> DataFrame:
        """Return the active members of stored links, with their hub hashes."""
        return self.with_hub_hashes(get_active_members(self.satellite).filter(where))

    def link_totals(
        self, *aggregates: Column, by: Sequence[str] = (), where: str = "true"
    ) -> DataFrame:
        """Aggregate ``active_members``, grouped by link and the ``by`` columns.

        Aggregating before the join reduces each group to one row, regardless of how many members
        the link has.
        """
        members = get_active_members(self.satellite).filter(where)
        return self.with_hub_hashes(
            members.groupBy(self.model.link_hash, *by).agg(*aggregates)
        )
