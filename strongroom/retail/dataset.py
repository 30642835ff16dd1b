"""Named accessors for the retail warehouse's input tables."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.times import as_utc
from strongroom.operators.staging import add_delivery_metadata
from strongroom.retail.model import (
    DELIVERIES,
    KEY_REQUESTS,
    RETAIL,
    SNAPSHOT_TIMES,
    STAGED_SALES,
)
from strongroom.sources.dataset import Dataset
from strongroom.sources.records import from_records
from strongroom.vault.tables import VaultTables

# A hub name followed by the column values of one business key, as strings.
type BusinessKey = Sequence[str]


class RetailData(Dataset):
    """An input directory containing staged sales, delivery metadata and a stored vault."""

    @property
    def vault(self) -> VaultTables:
        return VaultTables(RETAIL.as_stored(self.snapshot.marks), self.read, self.has)

    def vault_of(self, months: Sequence[date]) -> VaultTables:
        """Return the vault filtered to links in the given reporting months, or all if empty."""
        month_filter = F.col("report_period").isin(list(months))
        return self.vault.of_shard_keys(month_filter) if months else self.vault

    def snapshots(self, as_of: Sequence[datetime]) -> DataFrame:
        """Return the ``as_of`` timestamps numbered from 1, or read ``snapshot_times`` if empty."""
        if not as_of:
            return self.read(SNAPSHOT_TIMES)
        rows = (
            {"snapshot_id": n, "as_of": as_utc(ts)} for n, ts in enumerate(as_of, 1)
        )
        return from_records(self.spark, rows, SNAPSHOT_TIMES.schema)

    def requests(
        self, keys: Sequence[BusinessKey], as_of: Sequence[datetime] = ()
    ) -> DataFrame:
        """Build one lookup request per business key and ``as_of`` timestamp (default: now).

        Falls back to the ``key_requests`` table if ``keys`` is empty.
        """
        if not keys:
            return self.read(KEY_REQUESTS)
        numbered_requests = enumerate(product(keys, as_of or [datetime.now(UTC)]), 1)
        rows = (
            {
                "request_id": n,
                "hub_name": hub_name,
                "key_values": values,
                "as_of": as_utc(ts),
            }
            for n, ((hub_name, *values), ts) in numbered_requests
        )
        return from_records(self.spark, rows, KEY_REQUESTS.schema)

    @property
    def staged(self) -> DataFrame:
        return self.read(STAGED_SALES)

    @property
    def deliveries(self) -> DataFrame:
        return self.read(DELIVERIES)

    @property
    def stamped(self) -> DataFrame:
        """The staged rows of registered deliveries, with load timestamp and record source."""
        return add_delivery_metadata(self.staged, self.deliveries)
