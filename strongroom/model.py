"""Data Vault model definitions: hubs, the link between them, and their satellites."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from strongroom.errors import ModelError
from strongroom.functions.hashing import MD5, SCHEMES_BY_BITS, HashScheme
from strongroom.sources.table import Table, column

VAULT_LAYER = "dds"
CONTROL_LAYER = "control"

LOAD_FIELDS = (
    column("s_load_dts", TimestampType(), "When the row was loaded"),
    column("s_load_source", StringType(), "The system that the row came from"),
)
LOAD_COLUMNS = [field.name for field in LOAD_FIELDS]
VERSION_FIELDS = (
    column("hash_diff", BinaryType(), "Hash of the payload"),
    column("valid_from", TimestampType(), "Start of validity"),
    column(
        "valid_to", TimestampType(), "Exclusive end of validity; year 9999 while open"
    ),
    column("is_active", BooleanType(), "Whether the row is current"),
)
SHARD_FIELD = column(
    "shard", StringType(), "Hex hash of the sharding hub; null if not known"
)
# Metadata columns that a load adds to source rows and stores with them in quarantine.
RESERVED_COLUMNS = {*LOAD_COLUMNS, "load_id", "reason", "shard"}


@dataclass(frozen=True)
class Hub:
    """A hub, defined by its business key. Key columns are hashed in declaration order."""

    name: str
    description: str
    key: tuple[StructField, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.key]

    @property
    def hash_key(self) -> str:
        return f"hk_{self.name}"

    @property
    def hash_field(self) -> StructField:
        return column(self.hash_key, BinaryType(), f"Hash of {', '.join(self.columns)}")

    @property
    def table(self) -> Table:
        columns = (self.hash_field, *self.key, *LOAD_FIELDS)
        return Table(VAULT_LAYER, f"hub_{self.name}", self.description, columns)


@dataclass(frozen=True)
class Link:
    """A relationship between business keys. Its hubs are hashed in declaration order."""

    name: str
    description: str
    hubs: tuple[Hub, ...]


@dataclass(frozen=True)
class Satellite:
    """A multi-active link satellite. Each version is a set of payload rows keyed by ``sub_id``."""

    name: str
    description: str
    payload: tuple[StructField, ...]


@dataclass(frozen=True)
class HubSatellite:
    """A hub's versioned attributes, with one row per version."""

    name: str
    description: str
    hub: Hub
    attributes: tuple[StructField, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.attributes]

    @property
    def table(self) -> Table:
        columns = (self.hub.hash_field, *self.attributes, *VERSION_FIELDS, *LOAD_FIELDS)
        return Table(VAULT_LAYER, f"sat_{self.name}", self.description, columns)


@dataclass(frozen=True)
class VaultModel:
    """The Data Vault model for one source. Models in the same warehouse may share hubs.

    With ``shard_by``, the link and satellite tables are partitioned by that hub's key, and a load
    reads and rewrites only the partitions in its batch. Choose a low-cardinality hub with only one
    or two keys per batch, such as the reporting month.
    """

    link: Link
    satellite: Satellite
    hashing: HashScheme = MD5
    shard_by: Hub | None = None
    hub_satellites: tuple[HubSatellite, ...] = ()

    def __post_init__(self) -> None:
        if not (self.hubs and self.payload and all(hub.key for hub in self.hubs)):
            raise ModelError(
                "a model needs hubs, key columns in each hub and a payload"
            )
        if self.shard_by is not None and self.shard_by not in self.hubs:
            raise ModelError(
                f"the link has no hub {self.shard_by.name} to be sharded by"
            )
        for satellite in self.hub_satellites:
            if satellite.hub not in self.hubs or not satellite.attributes:
                raise ModelError(
                    f"{satellite.name} needs attributes and one of the link's hubs"
                )
        name_counts = Counter(
            [*self.key_columns, *self.hub_hashes, *self.satellite_table.schema.names]
        )
        if duplicate_names := sorted(
            name for name, count in name_counts.items() if count > 1
        ):
            raise ModelError(
                f"columns declared more than once: {', '.join(duplicate_names)}"
            )
        if invalid_names := [
            name for name in name_counts if not (name.isascii() and name.isidentifier())
        ]:
            raise ModelError(f"not plain column names: {', '.join(invalid_names)}")

    def check_source(self, schema: StructType) -> None:
        """Raise ``ModelError`` unless the source has every declared column with its exact type.

        Types determine the string representation that is hashed: 1.5 and 1.5000 hash differently.
        """
        source_types = {field.name: field.dataType.simpleString() for field in schema}
        declared_fields = [
            *(field for hub in self.hubs for field in hub.key),
            *self.satellite.payload,
        ]
        errors = [
            f"{field.name} is {source_types.get(field.name, 'missing')}, not {expected_type}"
            for field in declared_fields
            if source_types.get(field.name)
            != (expected_type := field.dataType.simpleString())
        ]
        errors += [
            f"{name} is reserved" for name in source_types if name in RESERVED_COLUMNS
        ]
        if errors:
            raise ModelError(
                f"the source doesn't fit {self.link.name}: {'; '.join(errors)}"
            )

    def as_stored(self, metadata: Mapping[str, int]) -> Self:
        """Return this model with the hash scheme recorded in the warehouse metadata, if any."""
        bits = metadata.get(self.hashing_mark, self.hashing.bits)
        return (
            self
            if bits == self.hashing.bits
            else replace(self, hashing=SCHEMES_BY_BITS[bits])
        )

    @property
    def hashing_mark(self) -> str:
        return f"hash_bits_{self.link.name}"

    @property
    def hubs(self) -> tuple[Hub, ...]:
        return self.link.hubs

    @property
    def composite_hubs(self) -> list[Hub]:
        """Hubs with composite keys, which can collide when a value contains the separator."""
        return [hub for hub in self.hubs if len(hub.key) > 1]

    @property
    def key_columns(self) -> list[str]:
        return [name for hub in self.hubs for name in hub.columns]

    @property
    def payload(self) -> list[str]:
        return [field.name for field in self.satellite.payload]

    @property
    def hub_hashes(self) -> list[str]:
        return [hub.hash_key for hub in self.hubs]

    @property
    def link_hash(self) -> str:
        return f"hk_lnk_{self.link.name}"

    @property
    def member_key(self) -> list[str]:
        """The satellite's primary key."""
        return [self.link_hash, "sub_id", "valid_from"]

    @property
    def link_table(self) -> Table:
        hash_fields = (hub.hash_field for hub in self.hubs)
        return self._table_by_link(
            f"lnk_{self.link.name}", self.link.description, *hash_fields
        )

    @property
    def satellite_table(self) -> Table:
        return self._table_by_link(
            f"sat_{self.satellite.name}",
            self.satellite.description,
            column(
                "sub_id", IntegerType(), "Position of the member within its version"
            ),
            *self.satellite.payload,
            *VERSION_FIELDS,
        )

    @property
    def archive_table(self) -> Table:
        live_table = self.satellite_table
        return replace(
            live_table,
            name=f"{live_table.name}_archive",
            description="Long-closed members",
        )

    @property
    def tables(self) -> list[Table]:
        """The tables that every load writes."""
        return [
            *(hub.table for hub in self.hubs),
            self.link_table,
            self.satellite_table,
        ]

    def _table_by_link(
        self, name: str, description: str, *fields: StructField
    ) -> Table:
        link_hash = column(
            self.link_hash, BinaryType(), "Hash of the linked hubs' hashes"
        )
        columns = (link_hash, *fields, *LOAD_FIELDS)
        if self.shard_by is None:
            return Table(VAULT_LAYER, name, description, columns)
        return Table(
            VAULT_LAYER, name, description, (*columns, SHARD_FIELD), SHARD_FIELD.name
        )
