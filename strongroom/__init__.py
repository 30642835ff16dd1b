"""Strongroom: Data Vault 2.0 warehouses on PySpark, from file ingestion to BI marts."""

from strongroom.model import Hub, HubSatellite, Link, Satellite, VaultModel
from strongroom.session import configure
from strongroom.sources.dataset import Dataset
from strongroom.sources.table import Table, column
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.loader import BadKeys, Vault
from strongroom.vault.tables import VaultTables

__all__ = [
    "BadKeys",
    "Dataset",
    "Hub",
    "HubSatellite",
    "Link",
    "Satellite",
    "Table",
    "Vault",
    "VaultModel",
    "VaultTables",
    "Warehouse",
    "column",
    "configure",
]
