"""Control tables that are copied and rolled back together with their vault."""

from strongroom.model import VaultModel
from strongroom.sources.table import Table
from strongroom.vault.load_log import log_table, satellite_log_table
from strongroom.vault.merge import HASH_COLLISIONS
from strongroom.vault.quarantine import (
    null_key_table,
    quarantine_table,
    set_aside_table,
)


def control_tables(model: VaultModel) -> list[Table]:
    """Return log, report and quarantine tables. Each has ``s_load_dts`` and is created lazily."""
    satellites = [
        model.satellite_table,
        *(satellite.table for satellite in model.hub_satellites),
    ]
    return [
        log_table(model),
        quarantine_table(model),
        null_key_table(model),
        HASH_COLLISIONS,
        *map(satellite_log_table, satellites),
        *map(set_aside_table, satellites),
    ]
