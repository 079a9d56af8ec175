"""Core tables of the bronze, silver and gold layers.

Trips are partitioned by `file_day`, the sequence number of the daily file that delivered the row. Unlike the
trip date it cannot hold dirty values, and old partitions stop being rewritten once their trips stop changing.
"""

from __future__ import annotations

from farehouse.schemas import ROLES
from farehouse.sources.warehouse import TableSpec

RAW_PEOPLE = {role: TableSpec("bronze", f"{role.name}s_raw") for role in ROLES}
REJECTED_PEOPLE = {
    role: TableSpec("bronze", f"{role.name}s_quarantine") for role in ROLES
}
RAW_TRIPS = TableSpec("bronze", "trips_raw", partition_by="file_day")
REJECTED_LINES = TableSpec("bronze", "trip_lines_quarantine", partition_by="file_day")

CLEAN_PEOPLE = {role: TableSpec("silver", f"{role.name}s_clean") for role in ROLES}
CLEAN_TRIPS = TableSpec("silver", "trips_clean", partition_by="file_day")

ENRICHED_TRIPS = TableSpec("gold", "trips_enriched")
