"""Publish the report tables as a single release of CSV files for end users and spreadsheets.

    <root>/published/release-<id>/<report name>/part-*.csv
    <root>/published/release-<id>/manifest/part-*.csv
    <root>/published/current-000001.txt

The pointer file with the highest version identifies the current release.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from farehouse.reports.catalog import REPORTS, Report
from farehouse.session import run_concurrently
from farehouse.sources.deliveries import read_csv, write_csv
from farehouse.sources.files import FileSystemFolder
from farehouse.sources.warehouse import Warehouse

_MANIFEST_SCHEMA = "report_name string, row_count bigint"
_POINTER = "current-{:06d}.txt"


def get_latest_release(warehouse: Warehouse) -> FileSystemFolder | None:
    """Return the directory of the current release, which supersedes all earlier ones, or None if there is none."""
    published_dir = warehouse.root / "published"
    version = published_dir.last_number(_POINTER)
    return (
        published_dir / published_dir.read_text(_POINTER.format(version))
        if version
        else None
    )


def list_superseded_releases(warehouse: Warehouse) -> list[str]:
    """Return the paths of all releases except the current one, including incomplete releases."""
    published_dir = warehouse.root / "published"
    current_release = get_latest_release(warehouse)
    paths = map(published_dir.path_of, published_dir.names("release-*"))
    return [
        path
        for path in paths
        if current_release is None or path != current_release.path
    ]


def publish_reports(warehouse: Warehouse) -> DataFrame:
    """Export each report table to CSV in its configured sort order and return the new release's manifest.

    The release is written in place. Its pointer file is created only after all reports and the manifest are complete.
    """
    published_dir = warehouse.root / "published"
    release_name = warehouse.root.new_name("published", "release-")
    release_dir = published_dir / release_name

    def write_report(report: Report) -> None:
        write_csv(
            report.in_listing_order(warehouse.read(report.table)),
            release_dir.path_of(report.table.name),
        )

    def write_manifest() -> None:
        row_counts = warehouse.row_counts(report.table for report in REPORTS)
        write_csv(
            row_counts.selectExpr("table_name AS report_name", "row_count"),
            release_dir.path_of("manifest"),
        )

    run_concurrently(
        warehouse.spark,
        [write_manifest, *(partial(write_report, report) for report in REPORTS)],
    )
    published_dir.create_text(
        _POINTER.format(published_dir.last_number(_POINTER) + 1), release_name
    )
    return read_csv(warehouse.spark, release_dir.path_of("manifest"), _MANIFEST_SCHEMA)
