"""Versioned Parquet tables with atomic commits.

Spark cannot merge into plain Parquet, and an in-place overwrite deletes the old data before the new
data is durable. Each write therefore goes to a new directory, and a small version file (the manifest)
then lists the directories that make up the new table version:

    <root>/<layer>/<table>/data/<write id>/[part=<value>/]*.parquet
    <root>/<layer>/<table>/versions/<number>.json

A job that fails before writing the manifest leaves the table unchanged. Commits never modify or
delete existing files, and unaffected partitions are not rewritten.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampType

from farehouse.session import use_utc, write_settings
from farehouse.sources.files import PersistentFolder
from farehouse.sources.scratch import scratch_path

LAYERS = ("bronze", "silver", "gold")
NULL_PARTITION = "null"
_VERSION_FILE = "{:010d}.json"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `partition_by` is a low-cardinality SQL expression, such as a date."""

    layer: str
    name: str
    partition_by: str | None = None


def _parse_partition_value(folder: str) -> str:
    value = unquote(folder.partition("/part=")[2])
    # Spark writes empty strings to the Hive default partition.
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else value


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer with Parquet dictionary encoding disabled for high-cardinality ID and timestamp columns."""
    plain_encoded_columns = [
        field.name
        for field in df.schema
        if field.dataType in (LongType(), TimestampType())
    ]
    return df.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in plain_encoded_columns}
    )


class Table:
    """A snapshot of a table at the time it was opened, plus any commits made through this object.

    `notes` is a small metadata dictionary committed atomically with the data; jobs use it to track
    progress. A write raises FileExistsError if another writer has committed in the meantime.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self._warehouse = warehouse
        self._folder = warehouse.root / f"{spec.layer}/{spec.name}"
        self._commit_lock = threading.Lock()
        self.version = self._folder.last_number(f"versions/{_VERSION_FILE}")
        self._state = self._state_at(self.version)
        # An existing table keeps its original partitioning, so it can be opened by name alone.
        self.spec = (
            replace(spec, partition_by=self._state["partition_by"])
            if self.exists
            else spec
        )

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> Mapping:
        return self._state["notes"]

    @property
    def partitions(self) -> set[str]:
        return {_parse_partition_value(folder) for folder in self._state["folders"]}

    def holds(self, partition: object) -> bool:
        return str(partition) in self.partitions

    def partition_value(self) -> Column:
        """Return an expression for a row's partition value as a string."""
        return F.coalesce(
            F.expr(self.spec.partition_by or "''").cast("string"), F.lit(NULL_PARTITION)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of `df`."""
        return {
            row[0] for row in df.select(self.partition_value()).distinct().collect()
        }

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        selected_partitions = (
            self.partitions if partitions is None else set(map(str, partitions))
        )
        return self._scan(
            folder
            for folder in self._state["folders"]
            if _parse_partition_value(folder) in selected_partitions
        )

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows added and the rows removed since `version`. Rewritten rows appear in both."""
        old_folders = set(self._state_at(version)["folders"])
        current_folders = set(self._state["folders"])
        return self._scan(current_folders - old_folders), self._scan(
            old_folders - current_folders
        )

    def partitions_changed_since(self, version: int) -> set[str]:
        changed_folders = set(self._state_at(version)["folders"]) ^ set(
            self._state["folders"]
        )
        return set(map(_parse_partition_value, changed_folders))

    def aligned(self, df: DataFrame, also: Iterable[str] = ()) -> DataFrame:
        """Align `df` to the table schema plus the `also` columns. Fill missing columns with null; reject unknown ones."""
        schema = StructType([*self._schema(), *(df.schema[column] for column in also)])
        if unknown := [column for column in df.columns if column not in schema.names]:
            raise ValueError(f"{self.spec.name} has no column {', '.join(unknown)}")
        missing = {
            field.name: F.lit(None).cast(field.dataType)
            for field in schema
            if field.name not in df.columns
        }
        return df.withColumns(missing).select(schema.names)

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists:
            self.commit(schema, added=[], dropped=[], notes={})

    def overwrite(self, df: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the committed data."""
        self.replace_partitions(self.partitions, df, notes)
        return self.read()

    def append(self, df: DataFrame, notes: Mapping | None = None) -> None:
        self.replace_partitions([], self.aligned(df) if self.exists else df, notes)

    def replace_partitions(
        self, partitions: Iterable, df: DataFrame, notes: Mapping | None = None
    ) -> None:
        """Atomically drop the given partitions and append `df`, whose rows may belong to any partition."""
        self.commit(df.schema, self.stage(df), partitions, notes or {})

    def drop_partition(self, partition: object) -> None:
        if self.holds(partition):
            self.commit(self._schema(), added=[], dropped=[partition], notes={})

    def set_notes(self, notes: Mapping) -> None:
        self.commit(self._schema(), added=[], dropped=[], notes=notes)

    def add_columns(self, schema: StructType) -> None:
        """Evolve the table schema by adding any new columns from `schema`. They are null for existing rows."""
        if self.exists and (
            new_fields := [
                field for field in schema if field.name not in self._schema().names
            ]
        ):
            self.commit(
                StructType([*self._schema(), *new_fields]),
                added=[],
                dropped=[],
                notes={"widened": True},
            )

    def stage(self, df: DataFrame) -> list[str]:
        """Write `df` to new directories, which are not part of the table until `commit` adds them."""
        write_id = self._warehouse.root.new_name(
            f"{self.spec.layer}/{self.spec.name}/data"
        )
        path = self._folder.path_of(f"data/{write_id}")
        with write_settings(df.sparkSession):
            if self.spec.partition_by is None:
                _create_writer(df).parquet(path)
                return [write_id]
            _create_writer(df.withColumn("part", self.partition_value())).partitionBy(
                "part"
            ).parquet(path)
        return [
            f"{write_id}/{name}"
            for name in self._folder.names(f"data/{write_id}/part=*")
        ]

    def read_staged(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read one or more directories written by `stage`."""
        paths = [self._folder.path_of(f"data/{folder}") for folder in folders]
        return self._warehouse.spark.read.schema(schema).parquet(*paths)

    def discard_staged(self, folders: Iterable[str]) -> None:
        """Delete the entire output of a `stage` call instead of committing it."""
        write_ids = {folder.partition("/")[0] for folder in folders}
        self._warehouse.root.remove_own_among(
            self._folder.path_of(f"data/{write_id}") for write_id in write_ids
        )

    def commit(
        self, schema: StructType, added: list[str], dropped: Iterable, notes: Mapping
    ) -> None:
        """Commit a new version that excludes the `dropped` partitions and includes the `added` directories."""
        dropped = set(map(str, dropped))
        with self._commit_lock:
            retained_folders = [
                folder
                for folder in self._state["folders"]
                if _parse_partition_value(folder) not in dropped
            ]
            # If existing data is retained, only a commit that adds no rows may add columns.
            schema_to_check = (
                schema
                if added or not retained_folders
                else schema[: len(self._schema())]
            )
            if (
                retained_folders
                and schema_to_check.simpleString() != self._schema().simpleString()
            ):
                raise ValueError(
                    f"{self.spec.name} cannot take rows of {schema.simpleString()}"
                )
            state = {
                "schema": schema.jsonValue(),
                "partition_by": self.spec.partition_by,
                "folders": retained_folders + added,
                "notes": {**self.notes, **notes},
            }
            (self._folder / "versions").create_text(
                _VERSION_FILE.format(self.version + 1), json.dumps(state)
            )
            self.version, self._state = self.version + 1, state
            _log.info(
                "%s.%s is at version %d", self.spec.layer, self.spec.name, self.version
            )
            self.register()

    def register(self) -> None:
        """Register the current version as a SQL view in its layer's namespace."""
        if self._warehouse.namespace_prefix is None:
            return
        namespace = self._warehouse.create_namespace(self.spec.layer)
        if folders := self._state["folders"]:
            pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
            options = " WITH (mergeSchema = true)" if self.notes.get("widened") else ""
            query = (
                f"SELECT * FROM parquet.`{self._folder.path}/data/{pattern}`{options}"
            )
        else:
            query = self._no_rows_sql()
        self._warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW `{namespace}`.`{self.spec.name}` AS {query}"
        )

    def unused_paths(self) -> list[str]:
        """List unreferenced directories from superseded or aborted writes, for a retention policy to expire."""
        active_write_ids = {
            folder.partition("/")[0] for folder in self._state["folders"]
        }
        data_dir = self._folder / "data"
        return [
            data_dir.path_of(name)
            for name in data_dir.names("*")
            if name not in active_write_ids
        ]

    def _state_at(self, version: int) -> dict:
        if version == 0:
            return {"folders": [], "notes": {}}
        return json.loads(
            self._folder.read_text(f"versions/{_VERSION_FILE.format(version)}")
        )

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        return StructType.fromJson(self._state["schema"])

    def _no_rows_sql(self) -> str:
        columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self._schema()
        )
        return f"SELECT {', '.join(columns)} LIMIT 0"

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        return (
            self.read_staged(folders, self._schema())
            if folders
            else self._warehouse.spark.sql(self._no_rows_sql())
        )


class Warehouse:
    """The bronze, silver and gold tables under one root directory.

    Each table is also registered as the view `<namespace_prefix><layer>.<table>` in Spark's catalog,
    unless the prefix is None. The files are the source of truth, so jobs do not need a metastore.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace_prefix: str | None = ""
    ):
        use_utc(spark)
        self.spark = spark
        self.root = PersistentFolder(spark, root)
        self.namespace_prefix = namespace_prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse for an ad hoc run, without catalog registration."""
        return cls(spark, scratch_path(spark), namespace_prefix=None)

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def create_namespace(self, layer: str) -> str:
        namespace = f"{self.namespace_prefix}{layer}"
        # Use a separate, empty location so that dropping the namespace never deletes table files.
        location = self.root.path_of(f"catalog/{layer}").replace("'", r"\'")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{namespace}` LOCATION '{location}'"
        )
        return namespace

    def create_namespaces(self) -> None:
        if self.namespace_prefix is not None:
            for layer in LAYERS:
                self.create_namespace(layer)

    def stored_tables(self) -> list[Table]:
        """Discover and open all tables under the root directory."""
        specs = [
            TableSpec(layer, name)
            for layer in LAYERS
            for name in self.root.names(f"{layer}/*")
        ]
        return [table for table in map(self.table, specs) if table.exists]

    def row_counts(self, specs: Iterable[TableSpec]) -> DataFrame:
        """Return layer, table_name and row_count for each table, including empty ones, in a single job."""
        specs = list(specs)
        # Seed one zero-weight row per table so that empty tables appear in the result.
        weights_df = self.spark.range(len(specs), numPartitions=1).selectExpr(
            "id AS table_no", "0 AS weight"
        )
        for table_no, spec in enumerate(specs):
            weights_df = weights_df.union(
                self.read(spec).selectExpr(f"{table_no} AS table_no", "1 AS weight")
            )
        return (
            weights_df.groupBy("table_no")
            .agg(F.sum("weight").alias("row_count"))
            .orderBy("table_no")
            .select(
                F.lit([spec.layer for spec in specs])[F.col("table_no")].alias("layer"),
                F.lit([spec.name for spec in specs])[F.col("table_no")].alias(
                    "table_name"
                ),
                "row_count",
            )
        )
