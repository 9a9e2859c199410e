"""Layered tables and views, backed by Parquet under one root and registered in Spark's catalog."""

import threading
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.contracts import validate_schema
from tallyhouse.schema import Layout, to_ddl
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import create_scratch_folder

# Database for the physical tables. It may hold uncommitted writes, so readers shouldn't query it.
STORAGE = "storage"


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a warehouse table.

    ``partition_by`` is a numeric or date partition column and ``split_by`` is a subpartition
    column; both must come last in the layout. ``bucket_by`` is the column used to hash rows into
    ``buckets`` sorted buckets. If ``text_width`` is set, Spark rejects longer strings.
    """

    layer: str
    name: str
    layout: Layout
    partition_by: str | None = None
    split_by: str | None = None
    bucket_by: str | None = None
    buckets: int | None = None
    text_width: int | None = None


@dataclass(frozen=True, eq=False)
class View:
    """Definition of a view whose query references each source table by a ``{name}`` placeholder."""

    layer: str
    name: str
    query: str
    sources: tuple[Table, ...]

    @classmethod
    def of(cls, table: Table, columns: Iterable[str] = ("*",)) -> Self:
        """Build a view that selects ``columns`` from a table and shares its name."""
        query = f"SELECT {', '.join(columns)} FROM {{{table.name}}}"
        return cls(table.layer, table.name, query, (table,))


class Warehouse:
    """Manages one database per layer, storing each table in ``<root>/<layer>/<table>``.

    Each table is exposed in its layer as a view, which switches to new data once the write
    completes. To support this, an unpartitioned table alternates writes between two copies.

    Relations are registered on first use, so a new session finds existing data with or without
    a metastore. ``prefix`` is prepended to database names so that warehouses can share a catalog.
    Writes are rejected unless their column names and types match the table schema.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark.sparkContext, root).uri
        self.prefix = prefix
        self._layers: set[str] = set()
        self._declared: dict[str, int] = {}
        self._declaring = threading.RLock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in scratch storage."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"run_{uuid.uuid4().hex[:12]}_",
        )

    def reopened(self) -> Self:
        """Open the same files under a new catalog prefix, simulating a later run."""
        return type(self)(self.spark, self.root, self.scratch(self.spark).prefix)

    def catalog_name(self, relation: Table | View) -> str:
        """Return the relation's qualified name for use in SQL."""
        return f"{self.prefix}{relation.layer}.{relation.name}"

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def folder(self, *parts: str) -> Folder:
        """Return a folder under the warehouse root."""
        return Folder(self.spark.sparkContext, self.path(*parts))

    def partition_folder(self, table: Table, value: object) -> Folder:
        """Return the folder for the given partition value."""
        return self.folder(table.layer, table.name, f"{table.partition_by}={value}")

    def holds(self, table: Table) -> bool:
        """Return whether the table has been written."""
        return bool(
            self._partitions(table) if table.partition_by else self._version(table)
        )

    def storage_name(self, table: Table) -> str:
        """Return the name of the current physical table, which includes any staged partitions."""
        return self._declare(table, self._version(table))

    def read(self, relation: Table | View) -> DataFrame:
        """Read a table or view from the physical tables. An unwritten table reads as empty."""
        if isinstance(relation, Table):
            return self.spark.table(self.storage_name(relation))
        names = {table.name: self.storage_name(table) for table in relation.sources}
        return self.spark.sql(relation.query.format_map(names))

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back. A failed write leaves the existing data intact."""
        if table.partition_by:
            self.replace_partitions(table, self._partitions(table), df)
        else:
            self.draft(table, df)
            self.promote(table)
        return self.read(table)

    def draft(self, table: Table, df: DataFrame) -> DataFrame:
        """Stage the table's next version without publishing it, and read it back."""
        return self.spark.table(self._insert(table, df, self._version(table) + 1))

    def promote(self, table: Table) -> None:
        """Make the staged version current and publish it."""
        self.folder("_versions", table.layer, table.name).mark(
            str(self._version(table) + 1)
        )
        self.publish(table)

    def replace_partitions(self, table: Table, values: Iterable, df: DataFrame) -> None:
        """Overwrite partitions with ``stage_partitions``, then publish the entire table."""
        self.stage_partitions(table, values, df)
        self.publish(table)

    def stage_partitions(
        self, table: Table, values: Iterable | None, df: DataFrame
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``values``.

        ``None`` targets all partitions; otherwise the remaining partitions are untouched. Spark's
        dynamic overwrite alone would keep a listed partition that has no rows in ``df``.
        """
        targets = self._partitions(table)
        if values is not None:
            targets &= {str(value) for value in values}
        folders = [
            folder for value in targets for folder in self._leaf_folders(table, value)
        ]
        files_before = {folder: self._data_files(folder) for folder in folders}
        name = self._insert(table, df)
        for folder, files in files_before.items():
            if files and files == self._data_files(folder):
                # Only a partitioned write emits no file for empty input, as bucketed tables need.
                empty_writer = (
                    self.spark.range(0)
                    .withColumn("part", lit(0))
                    .write.partitionBy("part")
                )
                empty_writer.option("partitionOverwriteMode", "static").mode(
                    "overwrite"
                )
                empty_writer.parquet(self.path(folder))
                self.spark.catalog.refreshTable(name)

    def publish(
        self, relation: Table | View, sources: Mapping[str, str] | None = None
    ) -> None:
        """Create or replace the catalog view that exposes a relation to readers.

        A view is evaluated on each read against its published source tables, unless ``sources``
        supplies SQL to use in their place.
        """
        if isinstance(relation, Table):
            relation, sources = View.of(relation), {
                relation.name: self.storage_name(relation)
            }
        self._declare_layer(relation.layer)
        names = sources or {
            table.name: self.catalog_name(table) for table in relation.sources
        }
        query = relation.query.format_map(names)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name(relation)} AS {query}"
        )

    def attach(self, relations: Iterable[Table | View]) -> None:
        """Publish the relations whose data already exists, since a new catalog won't list them."""
        for relation in relations:
            tables = relation.sources if isinstance(relation, View) else [relation]
            if all(map(self.holds, tables)):
                for target in dict.fromkeys([*tables, relation]):
                    self.publish(target)

    def release(self, table: Table) -> bool:
        """Drop a partitioned table that is no longer read, if this run created it."""
        name = self.storage_name(table)
        removed = self.folder(table.layer, table.name).remove_if_own()
        if removed:
            self.spark.sql(f"DROP TABLE {name}")
            del self._declared[name]
        return removed

    def release_partitions_before(self, table: Table, cutoff: int) -> None:
        """Drop partitions with values below ``cutoff``, if this run created their folders."""
        name = self.storage_name(table)
        column = table.partition_by
        for value in map(int, self._partitions(table)):
            if value < cutoff and self.partition_folder(table, value).remove_if_own():
                self.spark.sql(
                    f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({column} = {value})"
                )

    def _insert(self, table: Table, df: DataFrame, version: int = 0) -> str:
        validate_schema(df, table.layout, table.name)
        df = df.select(*table.layout)
        if table.bucket_by:
            df = df.repartition(table.buckets, table.bucket_by)
        name = self._declare(table, version)
        df.write.insertInto(name, overwrite=True)
        # A stream writes through its own session, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(name)
        return name

    def _version(self, table: Table) -> int:
        if table.partition_by:
            return 0
        return max(
            map(int, self.folder("_versions", table.layer, table.name).names()),
            default=0,
        )

    def _declare(self, table: Table, version: int) -> str:
        parts = [
            table.layer,
            table.name,
            *([] if table.partition_by else [f"copy_{version % 2}"]),
        ]
        bucket_suffix = [f"in_{table.buckets}"] if table.buckets else []
        name = f"{self.prefix}{STORAGE}.{'_'.join(parts + bucket_suffix)}"
        with self._declaring:
            if name not in self._declared:
                self._declare_layer(STORAGE)
                self.folder(*parts).create()
                self.spark.sql(_create_table_sql(table, name, self.path(*parts)))
                if table.partition_by and self._partitions(table):
                    self.spark.catalog.recoverPartitions(name)
            elif self._declared[name] != version:
                self.spark.catalog.refreshTable(name)
            self._declared[name] = version
        return name

    def _declare_layer(self, layer: str) -> None:
        with self._declaring:
            if layer in self._layers:
                return
            database = self.prefix + layer
            location = self.path(layer)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(location)}"
            )
            actual_location = unquote(
                self.spark.catalog.getDatabase(database).locationUri
            )
            if Folder(self.spark.sparkContext, actual_location).uri != location:
                raise ValueError(
                    f"Database {database} lives in {actual_location}; use another prefix."
                )
            self._layers.add(layer)

    def _partitions(self, table: Table) -> set[str]:
        prefix = f"{table.partition_by}="
        names = self.folder(table.layer, table.name).names()
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def _data_files(self, folder: str) -> set[str]:
        return {
            name for name in self.folder(folder).names() if name.endswith(".parquet")
        }

    def _leaf_folders(self, table: Table, value: str) -> list[str]:
        partition = f"{table.layer}/{table.name}/{table.partition_by}={value}"
        subpartitions = self.folder(partition).names() if table.split_by else []
        return [f"{partition}/{name}" for name in subpartitions if "=" in name] or [
            partition
        ]


def _create_table_sql(table: Table, name: str, location: str) -> str:
    string_type = f"varchar({table.text_width})" if table.text_width else "string"
    layout = {
        column: string_type if dtype == "string" else dtype
        for column, dtype in table.layout.items()
    }
    clauses = [f"({to_ddl(layout)}) USING parquet LOCATION {_quote_literal(location)}"]
    # Snappy, the default codec, can't compress the hex keys that dominate a fact table's size.
    options = ["compression 'zstd'"]
    if table.partition_by:
        columns = ", ".join(filter(None, [table.partition_by, table.split_by]))
        options.append("partitionOverwriteMode 'dynamic'")
        clauses.append(f"PARTITIONED BY ({columns})")
    clauses.append(f"OPTIONS ({', '.join(options)})")
    if key := table.bucket_by:
        clauses.append(
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {table.buckets} BUCKETS"
        )
    return f"CREATE TABLE IF NOT EXISTS {name} {' '.join(clauses)}"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
