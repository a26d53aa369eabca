"""Parquet tables and views in the Spark catalog, used as the default load target.

Each run stages new directories under ``runs``. Publishing is a metadata-only operation: it sets the
location of a replaced table or adds a partition to a log table. Readers therefore never see a
partial load, and no file is overwritten. Marker files under ``published`` record the publish order,
so a session without a persistent metastore can rebuild its catalog.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators.constraints import conform_to_schema
from musterbook.operators.views import SUMMARY_VIEWS
from musterbook.run import Run
from musterbook.schemas import (
    CLEAN_TABLE,
    ID_COLUMNS,
    LINEAGE_FIELDS,
    Field,
    Table,
    quoted,
)
from musterbook.sources.versioned import write_attempt
from musterbook.workspace import Folder, make_unique_path


class TableMismatchError(ValueError):
    """Raised when a table already exists in the catalog with an incompatible schema."""


class Warehouse:
    """A catalog database stored under ``location``. Concurrent writers are not supported.

    If ``database`` is omitted, the name is derived from the location, so all sessions that open
    the same location see the same tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self._root = Folder(spark, location or make_unique_path(spark, "warehouse"))
        self.location = self._root.path
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"roster_{digest[:16]}"

    def qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def declared(self, table: Table) -> Table:
        """Return ``table`` with lineage fields added and ``int`` IDs widened to ``bigint``."""
        fields = (
            (
                replace(field, type="bigint")
                if field.name in ID_COLUMNS and field.type == "int"
                else field
            )
            for field in table.fields
        )
        return replace(table, fields=(*LINEAGE_FIELDS, *fields))

    def _declare(self, table: Table) -> None:
        name = self.qualified(table.name)
        fields = self.declared(table).fields
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}"
            f" LOCATION {_quote_sql_string(self.location)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(map(_build_column_ddl, fields))})"
            f" USING parquet {'PARTITIONED BY (run_id string)' if table.is_log else ''}"
            f" LOCATION {_quote_sql_string(self._root.child('tables', table.name).make().path)}"
        )
        actual_dtypes = self.read(table).dtypes
        mismatched = [
            field.name
            for field in fields
            if (field.name, field.type) not in actual_dtypes
        ]
        if mismatched:
            raise TableMismatchError(
                f"{name} exists and differs in: {', '.join(mismatched)}"
            )

    def create(self, table: Table) -> None:
        """Create ``table`` in the catalog if it does not exist and register its published data."""
        self._declare(table)
        self._point(table)

    def _point(self, table: Table) -> None:
        name = self.qualified(table.name)
        folders = self.published(table)
        if folders and table.is_log:
            partitions = " ".join(
                f"PARTITION (run_id = {_quote_sql_string(run_id)}) LOCATION {_quote_sql_string(folder)}"
                for run_id, folder in folders.items()
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
        elif folders:
            *_, latest_folder = folders.values()
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(latest_folder)}"
            )

    def open(self, *tables: Table) -> None:
        """Register ``tables`` in this session's catalog. Raise if none has published data."""
        if not any(self.published(table) for table in tables):
            raise FileNotFoundError(f"nothing has been loaded into {self.location}")
        for table in tables:
            self.create(table)

    def staging_folder(self, run: Run) -> Folder:
        return self._root.child("runs", run.run_id)

    def published(self, table: Table) -> dict[str, str]:
        """Return the directories published to ``table``, keyed by run ID, oldest first."""
        markers = self._root.glob(f"published/{table.name}/*/runs/*/*/*")
        path_parts = (marker.split("/")[-4:] for marker in markers)
        return {parts[1]: "/".join([self.location, *parts]) for parts in path_parts}

    def publish(self, table: Table, folder: str, run: Run) -> None:
        """Replace ``table`` with the ``folder`` staged by ``run``, or add it as a log partition.

        Each run publishes only once, so restarting an old run cannot roll back a newer one.
        """
        self._declare(table)
        published_runs = self.published(table)
        if run.run_id not in published_runs:
            relative_path = (
                Folder(self.spark, folder).make().path.removeprefix(f"{self.location}/")
            )
            self._root.touch(
                f"published/{table.name}/{len(published_runs):010d}/{relative_path}"
            )
        self._point(table)

    def insert(self, table: Table, df: DataFrame, run: Run) -> None:
        """Stage and publish ``df``, filling in missing columns from the table definition."""
        if run.run_id in self.published(table):
            self.create(table)
        else:
            folder = self.staging_folder(run).child(table.name)
            conformed_df = conform_to_schema(df, self.declared(table), run.started_at)
            self.publish(table, write_attempt(conformed_df, folder), run)

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self.qualified(table.name))

    def read_run(self, table: Table, run: Run) -> DataFrame:
        """Read the rows that ``run`` appended to a log table, scanning only its partition."""
        return self.read(table).filter(f"run_id = {_quote_sql_string(run.run_id)}")

    def count(self, table: Table) -> int:
        return self.read(table).count()

    def publish_views(self) -> None:
        """Create the summaries as catalog views, which reflect every reload of the clean table."""
        for name, template in SUMMARY_VIEWS.items():
            query = template.format(clean=self.qualified(CLEAN_TABLE.name))
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def view(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_column_ddl(field: Field) -> str:
    ddl = f"{quoted(field.name)} {field.type}"
    return f"{ddl} DEFAULT {_quote_sql_string(field.default)}" if field.default else ddl
