"""Releases: tables of a database that change together, and by slices.

The rows of a table lie in folders, one for each slice (say, a month). The catalog knows
them as partitions of ``<table>_slices``, each under the build that made it. What readers use
is a view named ``<table>``: the slices of the latest build listed in ``releases``.

So one entry in ``releases``, made when all slices are written and registered, shows the new
state of all tables at once, to every session of the catalog. A run that stops before it
changes nothing that a reader can see. A slice that has not changed is registered again where
it is: none of its files is copied or rewritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.sources import catalog

WHOLE = "all"     # the slice of a table that has only one


@dataclass(frozen=True)
class Slice:
    location: str
    row_count: int


def _current_build(database: str) -> str:
    return f"(SELECT max_by(build, release) FROM {database}.releases)"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def current_slices(spark: SparkSession, database: str) -> dict[str, dict[str, Slice]]:
    """The slices of each table in the latest release; empty before the first one."""
    if not catalog.table_exists(spark, database, "releases"):
        return {}
    rows = spark.sql(f"SELECT * FROM {database}.releases WHERE build = {_current_build(database)}").collect()
    tables: dict[str, dict[str, Slice]] = {}
    for r in rows:
        tables.setdefault(r.table_name, {})[r.slice] = Slice(r.location, r.row_count)
    return tables


def read_slices(spark: SparkSession, database: str, table: str, slices: list[str] | None = None) -> DataFrame:
    """Rows of the latest release with their ``slice``; only of some ``slices`` if given."""
    rows = spark.table(f"{database}.{table}_slices").where(f"build = {_current_build(database)}").drop("build")
    return rows if slices is None else rows.where(F.col("slice").isin(slices))


@dataclass
class ReleaseBuilder:
    """Collects the slices of a new release; nothing is visible before ``publish``."""

    spark: SparkSession
    database: str
    build: str = field(default_factory=lambda: uuid.uuid4().hex)
    tables: dict[str, dict[str, Slice]] = field(default_factory=dict)

    def write(self, df: DataFrame, table: str, slice_by: Column | None = None) -> dict[str, Slice]:
        """Write rows as new slices of ``table``. A slice as large as a third of the table
        is still written by many tasks."""
        folder = f"{catalog.ensure_database(self.spark, self.database)}/{table}_slices/{self.build}"
        name = F.lit(WHOLE) if slice_by is None else F.coalesce(slice_by.cast("string"), F.lit("none"))
        rows = df.withColumn("slice", name)
        (rows if slice_by is None else rows.hint("rebalance", "slice")).write.partitionBy("slice").parquet(folder)
        counts = self.spark.read.schema(rows.schema).parquet(folder).groupBy("slice").count().collect()
        written = {r["slice"]: Slice(f"{folder}/slice={r['slice']}", r["count"]) for r in counts}
        self.tables.setdefault(table, {}).update(written)
        return written

    def keep(self, table: str, slices: dict[str, Slice]) -> None:
        """Take over slices of an earlier release as they are."""
        self.tables.setdefault(table, {}).update(slices)

    def register(self, table: str, schema, comment: str | None = None, column_comments: dict[str, str] | None = None,
                 primary_key: str | None = None) -> None:
        """Make the slices of ``table`` known under this build, and create its view if missing."""
        columns, comments = [f"`{f.name}`" for f in schema], column_comments or {}
        types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        home = f"{catalog.ensure_database(self.spark, self.database)}/{table}_slices"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.database}.{table}_slices ({types}, build STRING, slice STRING) "
                       f"USING parquet PARTITIONED BY (build, slice) LOCATION {_literal(home)}")
        parts = [f"PARTITION (build = {_literal(self.build)}, slice = {_literal(name)}) LOCATION {_literal(s.location)}"
                 for name, s in sorted(self.tables.get(table, {}).items())]
        if parts:
            self.spark.sql(f"ALTER TABLE {self.database}.{table}_slices ADD {' '.join(parts)}")
        if not catalog.table_exists(self.spark, self.database, table):
            listed = ", ".join(c + (f" COMMENT {_literal(comments[f.name])}" if f.name in comments else "")
                               for c, f in zip(columns, schema))
            about = f" COMMENT {_literal(comment)}" if comment else ""
            key = f" TBLPROPERTIES ('primary_key' = {_literal(primary_key)})" if primary_key else ""
            self.spark.sql(f"CREATE VIEW {self.database}.{table} ({listed}){about}{key} AS SELECT {', '.join(columns)} "
                           f"FROM {self.database}.{table}_slices WHERE build = {_current_build(self.database)}")

    def prepare(self) -> None:
        """Create the list of releases if it is missing."""
        catalog.ensure_database(self.spark, self.database)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.database}.releases (build STRING, table_name STRING, "
                       f"slice STRING, location STRING, row_count BIGINT, release INT) "
                       f"USING parquet PARTITIONED BY (release)")

    def publish(self) -> int:
        """Show the new release. Fails, and changes nothing, if another run has published meanwhile
        under the same number."""
        number = (self.spark.sql(f"SELECT max(release) FROM {self.database}.releases").first()[0] or 0) + 1
        rows = [(self.build, table, name, s.location, s.row_count)
                for table, slices in self.tables.items() for name, s in slices.items()]
        folder = f"{catalog.ensure_database(self.spark, self.database)}/release_lists/{self.build}"
        (self.spark.createDataFrame(rows, "build string, table_name string, slice string, location string, row_count long")
         .coalesce(1).write.parquet(folder))
        self.spark.sql(f"ALTER TABLE {self.database}.releases ADD PARTITION (release = {number}) LOCATION {_literal(folder)}")
        return number
