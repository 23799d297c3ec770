"""Publishing tables: versioned writes, atomic switch, comments and keys.

Plain Parquet has no transactions, so a table is never overwritten in place.
Each publish writes a new version folder under the database location and
then points the catalog table at it (``CREATE TABLE ... LOCATION`` the first
time, ``ALTER TABLE ... SET LOCATION`` afterwards). Readers see the old or
the new version, never a half-written one, and a job may read a table while
publishing its replacement. Old versions are left in place for readers that
still hold them.

Key declarations are informational, as in most warehouses: they are stored
as table properties (``primary_key``, ``foreign_keys``) and checked by
:mod:`starmetrics.operators.keys`, not enforced on write.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def ensure_database(spark: SparkSession, database: str, comment: str | None = None) -> str:
    """Create the database if missing; return its location."""
    clause = f" COMMENT '{_quote(comment)}'" if comment else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{clause}")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def new_version_path(spark: SparkSession, database: str, table: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{ensure_database(spark, database)}/{table}/v{stamp}_{uuid.uuid4().hex[:8]}"


def _table_ddl(name: str, schema, location: str, comment: str | None,
               column_comments: dict[str, str], properties: dict[str, str],
               bucket_by: tuple[int, str] | None = None) -> str:
    cols = []
    for f in schema.fields:
        text = column_comments.get(f.name)
        cols.append(f"`{f.name}` {f.dataType.simpleString()}" + (f" COMMENT '{_quote(text)}'" if text else ""))
    ddl = f"CREATE TABLE {name} ({', '.join(cols)}) USING parquet"
    if bucket_by:
        n, col = bucket_by
        ddl += f" CLUSTERED BY (`{col}`) SORTED BY (`{col}`) INTO {int(n)} BUCKETS"
    if comment:
        ddl += f" COMMENT '{_quote(comment)}'"
    if properties:
        ddl += " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{_quote(v)}'" for k, v in properties.items()) + ")"
    return ddl + f" LOCATION '{_quote(location)}'"


def _key_properties(primary_key, foreign_keys) -> dict[str, str]:
    props = {}
    if primary_key:
        keys = [primary_key] if isinstance(primary_key, str) else list(primary_key)
        props["primary_key"] = ",".join(keys)
    if foreign_keys:
        props["foreign_keys"] = ";".join(f"{c}->{t}.{p}" for c, t, p in foreign_keys)
    return props


def bucket_spec(spark: SparkSession, database: str, table: str) -> tuple[int, str] | None:
    """(number of buckets, bucket column) of a table, or None when not bucketed."""
    info = {r["col_name"]: r["data_type"] for r in
            spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{table}").collect()}
    if "Num Buckets" not in info:
        return None
    col = info.get("Bucket Columns", "").strip("[]` ").replace("`", "")
    return int(info["Num Buckets"]), col


def switch_table(spark: SparkSession, database: str, table: str, location: str,
                 comment: str | None = None, column_comments: dict[str, str] | None = None,
                 properties: dict[str, str] | None = None,
                 bucket_by: tuple[int, str] | None = None) -> None:
    """Point ``database.table`` at a fully written Parquet folder.

    An existing table with the same schema is switched in one ``ALTER TABLE
    ... SET LOCATION`` (atomic for readers), and only comments or properties
    that differ are updated. Otherwise the table is created in one statement
    carrying its comments and key properties.
    """
    name = f"{database}.{table}"
    column_comments = column_comments or {}
    properties = properties or {}
    fresh = spark.read.parquet(location).schema
    same_layout = (table_exists(spark, database, table) and spark.table(name).dtypes == [
        (f.name, f.dataType.simpleString()) for f in fresh]      # comments differ from plain files
                   and bucket_spec(spark, database, table) == (tuple(bucket_by) if bucket_by else None))
    if same_layout:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote(location)}'")
        spark.catalog.refreshTable(name)
        if comment and table_comment(spark, database, table) != comment:
            spark.sql(f"COMMENT ON TABLE {name} IS '{_quote(comment)}'")
        current = {c.name: c.description for c in spark.catalog.listColumns(name)}
        for col, text in column_comments.items():
            if col in current and current[col] != text:
                spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{col}` COMMENT '{_quote(text)}'")
        props = table_properties(spark, database, table)
        changed = {k: v for k, v in properties.items() if props.get(k) != v}
        if changed:
            body = ", ".join(f"'{k}' = '{_quote(v)}'" for k, v in changed.items())
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({body})")
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(_table_ddl(name, fresh, location, comment, column_comments, properties, bucket_by))


def describe(spark: SparkSession, database: str, table: str, comment: str | None = None,
             column_comments: dict[str, str] | None = None, primary_key: str | list[str] | None = None,
             foreign_keys: list[tuple[str, str, str]] | None = None) -> None:
    """Attach a table comment, column comments and key declarations (re-runnable)."""
    name = f"{database}.{table}"
    if comment:
        spark.sql(f"COMMENT ON TABLE {name} IS '{_quote(comment)}'")
    for col, text in (column_comments or {}).items():
        spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{col}` COMMENT '{_quote(text)}'")
    props = _key_properties(primary_key, foreign_keys)
    if props:
        body = ", ".join(f"'{k}' = '{_quote(v)}'" for k, v in props.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({body})")


def publish(df: DataFrame, database: str, table: str, comment: str | None = None,
            column_comments: dict[str, str] | None = None, primary_key: str | list[str] | None = None,
            foreign_keys: list[tuple[str, str, str]] | None = None,
            bucket_by: tuple[int, str] | None = None, cluster_by: str | None = None) -> DataFrame:
    """Create or replace ``database.table`` with ``df``: write a new version,
    then switch the table to it with its comments and keys. Returns the table.

    ``bucket_by=(n, column)`` writes the version hash-bucketed and sorted on
    the column. Tables bucketed the same way on their join key (the fact and
    the patient dimension on ``patient_id``) are joined without a shuffle.

    ``cluster_by=column`` (when not bucketing) range-partitions and sorts the
    rows on the column, so each file covers a narrow value range and Parquet
    footer statistics let range filters (date windows) skip whole files. It
    costs one shuffle at publish time into ``spark.sql.shuffle.partitions``
    files (sized for the cluster).
    """
    spark = df.sparkSession
    location = new_version_path(spark, database, table)
    if cluster_by and not bucket_by:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(parts, F.col(cluster_by)).sortWithinPartitions(cluster_by)
    if bucket_by:
        n, col = bucket_by
        staging = f"{database}._staging_{table}_{uuid.uuid4().hex[:8]}"
        (df.write.mode("errorifexists").format("parquet").bucketBy(int(n), col).sortBy(col)
         .option("path", location).saveAsTable(staging))
        spark.sql(f"DROP TABLE {staging}")  # an external table: its files stay in place
    else:
        df.write.mode("errorifexists").parquet(location)
    switch_table(spark, database, table, location, comment, column_comments,
                 _key_properties(primary_key, foreign_keys), bucket_by)
    return spark.table(f"{database}.{table}")


def append(df: DataFrame, database: str, table: str) -> DataFrame:
    """Append rows to an existing table: new files only, existing files untouched."""
    spark = df.sparkSession
    name = f"{database}.{table}"
    df.select(*spark.table(name).columns).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def table_properties(spark: SparkSession, database: str, table: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {database}.{table}").collect()
    return {r["key"]: r["value"] for r in rows}


def table_comment(spark: SparkSession, database: str, table: str) -> str | None:
    return spark.catalog.getTable(f"{database}.{table}").description
