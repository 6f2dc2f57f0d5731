"""Catalog table sinks: full refresh, typed load, append, insert-ignore and views.

Tables are Parquet tables in the session catalog, one database per warehouse
layer.  Each sink creates its database when missing, so any job can run first.

A full refresh writes a new version to a folder of its own next to the others and
points the table at it once the write has committed.  A failed job leaves the last
good version in place, jobs that refresh the same table at the same time do not
touch each other's files, and running readers keep the version they began with.
The sinks return the version they wrote, so a job that goes on from there is not
affected by later refreshes.

The table remembers the version it showed before, which ``previous_version`` reads.
Older versions stay until ``remove_old_versions`` is called.

A table can also grow by deliveries, each a partition of its own (``add_delivery``).
Naming the partition in the catalog is what adds the rows, so a delivery is there once
or not at all, and the list of partitions tells which deliveries have been added.
"""

from __future__ import annotations

import threading
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_SWITCH_ATTEMPTS = 5
_PREVIOUS = "reviewlake.previous_version"
DELIVERY = "delivery"  # the partition column of tables that grow by deliveries

_switching = threading.RLock()
_written: dict[str, list[str]] = {}  # versions that this process wrote, by table, oldest first


def ensure_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def _split(name: str) -> tuple[str, str]:
    db, _, table = name.partition(".")
    if not table:
        raise ValueError(f"table name must be database.table, got {name!r}")
    return db, table


def table_location(spark: SparkSession, name: str) -> str:
    db, table = _split(name)
    ensure_database(spark, db)
    return f"{spark.catalog.getDatabase(db).locationUri.rstrip('/')}/{table}"


def _new_version(spark: SparkSession, name: str) -> str:
    location = f"{table_location(spark, name)}-{uuid.uuid4().hex}"
    with _switching:
        _written.setdefault(name, []).append(location)
    return location


def _ddl(schema: T.StructType, columns: list[str] | None = None) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                     if columns is None or f.name in columns)


def _shown_version(spark: SparkSession, name: str) -> str:
    return spark.sql(f"DESCRIBE FORMATTED {name}").filter("col_name = 'Location'").first()["data_type"]


def _declared(schema: T.StructType) -> list[tuple[str, str]]:
    """Column names and types; Spark reads VARCHAR columns as strings and notes their declared type beside."""
    return [(f.name, f.metadata.get("__CHAR_VARCHAR_TYPE_STRING", f.dataType.simpleString())) for f in schema]


def _point_table(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    """Make table ``name`` show the files at ``location``.

    A table with the same declared columns changes its location in one catalog call, so
    it is there for readers at any time.  Only when its columns change is it created
    anew.  Another application may create or drop the table in between; the switch is
    then tried again.
    """
    wanted = _declared(T.StructType.fromDDL(ddl))
    with _switching:
        for attempt in range(1, _SWITCH_ATTEMPTS + 1):
            try:
                if spark.catalog.tableExists(name):
                    if _declared(spark.table(name).schema) == wanted:
                        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_PREVIOUS}' = '{_shown_version(spark, name)}')")
                        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
                        spark.catalog.refreshTable(name)  # the session may still hold the old file list
                        return
                    spark.sql(f"DROP TABLE IF EXISTS {name}")
                spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")
                return
            except AnalysisException:
                if attempt == _SWITCH_ATTEMPTS:
                    raise


def _previous_location(spark: SparkSession, name: str) -> str | None:
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return properties.get(_PREVIOUS)


def previous_version(spark: SparkSession, name: str) -> DataFrame | None:
    """The rows that table ``name`` held before its last refresh; None if it had none since its columns were declared."""
    location = _previous_location(spark, name)
    return spark.read.schema(spark.table(name).schema).parquet(location) if location else None


def remove_old_versions(spark: SparkSession, name: str, *, keep_previous: bool = True) -> int:
    """Delete the versions of a table that are neither shown nor (by default) the previous one; return how many.

    Only versions that this process wrote are deleted.  Frames that still read one fail,
    so call this where no earlier result of the table is in use.
    """
    with _switching:
        folder_name = lambda location: location.rpartition("/")[2]  # unique, while the scheme can be spelled in several ways
        kept = {folder_name(_shown_version(spark, name)), folder_name(keep_previous and _previous_location(spark, name) or "")}
        old = [v for v in _written.get(name, []) if folder_name(v) not in kept]
        _written[name] = [v for v in _written.get(name, []) if v not in old]
    for location in old:
        folder = spark._jvm.org.apache.hadoop.fs.Path(location)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return len(old)


def refresh_table(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` with the rows of ``df``; return the version written."""
    spark = df.sparkSession
    location = _new_version(spark, name)
    df.write.parquet(location)
    _point_table(spark, name, _ddl(df.schema), location)
    return spark.read.schema(df.schema).parquet(location)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Declare an empty Parquet table with ``schema`` unless it exists already."""
    if spark.catalog.tableExists(name):
        return
    location = _new_version(spark, name)
    with _switching:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def load_typed(df: DataFrame, name: str, ddl: str) -> DataFrame:
    """Full refresh into a table with declared column types.

    The rows are filled by column name and checked against the declared types
    (overflow and text longer than a VARCHAR length fail the job).  The table
    changes only after all rows are written; returns the version written.
    """
    spark = df.sparkSession
    location = _new_version(spark, name)
    loading = f"{name}_loading_{uuid.uuid4().hex}"  # holds the types while the rows are written
    spark.sql(f"CREATE TABLE {loading} ({ddl}) USING parquet LOCATION '{location}'")
    try:
        schema = spark.table(loading).schema
        df.select(*schema.names).write.insertInto(loading, overwrite=False)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {loading}")
    _point_table(spark, name, ddl, location)
    return spark.read.schema(schema).parquet(location)


def refresh_split(df: DataFrame, by: Column, tables: dict[str, tuple[str, list[str]]],
                  base: str) -> dict[str, DataFrame]:
    """Write ``df`` once, split by the value of ``by``, as several tables.

    ``tables`` maps each value of ``by`` to ``(table name, columns)``.  Rows are
    written in one job, partitioned by that value in a new folder beside table
    ``base``; each table is then pointed at its partition folder.  A value with no
    rows gives an empty table.  Returns the version written of each table by value.
    """
    spark = df.sparkSession
    location = _new_version(spark, base)
    (df.withColumn("_part", by).write.format("parquet")
     .partitionBy("_part").save(location))
    out = {}
    for value, (name, columns) in tables.items():
        table_location(spark, name)
        ddl = ", ".join(_ddl(df.schema, [c]) for c in columns)
        _point_table(spark, name, ddl, f"{location}/_part={value}")
        written = spark.read.schema(T.StructType([*df.schema, T.StructField("_part", T.StringType())])).parquet(location)
        out[value] = written.filter(F.col("_part") == value).select(*columns)
    return out


def append_table(df: DataFrame, name: str) -> DataFrame:
    """Append rows, creating the table with ``df``'s schema when it is missing."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        columns = spark.table(name).columns
        df.select(*columns).write.insertInto(name, overwrite=False)
    else:
        refresh_table(df, name)
    return spark.table(name)


def start_deliveries(spark: SparkSession, name: str, ddl: str) -> None:
    """Declare table ``name`` anew, without rows, as one that grows by deliveries."""
    location = _new_version(spark, name)
    with _switching:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({ddl}, {DELIVERY} STRING) USING parquet PARTITIONED BY ({DELIVERY}) LOCATION '{location}'")


def has_delivery(spark: SparkSession, name: str, delivery: str) -> bool:
    return bool(spark.sql(f"SHOW PARTITIONS {name} PARTITION ({DELIVERY} = {_quoted(delivery)})").head(1))


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_delivery(df: DataFrame, name: str) -> str:
    """Write rows beside table ``name`` without showing them yet; ``link_delivery`` adds them."""
    location = _new_version(df.sparkSession, name)
    df.write.parquet(location)
    return location


def link_delivery(spark: SparkSession, name: str, delivery: str, location: str) -> None:
    """Add written rows to the table as ``delivery``; nothing changes if the table has that delivery."""
    with _switching:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({DELIVERY} = {_quoted(delivery)}) LOCATION '{location}'")


def add_delivery(df: DataFrame, name: str, delivery: str) -> DataFrame:
    """Add the rows of ``df`` as one delivery unless the table has it; return the stored rows of the delivery."""
    spark = df.sparkSession
    if not has_delivery(spark, name, delivery):
        link_delivery(spark, name, delivery, write_delivery(df, name))
    return spark.table(name).filter(F.col(DELIVERY) == delivery).drop(DELIVERY)


def insert_ignore(df: DataFrame, name: str, key: str | list[str]) -> DataFrame:
    """Append the rows of ``df`` whose key is not yet in table ``name``.

    ``df`` must hold at most one row per key (see ``operators.dedup.first_per_key``).
    Existing rows never change and inserting the same rows again adds nothing.
    The table is created when missing.
    """
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    if not spark.catalog.tableExists(name):
        return append_table(df, name)
    existing = spark.table(name).select(*keys)
    new_rows = df.join(existing, keys, "left_anti")
    return append_table(new_rows, name)


def replace_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a catalog view; it is evaluated afresh on every read."""
    db, _ = _split(name)
    ensure_database(spark, db)
    with _switching:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``, counted from the given frames."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
