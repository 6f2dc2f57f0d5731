"""Relational database sink and source over JDBC.

Marts can be published to an external warehouse: rows are written in batches
of ``batch_size`` per round trip by every partition in parallel, and columns are
read back through a query for analysis.  The database and its JDBC driver are
provided by the deployment; nothing here starts one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "overwrite",
               batch_size: int = 10000, properties: dict[str, str] | None = None,
               partitions: int | None = None) -> None:
    """Write ``df`` to ``table``; ``mode='overwrite'`` replaces it, ``'append'`` adds rows.

    ``partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``query`` run by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def publish_and_read_back(df: DataFrame, url: str, table: str, columns: list[str], *,
                          batch_size: int = 10000, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace ``table`` with ``df`` in batches, then read ``columns`` back by query."""
    write_jdbc(df, url, table, mode="overwrite", batch_size=batch_size, properties=properties)
    return read_jdbc_query(df.sparkSession, url, f"SELECT {', '.join(columns)} FROM {table}", properties)
