"""Helpers the corpus operators share: reading tables, hot-key lookups, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Fold A-Z only; every other character stays."""
    return F.translate(text, _UPPER, _UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null, empty and blank texts."""
    parts = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_PATTERN, " ")), " ")
    return F.array_remove(parts, "")


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], spread_by: str, pieces: int = 32) -> DataFrame:
    """Left join ``rows`` to a ``table`` with one row per key, whatever share of the rows one key holds.

    Rows of a key are dealt over ``pieces`` groups by a hash of ``spread_by`` and
    the one table row is copied to each, so no task receives a whole hot key.
    """
    dealt = rows.withColumn("_piece", F.pmod(F.xxhash64(spread_by), F.lit(pieces)).cast("int"))
    copies = table.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
    return dealt.join(copies, [*keys, "_piece"], "left").drop("_piece")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``: the smallest node it can reach.

    Every round hangs each node under the smallest label among its neighbours and
    then follows the labels' own labels, so a chain shrinks by a constant factor a
    round.  Each round is written to the checkpoint folder, and one number per
    round reaches the driver.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = materialize(both.filter("a <> b").distinct())
    labels = materialize(links.groupBy("a").agg(F.min("b").alias("low"))
                         .select(F.col("a").alias("node"), F.least("a", "low").alias("component")))
    while True:
        near = (links.join(labels.select(F.col("node").alias("b"), F.col("component").alias("near")), "b")
                .groupBy("a").agg(F.min("near").alias("near")).withColumnRenamed("a", "node"))
        hung = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        hung = materialize(hung.join(above, "component", "left").select(
            "node", "old", F.least("component", F.coalesce("above", "component")).alias("component")))
        labels = hung.select("node", "component")
        if hung.filter("old <> component").limit(1).count() == 0:
            return labels
