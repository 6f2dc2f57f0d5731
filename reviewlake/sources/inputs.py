"""Readers of the raw inputs delivered as Parquet datasets.

Each input lives at ``<input_dir>/<name>.parquet`` (a file or a folder of files).
Columns are selected by name, so Catalyst prunes the scan to the columns a job
uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def read_games(spark: SparkSession, input_dir: str) -> DataFrame:
    df = read_input(spark, input_dir, schemas.GAMES)
    return df.select(*schemas.STG_GAMES_SCHEMA.fieldNames())


def read_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    df = read_input(spark, input_dir, schemas.RECOMMENDATIONS)
    return df.select(*schemas.RAW_REVIEWS_SCHEMA.fieldNames())


def read_users(spark: SparkSession, input_dir: str) -> DataFrame:
    df = read_input(spark, input_dir, schemas.USERS)
    return df.select(*schemas.RAW_USERS_SCHEMA.fieldNames())


def read_metadata_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Metadata JSON Lines as ``(line_no, line)``; ``line_no`` is the file order."""
    return read_input(spark, input_dir, schemas.GAMES_METADATA).select("line_no", "line")
