"""Loading jobs for delivered files and incremental deliveries.

* ``append_csv_file``: append a headered CSV file to a table, creating it when
  missing (a generic uploader).
* ``merge_review_delivery``: add the reviews of a new delivery whose
  ``review_id`` is not yet staged; existing rows never change.
* ``insert_metadata_records``: insert metadata records keyed by ``app_id``,
  skipping games already present (insert-ignore), the first record per game
  of the delivery winning.
* ``export_reviews_csv``: export staged reviews as headerless CSV and read the
  folder back with the staged schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import schemas as S
from reviewlake.plans import staging
from reviewlake.session import work_dir
from reviewlake.sinks.files import read_headerless_csv, write_headerless_csv
from reviewlake.sinks.tables import append_table, insert_ignore
from reviewlake.sources.files import read_csv
from reviewlake.sources.inputs import read_reviews


def append_csv_file(spark: SparkSession, path: str, table: str, schema: T.StructType) -> DataFrame:
    """Append the rows of a headered CSV file to ``table``; a value that does not fit its type fails the job."""
    rows = read_csv(spark, path, schema, multi_line=False, strict=True)
    return append_table(rows, table)


def merge_review_delivery(delivery: DataFrame, table: str) -> DataFrame:
    """Stage a raw review delivery and append reviews not yet in ``table``.

    Repeated rows of a review are identical, so one row per ``review_id`` is
    kept.  Reviews already stored leave first, so a rerun adds nothing and only new
    reviews are searched for repeats, where the join has already brought them together.
    All rows are staged before, so an unfit one fails the job even if it is stored.
    """
    staged = staging.stage_reviews(delivery)
    if not delivery.sparkSession.catalog.tableExists(table):
        return append_table(staged.dropDuplicates(["review_id"]), table)
    stored = delivery.sparkSession.table(table).select("review_id", F.lit(True).alias("_stored"))
    unseen = staged.join(stored, "review_id", "left").filter(F.col("_stored").isNull()).drop("_stored")
    return append_table(unseen.dropDuplicates(["review_id"]), table)


def insert_metadata_records(lines: DataFrame, table: str, order: str = "line_no") -> DataFrame:
    """Insert the first usable record per game of ``lines``, skipping games in ``table``."""
    return insert_ignore(staging.stage_metadata(lines, order), table, "app_id")


def export_reviews_csv(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write staged reviews as headerless CSV into a new folder, then read it back.

    ``output_dir`` defaults to a fresh folder under the session's shared scratch
    folder (see ``reviewlake.session.work_dir``).
    """
    target = output_dir or work_dir(spark, "reviews-csv")
    write_headerless_csv(staging.stage_reviews(read_reviews(spark, input_dir)), target)
    return read_headerless_csv(spark, target, S.STG_REVIEWS_SCHEMA)
