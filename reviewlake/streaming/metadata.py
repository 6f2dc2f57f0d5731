"""Streaming metadata staging: first record per game wins across batches and restarts.

Lines arrive in line order as files of ``(line_no, line)``.  Each micro-batch is
parsed like the batch loader (a fatal line fails the query), reduced to the
first usable record per game inside the batch, and inserted into the table
skipping games already present.  Because earlier lines arrive in earlier
batches, insert-ignore keeps the first record of the whole stream, and a batch
replayed after a failure inserts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlake import schemas as S
from reviewlake.plans import staging
from reviewlake.sinks.tables import ensure_table, insert_ignore

LINE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


def stream_metadata_first_wins(spark: SparkSession, source_dir: str, checkpoint: str, *,
                               table: str = S.STG_METADATA, available_now: bool = True,
                               max_files_per_batch: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    lines = reader.parquet(source_dir)
    ensure_table(spark, table, S.METADATA_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        insert_ignore(staging.stage_metadata(batch), table, "app_id")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
