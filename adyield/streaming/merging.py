"""A fact table that grows by merging uploads as they arrive.

Each upload renews the days and segments it covers; the others keep their older lines.  A micro-batch
only adds a folder with its uploads' outcomes, rejected lines and typed lines, and one commit marker
makes all of that visible at once.  Which lines stand is worked out when the table is read, so neither
the order of uploads nor a repeated notification matters, and a line comes back when the upload that
had covered it is itself replaced.  A replayed batch finds its marker and does nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adyield.operators import cleaning, uploads
from adyield.plans.loads import latest_of
from adyield.schema import FACT_COLUMNS, FACT_SCHEMA, SEGMENT
from adyield.session import cut_lineage
from adyield.streaming.arrivals import NOTIFICATION_SCHEMA, _committed_batches, lines_from_table

LINES_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), *FACT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


def _handle_merge(spark: SparkSession, read_lines, root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in _committed_batches(spark, root):
            return
        notes = cut_lineage(batch.select(*NOTIFICATION_SCHEMA.names).dropDuplicates(["file_id"]))
        status = uploads.header_status(notes)
        readable = uploads.readable_files(status).join(notes.select("file_id", "header"), "file_id")
        classified = cut_lineage(cleaning.classify(read_lines(readable)))
        folder = f"batch={batch_id}-{uuid.uuid4().hex[:8]}"
        path = f"{root}/{folder}"
        uploads.outcomes_of(status, classified).withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(f"{path}/outcomes")
        cleaning.rejected_lines(classified).write.parquet(f"{path}/quarantine")
        loaded = spark.read.parquet(f"{path}/outcomes").filter("outcome = 'loaded'").select("file_id")
        kept = cleaning.to_fact_types(cleaning.kept_lines(classified.join(loaded, "file_id", "left_semi")))
        rows = kept.withColumns({"id": F.monotonically_increasing_id(), "loaded_at": F.current_timestamp(), "batch_id": F.lit(batch_id).cast("long")})
        rows.select(*LINES_SCHEMA.names).write.parquet(f"{path}/lines")
        marker = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/_commits/{batch_id:012d}~{folder}")
        marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, False).close()

    return handle


def merge_on_arrival(spark: SparkSession, notifications: DataFrame, lines, root: str,
                     checkpoint: str, available_now: bool = False, processing_time: str | None = None):
    """Start the stream that merges each new loadable upload into the table at root; returns the StreamingQuery.

    notifications and lines are those of arrivals.refresh_on_arrival.  Uploads that fail are recorded
    and the stream goes on.
    """
    read_lines = lines_from_table(lines) if isinstance(lines, DataFrame) else lines
    writer = notifications.writeStream.foreachBatch(_handle_merge(spark, read_lines, root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _parts(spark: SparkSession, root: str, kind: str) -> list[str]:
    return [f"{folder}/{kind}" for _, folder in sorted(_committed_batches(spark, root).items())]


def merge_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every upload that a committed batch has handled."""
    return spark.read.parquet(*_parts(spark, root, "outcomes"))


def merge_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejected lines of all committed batches, with reasons."""
    return spark.read.parquet(*_parts(spark, root, "quarantine"))


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """The merged table: the standing lines with their upload (file_id).

    Of each object key the latest loaded upload counts, and of each day and segment the lines of the
    latest such upload (by uploaded_at, then file_id).  id numbers the rows of this reading.
    """
    if not _committed_batches(spark, root):
        return spark.createDataFrame([], LINES_SCHEMA).drop("batch_id")
    # A notification repeated in a later batch brings its upload's lines again; one batch's lines count.
    handled = merge_outcomes(spark, root)
    once = handled.groupBy(*(c for c in handled.columns if c != "batch_id")).agg(F.min("batch_id").alias("batch_id"))
    taken = latest_of(once).select("file_id", "batch_id", "uploaded_at")
    lines = spark.read.schema(LINES_SCHEMA).parquet(*_parts(spark, root, "lines")).join(taken, ["file_id", "batch_id"])
    key = ["event_date", *SEGMENT]
    newest = lines.groupBy(*key).agg(F.max(F.struct("uploaded_at", "file_id")).getField("file_id").alias("file_id"))
    standing = lines.join(newest, [*key, "file_id"], "left_semi")
    return standing.withColumn("id", F.monotonically_increasing_id()).select("file_id", *FACT_COLUMNS)
