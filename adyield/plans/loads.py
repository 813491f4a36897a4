"""Loading uploads into the fact table: one file, or every eligible upload at once.

A load reads the upload's lines once: the lines are classified, the kept ones are
typed to the fact schema and written as a new snapshot while the cleaning counts
are observed on the same pass.  An overflowing value raises inside the write, so
the snapshot is never committed and the previous one stays current.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from adyield.operators import cleaning, moves, uploads
from adyield.operators.audit import load_summary
from adyield.schema import LOAD_COLUMNS, RAW_COLUMNS
from adyield.sources.snapshots import FactStore

LOADED_COLUMNS = LOAD_COLUMNS + ["id", "loaded_at"]


class LoadError(RuntimeError):
    """An upload cannot be loaded; the fact table is left as it was."""


def classified_lines(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Classified lines of every readable upload (CSV under raw/ with a full header)."""
    return cleaning.classify(uploads.readable_lines(raw, landing))


def clean_ads(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Typed kept lines of readable uploads, stated values kept, with drift_flag."""
    return cleaning.kept_lines(classified_lines(landing, raw))


def quarantine_rejects(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Rejected lines of readable uploads exactly as stored, with the reason."""
    return cleaning.rejected_lines(classified_lines(landing, raw))


def cleaning_summary(landing: DataFrame, raw: DataFrame) -> DataFrame:
    return cleaning.cleaning_summary(classified_lines(landing, raw))


def cleaning_summary_by_file(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Cleaning counts per readable upload, with its object key."""
    per_file = cleaning.cleaning_summary_by_file(classified_lines(landing, raw))
    keys = uploads.readable_files(uploads.header_status(landing))
    return per_file.join(keys, "file_id").select(
        "file_id", "object_key", "seen", "kept", "incomplete", "negative", "flagged"
    ).orderBy("file_id")


def _typed_for_load(classified: DataFrame, fail_on_overflow: bool) -> DataFrame:
    kept = cleaning.kept_lines(classified)
    if fail_on_overflow:
        # The check rides on an output column, so it can never be pruned away.
        kept = kept.withColumn(
            "event_date",
            F.when(
                cleaning.overflow(),
                F.raise_error(F.concat(F.lit("value overflows the fact schema in upload "), F.col("file_id").cast("string"))),
            ).otherwise(F.col("event_date")),
        )
    return cleaning.add_load_columns(cleaning.to_fact_types(kept))


@dataclass
class LoadResult:
    snapshot: str
    rows_written: int
    cleaning: dict
    table: DataFrame

    def load_summary(self) -> DataFrame:
        return load_summary(self.table)


def _write(store: FactStore, lines: DataFrame, classified: DataFrame, name: str | None = None, outcomes: DataFrame | None = None) -> LoadResult:
    """Write lines as a snapshot, the rejects of all classified lines and the outcomes; commit last.

    Whatever fails, the snapshot that was current before stays current.
    """
    seen = Observation("cleaning")
    try:
        snap, n = store.stage(_typed_for_load(lines.observe(seen, *cleaning.summary_aggs()), fail_on_overflow=True), name)
        cleaning.rejected_lines(classified).write.parquet(f"{store.root}/_quarantine/{snap}")
        if outcomes is not None:
            outcomes.write.parquet(f"{store.root}/_outcomes/{snap}")
        store.commit(snap, n)
    except Exception as exc:
        raise LoadError(f"load failed, the current snapshot is unchanged: {exc}") from exc
    counts = {k: int(v) for k, v in seen.get.items()}
    return LoadResult(snap, n, counts, store.read_current().select(*LOADED_COLUMNS))


def store_quarantine(spark: SparkSession, rejects: DataFrame, root: str) -> DataFrame:
    """Write rejected lines beside the fact table at root; returns them read back."""
    path = f"{root}/_quarantine/{uuid.uuid4().hex}"
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def enforce_constraints(spark: SparkSession, kept: DataFrame, root: str) -> DataFrame:
    """Kept lines typed to the fact schema, less the uploads with an overflow, which are recorded under root."""
    path = f"{root}/_outcomes/{uuid.uuid4().hex}"
    cleaning.overflowing_uploads(kept).withColumn("outcome", F.lit("failed_overflow")).write.parquet(path)
    return cleaning.enforce_constraints(kept, spark.read.parquet(path))


def load_ads_file(spark: SparkSession, landing: DataFrame, raw: DataFrame, file_id: int, root: str,
                  snapshot: str | None = None) -> LoadResult:
    """Clean one upload and replace the fact table at root with its kept lines.

    The header is checked from the upload notification before any line is read;
    an ignored or failed upload raises LoadError and leaves the table unchanged.
    """
    status = uploads.header_status(landing).filter(F.col("file_id") == F.lit(file_id)).collect()
    if not status:
        raise LoadError(f"unknown upload {file_id}")
    st = status[0]
    if not st["is_csv"]:
        raise LoadError(f"upload {file_id} ({st['object_key']}) is not a CSV under raw/: ignored")
    if st["missing_columns"]:
        raise LoadError(f"upload {file_id} lacks columns {list(st['missing_columns'])}: failed_header")
    lines = cleaning.classify(raw.filter(F.col("file_id") == F.lit(file_id)).select(*RAW_COLUMNS)).persist()
    try:
        return _write(FactStore(spark, root), lines, lines, snapshot)
    finally:
        lines.unpersist()


def latest_of(outcomes: DataFrame) -> DataFrame:
    """Per object key, the 'loaded' upload with the latest uploaded_at (ties: larger file_id)."""
    loaded = outcomes.filter(F.col("outcome") == "loaded")
    w = Window.partitionBy("object_key").orderBy(F.col("uploaded_at").desc(), F.col("file_id").desc())
    return loaded.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def load_ads_batch(spark: SparkSession, landing: DataFrame, raw: DataFrame, root: str) -> LoadResult:
    """Load every eligible upload in one snapshot: the latest loaded upload of each key.

    The readable lines are classified once and kept for the run (persisted; a lost
    block is recomputed from the deterministic plan).  Outcomes, the chosen uploads,
    the snapshot and the quarantine all read that one classified frame.  Failed and
    ignored uploads contribute no rows, but their outcome is recorded under _outcomes/
    and the rejects of every eligible upload under _quarantine/.  The old snapshot
    stays current until all of that is written.
    """
    status = uploads.header_status(landing)
    classified = cleaning.classify(uploads.readable_lines(raw, landing)).persist()
    try:
        outcomes = uploads.outcomes_of(status, classified)
        lines = classified.join(latest_of(outcomes).select("file_id"), "file_id", "left_semi")
        return _write(FactStore(spark, root), lines, classified, outcomes=outcomes)
    finally:
        classified.unpersist()


def reload_impact(spark: SparkSession, landing: DataFrame, raw: DataFrame, root: str, since: datetime | None = None) -> DataFrame:
    """Report rows that differ between a load of all uploads and one of those before `since`.

    By default `since` is the time of the latest upload that loads.  Both tables are written under root.
    """
    new = load_ads_batch(spark, landing, raw, f"{root}/new")
    if since is None:
        outcomes = spark.read.parquet(f"{root}/new/_outcomes/{new.snapshot}")
        latest = outcomes.filter("outcome = 'loaded'").agg(F.max("uploaded_at").alias("at"))
        before = F.col("uploaded_at") < latest.scalar()
    else:
        before = F.col("uploaded_at") < F.lit(since)
    old = load_ads_batch(spark, landing.filter(before), raw, f"{root}/old")
    return moves.reload_impact(old.table, new.table)


def upload_freshness(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Per object key: its latest upload, that upload's outcome and the days its kept lines cover.

    Shows which exports are stale or failing.  The readable lines are classified
    once; outcomes and the per-upload date ranges are both aggregates of that pass.
    """
    status = uploads.header_status(landing)
    classified = cleaning.classify(uploads.readable_lines(raw, landing))
    outcomes = uploads.outcomes_of(status, classified)
    w = Window.partitionBy("object_key").orderBy(F.col("uploaded_at").desc(), F.col("file_id").desc())
    latest = outcomes.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    covered = cleaning.kept_lines(classified).groupBy("file_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count_distinct("event_date").alias("days_covered"),
    )
    return latest.join(covered, "file_id", "left").select(
        "object_key", F.col("file_id").alias("latest_file_id"), "uploaded_at", "outcome",
        "first_date", "last_date", F.coalesce("days_covered", F.lit(0)).cast("bigint").alias("days_covered"),
    ).orderBy("object_key")
