"""Validation of raw upload lines, in one pass.

`classify` parses every line once (trim, strict numbers, ISO days) and decides its
fate: kept, or rejected as 'incomplete' or 'negative'.  The kept rows, the
quarantine and the cleaning counts are all projections or aggregates of that one
classified frame, so a load scans the lines once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.functions.parsing import is_finite, parse_iso_day, parse_number, strip_ws, truncate_count
from adyield.schema import (
    COUNTS, DIMENSIONS, INT_MAX, LOAD_COLUMNS, METRIC_LIMIT, METRIC_SCALE, METRIC_TYPE, METRICS, RAW_COLUMNS,
)

TRIMMED = ["date_text"] + DIMENSIONS
TYPED_COLUMNS = ["file_id", "event_date"] + DIMENSIONS + COUNTS[:2] + ["ctr", "cpc", "ad_spend", "conversions", "cpa", "revenue", "roas"]
NON_NEGATIVE = COUNTS + METRICS


def trim_dimensions(raw: DataFrame) -> DataFrame:
    """Raw lines with white space stripped around the date and the four dimensions."""
    return raw.withColumns({c: strip_ws(F.col(c)) for c in TRIMMED}).select(*RAW_COLUMNS)


def _typed(trimmed: DataFrame) -> dict:
    # Stripping is idempotent, so already trimmed input passes through unchanged.
    cols = {"file_id": F.col("file_id"), "event_date": parse_iso_day(strip_ws(F.col("date_text")))}
    for d in DIMENSIONS:
        cols[d] = strip_ws(F.col(d))
    for c in COUNTS:
        cols[c] = truncate_count(parse_number(F.col(c)))
    for m in METRICS:
        cols[m] = parse_number(F.col(m))
    return cols


def coerce_types(trimmed: DataFrame) -> DataFrame:
    """Trimmed text parsed to a date, three bigint counts and six doubles."""
    cols = _typed(trimmed)
    return trimmed.select(*[cols[c].alias(c) for c in TYPED_COLUMNS])


def complete(prefix: str = "") -> Column:
    """True when all 14 values are present, dimensions non-empty and metrics finite."""
    c = lambda name: F.col(prefix + name)
    cond = c("event_date").isNotNull()
    for d in DIMENSIONS:
        cond = cond & c(d).isNotNull() & (c(d) != "")
    for n in COUNTS:
        cond = cond & c(n).isNotNull()
    for m in METRICS:
        cond = cond & is_finite(c(m))
    return cond


def non_negative(prefix: str = "") -> Column:
    """True when no count or metric is below zero (judged before any rounding)."""
    return F.least(*[F.col(prefix + n).cast("double") for n in NON_NEGATIVE]) >= 0


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Typed lines whose 14 values are all present, non-empty, parsed and finite."""
    return typed.filter(complete())


def drop_negative(typed: DataFrame) -> DataFrame:
    """Typed lines with no count or metric below zero; zero is valid."""
    return typed.filter(non_negative())


def _drift(num: Column, den: Column, stated: Column, tolerance: float) -> Column:
    recomputed = F.when(den == 0, F.lit(0.0)).otherwise(num / den)
    return F.abs(recomputed - stated) > F.lit(tolerance) * F.greatest(F.abs(recomputed), F.lit(1e-9))


def drift_flag(tolerance: float = 0.02, prefix: str = "") -> Column:
    """Stated CTR, CPA or ROAS off the counts by more than tolerance (doubles)."""
    c = lambda name: F.col(prefix + name).cast("double")
    return (
        _drift(c("clicks"), c("impressions"), c("ctr"), tolerance)
        | _drift(c("ad_spend"), c("conversions"), c("cpa"), tolerance)
        | _drift(c("revenue"), c("ad_spend"), c("roas"), tolerance)
    )


def flag_metric_drift(typed: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Every line unchanged plus drift_flag; CPC is not checked."""
    return typed.withColumn("drift_flag", drift_flag(tolerance))


def cpc_drift(kept: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Kept lines whose stated CPC disagrees with spend and clicks, with the recomputed actual_cpc."""
    actual = F.when(F.col("clicks") == 0, F.lit(0.0)).otherwise(F.col("ad_spend") / F.col("clicks"))
    return kept.filter(_drift(F.col("ad_spend"), F.col("clicks"), F.col("cpc"), tolerance)).select(
        "file_id", "event_date", *DIMENSIONS, "clicks", "ad_spend", "cpc", actual.alias("actual_cpc")
    )


def overflow(prefix: str = "") -> Column:
    """True when a count or a rounded metric does not fit its fact column type."""
    c = lambda name: F.col(prefix + name)
    cond = F.lit(False)
    for n in COUNTS:
        cond = cond | (c(n) > F.lit(INT_MAX))
    for m in METRICS:
        cond = cond | (F.round(c(m), METRIC_SCALE[m]) >= F.lit(float(METRIC_LIMIT[m])))
    return cond


def classify(raw: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Each raw line as stored, its parsed values (prefixed 'v_'), reject_reason, drift_flag and overflow."""
    typed = _typed(raw)
    parsed = raw.select(*RAW_COLUMNS, *[typed[c].alias("v_" + c) for c in TYPED_COLUMNS if c != "file_id"])
    reason = (
        F.when(~complete("v_"), F.lit("incomplete"))
        .when(~non_negative("v_"), F.lit("negative"))
    )
    out = parsed.withColumn("reject_reason", reason)
    kept = F.col("reject_reason").isNull()
    # _task holds spark_partition_id(), which is nondeterministic: filters that
    # name it (see _is_kept) cannot be pushed below this projection, so they read
    # the computed reject_reason instead of re-parsing every line in the scan.
    return out.withColumns(
        {
            "drift_flag": F.when(kept, drift_flag(tolerance, "v_")),
            "overflow": F.when(kept, overflow("v_")),
            "_task": F.spark_partition_id(),
        }
    )


def _is_kept(kept: bool = True) -> Column:
    """Filter on the classification, evaluated after it (_task is never negative)."""
    reason = F.col("reject_reason").isNull() if kept else F.col("reject_reason").isNotNull()
    return reason & (F.col("_task") >= 0)


def kept_lines(classified: DataFrame) -> DataFrame:
    """The typed kept lines of a classified frame, with drift_flag."""
    return classified.filter(_is_kept(True)).select(
        "file_id", *[F.col("v_" + c).alias(c) for c in TYPED_COLUMNS if c != "file_id"], "drift_flag"
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The rejected lines exactly as stored, with reject_reason."""
    return classified.filter(_is_kept(False)).select(*RAW_COLUMNS, "reject_reason")


def clean(raw: DataFrame, tolerance: float = 0.02) -> tuple[DataFrame, DataFrame]:
    """(kept typed lines with drift_flag, rejected lines with reject_reason) from one classification."""
    classified = classify(raw, tolerance)
    return kept_lines(classified), rejected_lines(classified)


def summary_aggs() -> list:
    return [
        F.count("*").cast("bigint").alias("seen"),
        F.count_if(F.col("reject_reason").isNull()).cast("bigint").alias("kept"),
        F.count_if(F.col("reject_reason") == "incomplete").cast("bigint").alias("incomplete"),
        F.count_if(F.col("reject_reason") == "negative").cast("bigint").alias("negative"),
        F.count_if(F.coalesce(F.col("drift_flag"), F.lit(False))).cast("bigint").alias("flagged"),
    ]


def cleaning_summary(classified: DataFrame) -> DataFrame:
    """One row: lines seen, kept, rejected per reason and kept-but-flagged."""
    return classified.agg(*summary_aggs())


def cleaning_summary_by_file(classified: DataFrame) -> DataFrame:
    """The cleaning counts per upload (partial aggregation keeps a huge upload cheap)."""
    return classified.groupBy("file_id").agg(*summary_aggs())


def to_fact_types(kept: DataFrame) -> DataFrame:
    """Kept lines cast to the fact column types: int counts, metrics rounded to scale."""
    cols = [F.col(c) for c in ["event_date"] + DIMENSIONS]
    cols += [F.col(n).try_cast("int").alias(n) for n in ("impressions", "clicks")]
    for m in ("ctr", "cpc", "ad_spend"):
        cols.append(F.round(F.col(m), METRIC_SCALE[m]).try_cast(METRIC_TYPE[m]).alias(m))
    cols.append(F.col("conversions").try_cast("int").alias("conversions"))
    for m in ("cpa", "revenue", "roas"):
        cols.append(F.round(F.col(m), METRIC_SCALE[m]).try_cast(METRIC_TYPE[m]).alias(m))
    return kept.select("file_id", *cols).select("file_id", *LOAD_COLUMNS)


def overflowing_uploads(kept: DataFrame) -> DataFrame:
    """The uploads (file_id) with a value that the fact schema cannot hold."""
    return kept.filter(overflow()).select("file_id").distinct()


def enforce_constraints(kept: DataFrame, overflow_files: DataFrame | None = None) -> DataFrame:
    """Kept lines typed to the fact schema; every upload holding an overflow is dropped whole.

    overflow_files lists those uploads, if the caller has already found them.
    """
    bad = overflowing_uploads(kept) if overflow_files is None else overflow_files.select("file_id")
    return to_fact_types(kept.join(bad, "file_id", "left_anti"))


def add_load_columns(rows: DataFrame) -> DataFrame:
    """Each row plus a unique bigint id and the load's single loaded_at timestamp."""
    return rows.withColumns(
        {"id": F.monotonically_increasing_id(), "loaded_at": F.current_timestamp()}
    ).select(*LOAD_COLUMNS, "id", "loaded_at")
