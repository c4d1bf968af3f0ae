"""Export-file audits: declared versus received lines, lateness and re-sent lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoscope.functions.timeparse import seconds_between
from glucoscope.operators.sequence import ordered_rank

LATE_SECONDS = 7 * 24 * 3600


def lines_per_upload(raw: DataFrame, name: str) -> DataFrame:
    """Raw lines per upload_id, exact duplicates included."""
    return raw.groupBy("upload_id").agg(F.count(F.lit(1)).alias(name))


def upload_reconciliation(uploads: DataFrame, raw_readings: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Every upload with received versus declared line counts and a verdict.

    verdict is 'complete' when nothing is missing, 'short' when lines are
    missing, else 'over'; status_wrong flags transfers whose reported status
    disagrees with what arrived.
    """
    rec = lines_per_upload(raw_readings, "received_readings")
    ev = lines_per_upload(raw_events, "received_events")
    got_r = F.coalesce(F.col("received_readings"), F.lit(0)).cast("long")
    got_e = F.coalesce(F.col("received_events"), F.lit(0)).cast("long")
    out = (
        uploads.join(rec, "upload_id", "left").join(ev, "upload_id", "left")
        .withColumn("received_readings", got_r)
        .withColumn("received_events", got_e)
        .withColumn("missing_readings", F.col("declared_readings") - F.col("received_readings"))
        .withColumn("missing_events", F.col("declared_events") - F.col("received_events"))
    )
    verdict = (
        F.when((F.col("missing_readings") == 0) & (F.col("missing_events") == 0), F.lit("complete"))
        .when((F.col("missing_readings") > 0) | (F.col("missing_events") > 0), F.lit("short"))
        .otherwise(F.lit("over"))
    )
    wrong = (
        ((F.col("reported_status") == "complete") & (F.col("verdict") != "complete"))
        | ((F.col("reported_status") == "truncated") & (F.col("verdict") == "complete"))
    )
    return (
        out.withColumn("verdict", verdict)
        .withColumn("reported_status", F.col("status"))
        .withColumn("status_wrong", F.coalesce(wrong, F.lit(False)))
        .select(
            "upload_id", "subject_id", "declared_readings", "received_readings", "missing_readings",
            "declared_events", "received_events", "missing_events", "verdict", "reported_status", "status_wrong",
        )
    )


def late_upload_report(uploads: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per upload: lateness after its cut-off, whether it was overtaken, and its rank by cut-off.

    An upload is overtaken when another upload of the subject covers a later
    time yet arrived earlier. The earliest arrival among strictly later
    cut-offs is a suffix minimum over the subject's distinct cut-off times.
    Neither it nor the rank runs one window over a whole subject: both work
    per (subject, cut-off day), and a per-day summary, which the calendar
    bounds, carries the minimum and the row offsets across days.
    """
    with_day = uploads.withColumn("_cover_day", F.to_date("covers_until"))
    by_cover = with_day.groupBy("subject_id", "_cover_day", "covers_until").agg(
        F.min("uploaded_at").alias("_first_arrival")
    )
    later_same_day = Window.partitionBy("subject_id", "_cover_day").orderBy(F.col("covers_until").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_day = by_cover.groupBy("subject_id", "_cover_day").agg(F.min("_first_arrival").alias("_day_first"))
    later_days = Window.partitionBy("subject_id").orderBy(F.col("_cover_day").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = per_day.select("subject_id", "_cover_day", F.min("_day_first").over(later_days).alias("_later_days"))
    earliest_later = (
        by_cover.withColumn("_later_here", F.min("_first_arrival").over(later_same_day))
        .join(carried, ["subject_id", "_cover_day"])
        .select(
            "subject_id", "covers_until",
            F.least(F.col("_later_here"), F.col("_later_days")).alias("_later_arrival"),
        )
    )
    ranked = ordered_rank(with_day, ["subject_id"], "_cover_day", ["covers_until", "upload_id"], "_rank")
    lateness = seconds_between("covers_until", "uploaded_at")
    return (
        ranked.join(earliest_later, ["subject_id", "covers_until"])
        .select(
            "upload_id", "subject_id", "clinic_id",
            lateness.alias("lateness_seconds"),
            (lateness > F.lit(late_seconds)).alias("late"),
            F.coalesce(F.col("_later_arrival") < F.col("uploaded_at"), F.lit(False)).alias("overtaken"),
            (F.col("_rank") + 1).cast("int").alias("rank_by_cover"),
        )
    )


def duplicate_lines_report(raw_readings: DataFrame) -> DataFrame:
    """Per upload: rows, distinct readings, repeats within the file and re-sends of earlier lines.

    A reading in an upload is a re-send when some upload that arrived earlier
    (ties: lower upload_id) also carried it, that is, when the upload is not
    the reading's first carrier.
    """
    pairs = raw_readings.groupBy("upload_id", "reading_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("uploaded_at").alias("uploaded_at")
    )
    first = pairs.groupBy("reading_id").agg(
        F.min(F.struct("uploaded_at", "upload_id")).alias("_first")
    )
    flagged = pairs.join(first, "reading_id").withColumn(
        "_resent", F.col("_first.upload_id") != F.col("upload_id")
    )
    return (
        flagged.groupBy("upload_id")
        .agg(
            F.sum("_rows").alias("rows"),
            F.count(F.lit(1)).alias("distinct_readings"),
            F.count_if("_resent").alias("resent"),
        )
        .select(
            "upload_id", F.col("rows").cast("long"), "distinct_readings",
            (F.col("rows") - F.col("distinct_readings")).cast("long").alias("repeated"), "resent",
        )
    )


def clinic_upload_volume(uploads: DataFrame, raw_readings: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per clinic and arrival day: uploads, reading lines, late uploads and their share."""
    rows = lines_per_upload(raw_readings, "_lines")
    late = seconds_between("covers_until", "uploaded_at") > F.lit(late_seconds)
    return (
        uploads.join(rows, "upload_id", "left")
        .groupBy("clinic_id", F.to_date("uploaded_at").alias("arrival_day"))
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("reading_rows"),
            F.count_if(late).alias("late_uploads"),
        )
        .withColumn("late_pct", F.col("late_uploads") * F.lit(100.0) / F.col("uploads"))
    )
