"""Readings without identities, for release to researchers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoscope.functions.labels import normalise_diabetes_type, normalise_sex
from glucoscope.functions.timeparse import epoch_seconds

#: A combination of traits is released only if at least this many subjects share it.
SMALLEST_GROUP = 5
TRAITS = ["birth_decade", "sex", "diabetes_type"]


def anonymous_readings(readings: DataFrame, patients: DataFrame, secret: str) -> DataFrame:
    """Readings under pseudonyms, with days counted from the subject's first one and traits that enough subjects share.

    A pseudonym is a keyed hash of the subject, so it cannot be recomputed without ``secret``.
    """
    first = readings.groupBy("subject_id").agg(F.min("day").alias("_first_day"))
    people = first.join(patients.select(
        "subject_id", (F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("birth_decade"),
        normalise_sex("sex").alias("sex"), normalise_diabetes_type("diabetes_type").alias("diabetes_type"),
    ), "subject_id", "left")
    shared = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("_subjects")).filter(F.col("_subjects") >= SMALLEST_GROUP)
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in TRAITS]
    known = people.alias("p").join(shared.alias("s"), same, "left").select(
        F.col("p.subject_id").alias("subject_id"), F.col("p._first_day").alias("_first_day"), *[F.col(f"s.{c}").alias(c) for c in TRAITS]
    )
    text = F.col("subject_id").cast("string")
    pseudonym = F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), text), 256)), 256)
    return readings.select("subject_id", "ts", "day", "glucose").join(known, "subject_id").select(
        pseudonym.alias("pseudonym"), F.date_diff("day", "_first_day").alias("day_no"),
        (epoch_seconds("ts") % 86400).cast("int").alias("second_of_day"), "glucose", *TRAITS,
    )
