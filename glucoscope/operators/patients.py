"""Patient records with normalised labels and their clinic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoscope.functions.labels import normalise_diabetes_type, normalise_sex, upper_trim


def patient_directory(patients: DataFrame, clinics: DataFrame) -> DataFrame:
    """One row per patient with the trimmed clinic name, country and normalised labels.

    The clinic table is a short list of sites; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise, so
    no unchecked broadcast hint is given.
    """
    sites = clinics.select("clinic_id", F.trim("clinic_name").alias("clinic_name"), "country")
    return patients.join(sites, "clinic_id", "left").select(
        "subject_id", "clinic_id", "clinic_name", "country",
        normalise_sex("sex").alias("sex"),
        normalise_diabetes_type("diabetes_type").alias("diabetes_type"),
        upper_trim("pump_model").alias("pump_model"),
        upper_trim("sensor_model").alias("sensor_model"),
        "birth_year",
    )
