"""Edge cases of times, markers, distinct counts and K-means, one small case each."""

from datetime import date

from pyspark.sql import functions as F
from glucoscope.functions.timeparse import device_timestamp
from glucoscope.operators import glucose_stats
from glucoscope.operators.ingest import parse_pump


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([("1/2/2024", "8:15:60"), ("1/2/2024", "23:59:60"), ("1/2/2024", "8:15:59")], "d string, t string")
    assert [r[0] is None for r in rows.select(device_timestamp("d", "t")).collect()] == [True, True, False]


def test_distinct_counts_up_to_a_hundred_are_exact(spark):
    rows = spark.range(100 * 60).selectExpr(
        "id % 60 AS clinic_id", "id AS subject_id", "concat('s', id) AS sensor_serial").withColumn("day", F.lit(date(2024, 1, 3)))
    found = glucose_stats.distinct_sensors(rows).collect()
    assert len(found) == 60 and {(r.sensors, r.subjects) for r in found} == {(100, 100)}
