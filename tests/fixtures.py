"""Small inputs the tests build: eight readings of four sensors, out of event-time order."""

from pyspark.sql import functions as F

BASE = 1547718000
READINGS = [
    (1, "sensor_1", 1547718199, 35.8),
    (2, "sensor_1", 1547718209, 38.8),
    (3, "sensor_6", 1547718201, 15.4),
    (4, "sensor_6", 1547718241, 35.4),
    (5, "sensor_7", 1547718202, 6.7),
    (6, "sensor_10", 1547718205, 38.1),
    (7, "sensor_10", 1547718210, 36.1),
    (8, "sensor_10", 1547718212, 36.2),
]


def readings_df(spark, rows=READINGS):
    """Readings whose recorded arrival time equals their event time."""
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temperature double")
    return df.withColumn("arrival_ts", F.timestamp_seconds("ts"))


def series_df(spark, values, sensor="s", times=None):
    """One sensor's readings in arrival order, with optional event/arrival times."""
    times = times or list(range(1, len(values) + 1))
    rows = [(i + 1, sensor, int(t), float(v)) for i, (t, v) in enumerate(zip(times, values))]
    return readings_df(spark, rows)
