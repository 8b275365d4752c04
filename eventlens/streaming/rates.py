"""Running counts of alerts per host and hour over the feature topic.

The counts live in the state of a streaming aggregate. No row is dropped for
lateness: whenever messages of an hour turn up, its row is written again, with
the number of the batch as its version. The sink only ever grows, and a batch
that is repeated after a failure writes the same rows again, so the latest
version of each row is right after any restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.streaming.feed import start_reject_stream
from eventlens.streaming.messages import decode_messages

_ROW = ("host string, hour bigint, messages bigint, alerts bigint, benign_messages bigint, benign_alerts bigint, "
        "benign_alert_rate double, benign_top_score double, version bigint")


def alert_rates(decoded: DataFrame, feature: str = "event_1", threshold: float = 0.4) -> DataFrame:
    """One row per host and hour of decoded messages, batch or stream.

    A message's score is the share of ``feature`` in its total, and an alert
    scores above ``threshold``. ``benign_top_score`` is the least threshold that
    would have raised no alert on benign messages."""
    good = decoded.where("reject_reason is null").select(
        "host", F.floor(F.col("time") / 3600).alias("hour"), (F.col("label") == 0).alias("benign"),
        F.try_divide(F.col(feature).cast("double"), F.col("total_events").cast("double")).alias("score"))
    alert, benign = F.col("score") > threshold, F.col("benign")
    counts = good.groupBy("host", "hour").agg(
        F.count("*").alias("messages"), F.count_if(alert).alias("alerts"), F.count_if(benign).alias("benign_messages"),
        F.count_if(benign & alert).alias("benign_alerts"), F.max(F.when(benign, F.col("score"))).alias("benign_top_score"))
    rate = F.try_divide(F.col("benign_alerts").cast("double"), F.col("benign_messages").cast("double"))
    return counts.withColumn("benign_alert_rate", rate)


def start_rate_stream(messages: DataFrame, sink: str, checkpoint: str, feature: str = "event_1", threshold: float = 0.4,
                      available_now: bool = True, processing_time: str | None = None):
    """Start counting, and sending bad messages to ``<sink>/rejects``; returns both queries."""
    spark = messages.sparkSession
    target = f"{sink}/rates"
    spark.createDataFrame([], _ROW).write.mode("append").parquet(target)  # a topic without good messages has a table too
    columns = [field.split()[0] for field in _ROW.split(", ")]

    def write(rows: DataFrame, batch: int) -> None:
        rows.withColumn("version", F.lit(batch).cast("bigint")).select(columns).write.mode("append").parquet(target)

    writer = (alert_rates(decode_messages(messages), feature, threshold).writeStream.outputMode("update")
              .foreachBatch(write).option("checkpointLocation", f"{checkpoint}/rates"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return [writer.start(), start_reject_stream(messages, sink, checkpoint, available_now, processing_time)]


def latest_rates(spark: SparkSession, sink: str) -> DataFrame:
    """The current row of every host and hour."""
    rows = spark.read.schema(_ROW).parquet(f"{sink}/rates")
    values = [c for c in rows.columns if c not in ("host", "hour", "version")]
    latest = rows.groupBy("host", "hour").agg(F.max_by(F.struct(*values), "version").alias("row"))
    return latest.select("host", "hour", "row.*")
