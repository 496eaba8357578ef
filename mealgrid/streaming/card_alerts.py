"""Alerts for cards used unusually often within a few days, from the payment stream.

A payment may arrive at any time after it was made, and then changes how many
payments the following ones have behind them.  Such a count only ever grows, so
every micro-batch writes new counts for the payments that its own ones touch, and
the largest count written for a payment is its current one.

Time is cut into periods as long as the alert's window.  A payment concerns its
own period and the next, so a batch reads back three periods around each of its
payments, however long the history is, and a card in constant use is spread over
as many groups as it has periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.session import new_run_dir
from mealgrid.sources.tables import arriving

SEEN = "payment_id long, card_id long, paid_at timestamp_ntz, batch long, period long"
ALERTS = "payment_id long, card_id long, paid_at timestamp_ntz, recent_payments long"


def _micros(column: str):
    return F.unix_micros(F.col(column).cast("timestamp"))


def recent_payments(payments: DataFrame, touched: DataFrame, hours: int) -> DataFrame:
    """Count, for the payments of the touched (card_id, period) groups, those with the card in the ``hours`` before."""
    # Each payment is counted in its own period and, as one that came before, in the next.
    placed = payments.select("payment_id", "card_id", "paid_at", F.explode(F.array(
        F.struct("period", F.lit(True).alias("own")), F.struct((F.col("period") + 1).alias("period"), F.lit(False).alias("own")))).alias("_at"))
    window = Window.partitionBy("card_id", "period").orderBy(_micros("paid_at")).rangeBetween(-hours * 3_600_000_000, 0)
    return (placed.select("payment_id", "card_id", "paid_at", "_at.*").join(touched, ["card_id", "period"], "left_semi")
            .dropDuplicates(["card_id", "period", "payment_id"])
            .withColumn("recent_payments", F.count("*").over(window)).where("own")
            .select("payment_id", "card_id", "paid_at", "recent_payments"))


def _write_alerts(target: str, payments: int, hours: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = (batch.where(F.col("card_id").isNotNull() & F.col("timestamp").isNotNull())
                 .select(F.col("id").alias("payment_id"), "card_id", F.col("timestamp").alias("paid_at"))
                 .withColumn("period", F.floor(_micros("paid_at") / (hours * 3_600_000_000))))
        # A batch repeated after a stop writes the same folders again.
        fresh.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(f"{target}/payments/batch={batch_id}")
        seen = spark.read.schema(SEEN).parquet(f"{target}/payments").where(F.col("batch") <= batch_id)
        touched = (seen.where(F.col("batch") == batch_id)
                   .select("card_id", F.explode(F.array("period", F.col("period") + 1)).alias("period")).distinct())
        periods = [r.period for r in touched.select("period").distinct().collect()]  # as many as the calendar has
        around = seen.where(F.col("period").isin(sorted({p - i for p in periods for i in (0, 1)})))
        (recent_payments(around, touched, hours).where(F.col("recent_payments") >= payments)
         .write.mode("overwrite").parquet(f"{target}/alerts/batch={batch_id}"))
    return write


def start_card_alerts(spark: SparkSession, landing: str, target: str, checkpoint: str, payments: int = 3, hours: int = 72,
                      files_per_trigger: int = 100):
    """Start the alert stream; it processes what has arrived and then stops."""
    return (arriving(spark, landing, "payments", files_per_trigger).writeStream.foreachBatch(_write_alerts(target, payments, hours))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_card_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Current alerts, each with the payments counted so far."""
    return (spark.read.schema(ALERTS).parquet(f"{target}/alerts").groupBy("payment_id", "card_id", "paid_at")
            .agg(F.max("recent_payments").alias("recent_payments")))


def stream_card_alerts(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Run the alert stream over ``source`` until caught up; return every payment that is at least the third with its
    card within 72 hours."""
    root = root or new_run_dir(spark, "card-alerts")
    start_card_alerts(spark, source, root, f"{root}/_checkpoint").awaitTermination()
    return read_card_alerts(spark, root)


STREAM_CARD_ALERTS_SQL = """
SELECT * FROM (
  SELECT id AS payment_id, card_id, timestamp AS paid_at, COUNT(*) OVER (
    PARTITION BY card_id ORDER BY timestamp RANGE BETWEEN INTERVAL 72 HOURS PRECEDING AND CURRENT ROW) AS recent_payments
  FROM payments WHERE card_id IS NOT NULL AND timestamp IS NOT NULL)
WHERE recent_payments >= 3
"""
