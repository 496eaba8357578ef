"""Reports about orders, payments and couriers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.operators.common import (
    attach, distinct_lines, month_start, months_before, ts_lit,
)
from mealgrid.schema import ORDER_COLUMNS
from mealgrid.sources.tables import Tables


def recent_orders(spark: SparkSession, source, as_of="2024-12-31", months: int = 1) -> DataFrame:
    """Orders since midnight one calendar month before ``as_of``, newest first,
    with payment method and status and courier name and rating.

    The cutoff filter reaches the Parquet scan; payments and couriers are
    outer-joined, so a missing or dangling key leaves their columns null.
    """
    t = Tables.of(spark, source)
    cutoff = months_before(as_of, months)
    payments = t.payments.select(F.col("id").alias("payment_id"),
                                 F.col("method").alias("payment_method"),
                                 F.col("status").alias("payment_status"))
    couriers = t.couriers.select(F.col("id").alias("courier_id"),
                                 F.col("name").alias("courier_name"),
                                 F.col("rating").alias("courier_rating"))
    return (t.orders.where(F.col("timestamp") >= ts_lit(cutoff))
            .join(payments, "payment_id", "left").join(couriers, "courier_id", "left")
            .select(*ORDER_COLUMNS, "payment_method", "payment_status", "courier_name",
                    "courier_rating")
            # The id splits a run of equal times across range partitions.
            .orderBy(F.col("timestamp").desc(), F.col("id")))


def avg_order_positions(spark: SparkSession, source) -> DataFrame:
    """Mean number of distinct lines per order, orders without lines counting 0."""
    t = Tables.of(spark, source)
    per_order = distinct_lines(t).groupBy("order_id").agg(F.count("*").alias("n"))
    return (t.orders.select(F.col("id").alias("order_id"))
            .join(per_order, "order_id", "left")
            .agg(F.avg(F.coalesce("n", F.lit(0))).cast("double")
                 .alias("avg_positions_per_order")))


AVG_ORDER_POSITIONS_SQL = """
SELECT AVG(n)::DOUBLE AS avg_positions_per_order FROM (
  SELECT o.id, COUNT(DISTINCT oc.id) AS n FROM delivery_orders o
  LEFT JOIN orders_composition oc ON oc.order_id = o.id GROUP BY o.id)
"""


def _daypart(ts: str) -> F.Column:
    h = F.hour(ts)
    return (F.when(h.between(6, 11), "morning").when(h.between(12, 17), "afternoon")
            .when(h.between(18, 23), "evening").otherwise("night"))


def order_dayparts(spark: SparkSession, source) -> DataFrame:
    """Every order labelled by the hour of its timestamp, oldest first, undated last.

    6-11 morning, 12-17 afternoon, 18-23 evening, otherwise (and null) night.
    """
    t = Tables.of(spark, source)
    return (t.orders.withColumn("delivery_time_category", _daypart("timestamp"))
            # The id splits a run of equal (or null) times across range partitions.
            .orderBy(F.col("timestamp").asc_nulls_last(), F.col("id")))


def failed_card_payments(spark: SparkSession, source) -> DataFrame:
    """One row per order paid by a failed payment whose card exists: card columns,
    payment time and status, and the order id.  The method is not tested."""
    t = Tables.of(spark, source)
    failed = t.payments.where((F.col("status") == "failed") & F.col("card_id").isNotNull())
    carded = failed.join(t.user_cards.withColumnRenamed("id", "card_id"), "card_id").select(
        F.col("card_id").alias("id"), "user_id", "number",
        F.col("timestamp").alias("payment_time"), F.col("status").alias("payment_status"),
        F.col("id").alias("payment_id"))
    orders = t.orders.select(F.col("id").alias("order_id"), "payment_id")
    return carded.join(orders, "payment_id").select(
        "id", "user_id", "number", "payment_time", "payment_status", "order_id")


def courier_workload(spark: SparkSession, source, year: int = 2024, month: int = 3) -> DataFrame:
    """Existing couriers with an order in one calendar month, with their order count."""
    t = Tables.of(spark, source)
    lo = dt.datetime(year, month, 1)
    hi = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    counts = (t.orders.where((F.col("timestamp") >= ts_lit(lo)) & (F.col("timestamp") < ts_lit(hi)))
              .groupBy(F.col("courier_id").alias("id")).agg(F.count("*").alias("total_orders")))
    return attach(counts, t.couriers)


def payment_method_mix(spark: SparkSession, source) -> DataFrame:
    """Payments per calendar month and payment method, with failures and the method's
    share of the month.

    Method text arrives with stray case and spaces ('Online', 'online '), so it
    is compared after trimming and lower-casing.  Undated payments form their
    own month.  The share divides by the month's total over a window that sees
    only the few method rows of one month.
    """
    t = Tables.of(spark, source)
    per_method = (t.payments
                  .groupBy(month_start("timestamp").alias("month"),
                           F.lower(F.trim("method")).alias("method"))
                  .agg(F.count("*").alias("payments"),
                       F.count(F.when(F.col("status") == "failed", 1)).alias("failed")))
    month_total = F.sum("payments").over(Window.partitionBy("month"))
    return per_method.withColumn("share", F.col("payments") / month_total)


PAYMENT_METHOD_MIX_SQL = """
SELECT date_trunc('month', timestamp) AS month, lower(trim(method)) AS method,
       COUNT(*) AS payments, COUNT(*) FILTER (WHERE status = 'failed') AS failed,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY date_trunc('month', timestamp)) AS share
FROM payments GROUP BY 1, 2
"""


def courier_monthly_performance(spark: SparkSession, source) -> DataFrame:
    """Per existing courier and calendar month: orders, distinct buyers, canceled
    orders and the share delivered.

    Orders are first reduced per (courier, month, buyer), so a heavy buyer is
    combined map-side and the distinct-buyer count needs no expand.
    """
    t = Tables.of(spark, source)
    status = F.col("status")
    per_buyer = (t.orders.where(F.col("courier_id").isNotNull() & F.col("timestamp").isNotNull())
                 .groupBy("courier_id", month_start("timestamp").alias("month"), "user_id")
                 .agg(F.count("*").alias("n"),
                      F.count(F.when(status == "canceled", 1)).alias("canceled"),
                      F.count(F.when(status == "delivered", 1)).alias("delivered")))
    per_month = (per_buyer.groupBy("courier_id", "month")
                 .agg(F.sum("n").alias("orders"), F.count("user_id").alias("buyers"),
                      F.sum("canceled").alias("canceled"), F.sum("delivered").alias("d")))
    known = t.couriers.select(F.col("id").alias("courier_id"))
    return (per_month.join(known, "courier_id", "left_semi")
            .select("courier_id", "month", F.col("orders").cast("long").alias("orders"),
                    "buyers", F.col("canceled").cast("long").alias("canceled"),
                    (F.col("d") / F.col("orders")).alias("delivered_share")))


COURIER_MONTHLY_PERFORMANCE_SQL = """
SELECT o.courier_id, date_trunc('month', o.timestamp) AS month, COUNT(*) AS orders,
       COUNT(DISTINCT o.user_id) AS buyers,
       COUNT(*) FILTER (WHERE o.status = 'canceled') AS canceled,
       (COUNT(*) FILTER (WHERE o.status = 'delivered'))::DOUBLE / COUNT(*) AS delivered_share
FROM delivery_orders o WHERE o.timestamp IS NOT NULL
AND o.courier_id IN (SELECT id FROM couriers) GROUP BY 1, 2
"""


def hourly_demand(spark: SparkSession, source) -> DataFrame:
    """Dated orders per ISO weekday (1 = Monday) and hour of day, with their share of
    all dated orders, for courier staffing."""
    t = Tables.of(spark, source)
    dated = t.orders.where(F.col("timestamp").isNotNull())
    counts = dated.groupBy((F.weekday("timestamp") + 1).alias("weekday"),
                           F.hour("timestamp").alias("hour")).agg(F.count("*").alias("orders"))
    # The total sums the (at most 168) cells in a scalar subquery; adaptive execution
    # shares the per-cell shuffle with the main query, so orders are scanned once.
    total = counts.agg(F.sum("orders")).scalar()
    return counts.select("weekday", "hour", "orders", (F.col("orders") / total).alias("share"))


HOURLY_DEMAND_SQL = """
SELECT isodow(timestamp) AS weekday, hour(timestamp) AS hour, COUNT(*) AS orders,
       COUNT(*) / (SELECT COUNT(*) FROM delivery_orders WHERE timestamp IS NOT NULL) AS share
FROM delivery_orders WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""


def reconcile_payments(spark: SparkSession, source) -> DataFrame:
    """Orders and payments that don't add up, one row per finding.

    unpaid_order: the order names no existing payment; unused_payment: no order names it (order_id is null);
    shared_payment: another order names the same payment; failed_payment: delivered although
    the payment failed; foreign_card: paid with a saved card of another user than the order's.
    """
    t = Tables.of(spark, source)
    orders = t.orders.select(F.col("id").alias("order_id"), "payment_id", "user_id", "status")
    named = orders.where(F.col("payment_id").isNotNull()).groupBy("payment_id").agg(F.count("*").alias("_orders"))
    owners = t.user_cards.select(F.col("id").alias("card_id"), F.col("user_id").alias("_owner"))
    payments = (t.payments.select(F.col("id").alias("payment_id"), "card_id", F.col("status").alias("_paid"))
                .join(named, "payment_id", "left").join(owners, "card_id", "left"))
    findings = F.array(
        F.when(F.col("_found").isNull(), "unpaid_order"),
        F.when(F.col("_orders") > 1, "shared_payment"),
        F.when((F.col("status") == "delivered") & (F.col("_paid") == "failed"), "failed_payment"),
        F.when(F.col("_owner") != F.col("user_id"), "foreign_card"))
    of_orders = (orders.join(payments.withColumn("_found", F.lit(True)), "payment_id", "left")
                 .select(F.explode(F.array_compact(findings)).alias("kind"), "order_id", "payment_id"))
    unused = payments.where(F.col("_orders").isNull()).select(
        F.lit("unused_payment").alias("kind"), F.lit(None).cast("long").alias("order_id"), "payment_id")
    return of_orders.unionByName(unused)


RECONCILE_PAYMENTS_SQL = """
SELECT 'unpaid_order' AS kind, o.id AS order_id, o.payment_id FROM delivery_orders o
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.id = o.payment_id)
UNION ALL
SELECT 'unused_payment', NULL, p.id FROM payments p WHERE NOT EXISTS (SELECT 1 FROM delivery_orders o WHERE o.payment_id = p.id)
UNION ALL
SELECT 'shared_payment', o.id, o.payment_id FROM delivery_orders o JOIN payments p ON p.id = o.payment_id
WHERE o.payment_id IN (SELECT payment_id FROM delivery_orders GROUP BY payment_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'failed_payment', o.id, o.payment_id FROM delivery_orders o JOIN payments p ON p.id = o.payment_id
WHERE o.status = 'delivered' AND p.status = 'failed'
UNION ALL
SELECT 'foreign_card', o.id, o.payment_id FROM delivery_orders o JOIN payments p ON p.id = o.payment_id
JOIN user_cards c ON c.id = p.card_id WHERE c.user_id <> o.user_id
"""


def courier_shifts(spark: SparkSession, source, break_hours: int = 4) -> DataFrame:
    """Working shifts of couriers, told from the times of their orders.

    A break of more than ``break_hours`` between two orders ends a shift.  One row per shift, with the time of
    its first and last order, the number of orders, and the longest wait between two of them in
    minutes.  Orders without courier or time are left out; late ones count at their own time.
    """
    t = Tables.of(spark, source)
    moments = (t.orders.where(F.col("courier_id").isNotNull() & F.col("timestamp").isNotNull())
               .groupBy("courier_id", "timestamp").agg(F.count("*").alias("n")))
    order = Window.partitionBy("courier_id").orderBy("timestamp")
    micros = F.unix_micros(F.col("timestamp").cast("timestamp"))
    waited = moments.withColumn("_wait", micros - F.lag(micros).over(order))
    starts = F.col("_wait").isNull() | (F.col("_wait") > break_hours * 3_600_000_000)
    return (waited.withColumn("_wait", F.when(~starts, F.col("_wait"))).withColumn("_shift", F.sum(F.col("_wait").isNull().cast("int")).over(order))
            .groupBy("courier_id", "_shift")
            .agg(F.min("timestamp").alias("shift_start"), F.max("timestamp").alias("shift_end"), F.sum("n").alias("orders"),
                 (F.coalesce(F.max("_wait"), F.lit(0)) / 60_000_000).alias("longest_wait_minutes"))
            .drop("_shift"))


COURIER_SHIFTS_SQL = """
WITH timed AS (
  SELECT courier_id, timestamp, LAG(timestamp) OVER (PARTITION BY courier_id ORDER BY timestamp) AS before
  FROM delivery_orders WHERE courier_id IS NOT NULL AND timestamp IS NOT NULL),
marked AS (
  SELECT *, SUM(CASE WHEN before IS NULL OR timestamp > before + INTERVAL 4 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY courier_id ORDER BY timestamp) AS shift FROM timed)
SELECT courier_id, MIN(timestamp) AS shift_start, MAX(timestamp) AS shift_end, COUNT(*) AS orders,
       COALESCE(MAX(CASE WHEN timestamp <= before + INTERVAL 4 HOUR
                    THEN (EPOCH_US(timestamp) - EPOCH_US(before)) / 60000000.0 END), 0.0) AS longest_wait_minutes
FROM marked GROUP BY courier_id, shift
"""
