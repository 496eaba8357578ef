"""What is likely to come: suppliers' orders per day, and users who order again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.operators.common import days_before, in_range, midnight, stored, to_date
from mealgrid.sources.tables import Tables

WEEKS = 8
FADE = 0.9  # How much less a week weighs than the one after it.


def daily_orders(t: Tables, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Distinct orders per supplier and day that name an item of its menu.

    Only orders of the period meet the lines.  Copied lines and several items from one supplier
    fall together when an order's suppliers are made distinct.
    """
    orders = t.orders.where(in_range("timestamp", since, until)).select(F.col("id").alias("order_id"), F.to_date("timestamp").alias("day"))
    lines = t.lines_stored.join(orders, "order_id")
    sold = [lines.join(t[menu].select(F.col("id").alias(key), "supplier_id"), key).select("supplier_id", "day", "order_id")
            for menu, key in (("dishes", "dish_id"), ("commodities", "commodity_id"))]
    return sold[0].unionByName(sold[1]).distinct().groupBy("supplier_id", "day").agg(F.count("*").alias("orders"))


def forecast_demand(spark: SparkSession, source: "str | Tables", as_of: dt.date | str = "2024-12-01", days: int = 28) -> DataFrame:
    """Expected orders of every supplier on each of the ``days`` days from ``as_of`` on.

    A weekday's forecast lies between the supplier's mean day and the mean of that weekday, over the last eight
    weeks or as many as there are since its first order; recent weeks weigh more.  It is the closer to
    the weekday's mean, the more weekdays differ beyond what chance does to counts of that size.  Suppliers without
    orders in these weeks are expected to have none.
    """
    t = Tables.of(spark, source)
    start = to_date(as_of)
    daily = daily_orders(t, days_before(start, 7 * WEEKS), days_before(start, 0))
    back = F.datediff(F.lit(start), "day") - 1
    week = F.floor(back / 7).cast("int")
    # Days are told apart by their distance from as_of, so 0 is the weekday before it.
    weekday = [F.sum(F.when(back % 7 == i, F.col("orders") * F.pow(F.lit(FADE), week)).otherwise(0.0)) for i in range(7)]
    seen = daily.groupBy("supplier_id").agg(F.array(*weekday).alias("sums"), (F.max(week) + 1).alias("weeks"))
    weight = (1 - F.pow(F.lit(FADE), "weeks")) / (1 - FADE)
    independent = weight * weight * (1 - FADE ** 2) / (1 - F.pow(F.lit(FADE ** 2), "weeks"))
    seen = seen.select("supplier_id", F.transform("sums", lambda s: s / weight).alias("means"), independent.alias("_n"))

    def mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / 7
    seen = seen.withColumn("_mean", mean(F.col("means")))
    spread = mean(F.transform("means", lambda m: (m - F.col("_mean")) * (m - F.col("_mean"))))
    # Counts vary by chance with a variance equal to their mean.
    seen = seen.withColumn("_real", F.when(spread > 0, F.greatest(1 - F.col("_mean") / F.col("_n") / spread, F.lit(0.0))).otherwise(0.0))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_ahead")
    own = F.get("means", (6 - F.col("_ahead") % 7).cast("int"))
    expected = F.col("_mean") + F.col("_real") * (own - F.col("_mean"))
    return (t.suppliers.select(F.col("id").alias("supplier_id")).join(seen, "supplier_id", "left").select("*", ahead)
            .select("supplier_id", F.date_add(F.lit(start), F.col("_ahead")).alias("day"),
                    F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("expected_orders")))


SILENCES = (7, 14, 30, 60, 90)
LOOKS_BACK = 5


def order_days(t: Tables, until: dt.datetime) -> DataFrame:
    """Each user's days with orders before ``until``, and how many; a busy account has one row a day."""
    return (t.orders.where(F.col("user_id").isNotNull() & (F.col("timestamp") < F.lit(until).cast("timestamp_ntz")))
            .groupBy("user_id", F.to_date("timestamp").alias("day")).agg(F.count("*").alias("orders")))


def habits(users: DataFrame, daily: DataFrame, moments: list[dt.date], days: int) -> DataFrame:
    """What was known of every user at each moment, and whether they ordered in the ``days`` days from it on.

    All moments are taken from one pass over the days with orders.
    """
    def at(moment: dt.date) -> Column:
        before = F.col("day") < F.lit(moment)

        def count(last: int | None = None) -> Column:
            recent = before if last is None else before & (F.col("day") >= F.lit(moment - dt.timedelta(days=last)))
            return F.coalesce(F.sum(F.when(recent, F.col("orders"))), F.lit(0)).cast("double")
        after = (F.col("day") >= F.lit(moment)) & (F.col("day") < F.lit(moment + dt.timedelta(days=days)))
        return F.struct(F.lit(moment).alias("moment"), count().alias("total"), count(30).alias("month"), count(90).alias("quarter"),
                        F.datediff(F.lit(moment), F.max(F.when(before, F.col("day")))).alias("silent"),
                        F.coalesce(F.max(after), F.lit(False)).cast("double").alias("returned"))

    known = users.join(daily, "user_id", "left").groupBy("user_id").agg(F.array(*[at(m) for m in moments]).alias("_at"))
    rows = known.select("user_id", F.inline("_at"))
    # Histories grow with time; set against the average user's, counts of different moments compare.
    average = rows.groupBy("moment").agg(F.greatest(F.avg("total"), F.lit(1e-9)).alias("_average"))
    silent = [F.coalesce(F.col("silent") >= s, F.lit(True)).cast("double").alias(f"silent_{s}") for s in SILENCES]
    return rows.join(F.broadcast(average), "moment").select(
        "user_id", "moment", "returned", "silent", F.log1p(F.col("total") / F.col("_average")).alias("share"),
        F.log1p("month").alias("month"), F.log1p("quarter").alias("quarter"), (F.col("total") == 0).cast("double").alias("never"), *silent)


def predict_churn(spark: SparkSession, source: "str | Tables", as_of: dt.date | str = "2024-12-01", days: int = 30) -> DataFrame:
    """How likely each user is to order within ``days`` days from ``as_of`` on.

    Looks back to five earlier moments, ``days`` days apart, and learns by logistic regression who ordered again after
    each: from the number of orders, those of the last month and quarter, and the silence since the last one.
    Only orders before ``as_of`` count.  Users who have been silent for two months, and for longer than
    anybody who ever came back, get 0.
    """
    t = Tables.of(spark, source)
    start = to_date(as_of)
    daily = stored(order_days(t, days_before(start, 0)), "order-days")
    users = t.users.select(F.col("id").alias("user_id"))
    first = daily.agg(F.min("day")).first()[0]
    if first is None:
        return users.withColumn("order_probability", F.lit(0.0))
    moments = [start - dt.timedelta(days=days * i) for i in range(LOOKS_BACK + 1)]
    # The first moment is the one to predict; others need a history of their own.
    rows = stored(habits(users, daily, [m for m in moments if m == start or m > first], days), "habits")
    features = [c for c in rows.columns if c not in ("user_id", "moment", "returned", "silent")]
    vectors = VectorAssembler(inputCols=features, outputCol="_features").transform(rows)
    now, past = vectors.where(F.col("moment") == F.lit(start)), vectors.where(F.col("moment") < F.lit(start))
    if past.isEmpty():
        return users.withColumn("order_probability", F.lit(0.5))
    model = LogisticRegression(featuresCol="_features", labelCol="returned", probabilityCol="_chances", regParam=1e-4).fit(past)
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("user_id").orderBy("day")))
    longest = daily.select(gap.alias("gap")).agg(F.coalesce(F.max("gap"), F.lit(0))).first()[0]
    gone = F.col("silent") >= max(60, longest)
    chance = F.element_at(vector_to_array("_chances"), -1)
    return model.transform(now).select("user_id", F.when(gone, 0.0).otherwise(chance).alias("order_probability"))
