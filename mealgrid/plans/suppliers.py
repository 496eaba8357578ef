"""Reports about suppliers: menus, ratings, prices and sales.

Per-supplier measures are computed from the dish, commodity and line tables
keyed by ``supplier_id``; supplier columns are attached last.  Sales measures
pre-aggregate lines per dish before the menu join, so a dish that appears in a
large share of all lines is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.operators.common import (
    attach, distinct_lines, exact_gt, exact_mean, in_range, mean_double, month_start,
    months_before, top_k, ts_lit, year_range,
)
from mealgrid.schema import SUPPLIER_COLUMNS
from mealgrid.sources.tables import Tables


def _items(t: Tables) -> DataFrame:
    """Dishes and commodities pooled as (supplier_id, cost, rating)."""
    cols = ["supplier_id", "cost", "rating"]
    return t.dishes.select(cols).unionByName(t.commodities.select(cols))


def suppliers_of_commodity(spark: SparkSession, source,
                           name: str = "Organic Honey") -> DataFrame:
    """Suppliers selling a commodity named exactly ``name``, each once."""
    t = Tables.of(spark, source)
    sellers = t.commodities.where(F.col("name") == name).select(F.col("supplier_id").alias("id"))
    return t.suppliers.join(sellers, "id", "left_semi")


def top_rated_suppliers(spark: SparkSession, source, k: int = 3) -> DataFrame:
    """Top ``k`` suppliers by the exact mean rating of dishes and commodities pooled."""
    t = Tables.of(spark, source)
    stats = (_items(t).groupBy(F.col("supplier_id").alias("id"))
             .agg(F.sum("rating").alias("s"), F.count("*").alias("total_items")))
    ranked = attach(stats, t.suppliers)
    best = top_k(ranked, k, exact_mean(F.col("s"), F.col("total_items")).desc(),
                 F.col("id").asc())
    return best.select(*SUPPLIER_COLUMNS,
                       mean_double(F.col("s"), F.col("total_items")).alias("avg_rating"),
                       "total_items")


TOP_RATED_SUPPLIERS_SQL = """
WITH items AS (SELECT supplier_id, rating FROM dishes
               UNION ALL SELECT supplier_id, rating FROM commodities)
SELECT s.*, AVG(i.rating)::DOUBLE AS avg_rating, COUNT(*) AS total_items
FROM suppliers s JOIN items i ON i.supplier_id = s.id
GROUP BY ALL ORDER BY AVG(i.rating) DESC, s.id LIMIT 3
"""


def _dish_stats(t: Tables) -> DataFrame:
    return t.dishes.groupBy(F.col("supplier_id").alias("id")).agg(
        F.sum("rating").alias("s"), F.count("*").alias("n"),
        F.max("cost").alias("max_price"), F.min("cost").alias("min_price"))


def high_rated_menus(spark: SparkSession, source, rating=4.5, dishes: int = 5) -> DataFrame:
    """Suppliers whose exact mean dish rating is above ``rating`` with more than ``dishes`` dishes."""
    t = Tables.of(spark, source)
    stats = _dish_stats(t)
    chosen = (stats.where(exact_gt(F.col("s"), F.col("n"), rating) & (F.col("n") > dishes))
              .select("id", mean_double(F.col("s"), F.col("n")).alias("avg_dish_rating"),
                      F.col("n").alias("dish_count")))
    return attach(chosen, t.suppliers)


def supplier_size_classes(spark: SparkSession, source, low: int = 5,
                          high: int = 15) -> DataFrame:
    """Every supplier classed by dish count: 'low' below ``low``, 'high' above ``high``."""
    t = Tables.of(spark, source)
    counts = t.dishes.groupBy(F.col("supplier_id").alias("id")).agg(F.count("*").alias("n"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    size = F.when(n < low, "low").when(n <= high, "medium").otherwise("high")
    return (t.suppliers.join(counts, "id", "left")
            .select(*SUPPLIER_COLUMNS, n.alias("dish_count"), size.alias("size_category"))
            .orderBy("dish_count"))


def commodities_of_supplier(spark: SparkSession, source, supplier_id: int = 1) -> DataFrame:
    """All commodities of one supplier."""
    return Tables.of(spark, source).commodities.where(F.col("supplier_id") == supplier_id)


COMMODITIES_OF_SUPPLIER_SQL = "SELECT * FROM commodities WHERE supplier_id = 1"


def suppliers_on_street(spark: SparkSession, source, text: str = "Quayside") -> DataFrame:
    """Suppliers whose address contains ``text``; ``%`` and ``_`` are literal."""
    return Tables.of(spark, source).suppliers.where(F.col("address").contains(text))


SUPPLIERS_ON_STREET_SQL = "SELECT * FROM suppliers WHERE contains(address, 'Quayside')"


def lowest_selling_suppliers(spark: SparkSession, source, as_of="2024-12-31",
                             months: int = 1, k: int = 5) -> DataFrame:
    """Bottom ``k`` suppliers by dish sales since a cutoff, as the SQL computes.

    The SQL joins supplier, dish, line and order with outer joins and filters
    afterwards, keeping rows whose order time is past the cutoff or null.  So a
    never-ordered dish adds its cost once, a line of an unknown or undated order
    counts, a supplier without dishes shows 0, and a supplier whose rows all
    fall before the cutoff disappears.  The same rows are counted here without
    the outer-join fan-out: kept lines per dish in one pass over the lines, one
    row for each unsold dish, and suppliers without dishes.
    """
    t = Tables.of(spark, source)
    cutoff = ts_lit(months_before(as_of, months))
    times = t.orders.select(F.col("id").alias("order_id"), "timestamp")
    kept_line = F.col("timestamp").isNull() | (F.col("timestamp") >= cutoff)
    # Per named dish id: its lines and the kept ones.
    per_dish = (distinct_lines(t).where(F.col("dish_id").isNotNull()).join(times, "order_id", "left")
                .groupBy(F.col("dish_id").alias("id"))
                .agg(F.count("*").alias("named"), F.count(F.when(kept_line, 1)).alias("kept")))
    # A never-named dish forms one row with a null order time, which is kept.
    dish_rows = (t.dishes.join(per_dish, "id", "left")
                 .select("supplier_id",
                         F.when(F.col("named").isNull(), 1).otherwise(F.col("kept")).alias("k"),
                         "cost"))
    kept = dish_rows.groupBy(F.col("supplier_id").alias("id")).agg(
        F.sum(F.col("k") * F.col("cost")).alias("sales"), F.sum("k").alias("kept"))
    rows = (t.suppliers.join(kept, "id", "left")
            .where(F.col("kept").isNull() | (F.col("kept") > 0))
            .select(*SUPPLIER_COLUMNS,
                    F.coalesce("sales", F.lit(0)).cast("long").alias("total_sales")))
    return top_k(rows, k, F.col("total_sales").asc(), F.col("id").asc())


def lowest_selling_suppliers_intended(spark: SparkSession, source, as_of="2024-12-31",
                                      months: int = 1, k: int = 5) -> DataFrame:
    """Bottom ``k`` suppliers by dish sales in existing orders since a cutoff, 0 if none."""
    t = Tables.of(spark, source)
    cutoff = ts_lit(months_before(as_of, months))
    recent = t.orders.where(F.col("timestamp") >= cutoff).select(F.col("id").alias("order_id"))
    sold = (t.lines_stored.where(F.col("dish_id").isNotNull()).join(recent, "order_id", "left_semi")
            .dropDuplicates(["id"]).groupBy(F.col("dish_id").alias("id")).agg(F.count("*").alias("n")))
    sales = (t.dishes.join(sold, "id").groupBy(F.col("supplier_id").alias("id"))
             .agg(F.sum(F.col("n") * F.col("cost")).alias("sales")))
    rows = (t.suppliers.join(sales, "id", "left")
            .select(*SUPPLIER_COLUMNS,
                    F.coalesce("sales", F.lit(0)).cast("long").alias("total_sales")))
    return top_k(rows, k, F.col("total_sales").asc(), F.col("id").asc())


LOWEST_SELLING_SUPPLIERS_INTENDED_SQL = """
WITH sales AS (
  SELECT d.supplier_id, SUM(d.cost) AS s
  FROM (SELECT DISTINCT * FROM orders_composition) oc
  JOIN dishes d ON d.id = oc.dish_id JOIN delivery_orders o ON o.id = oc.order_id
  WHERE o.timestamp >= TIMESTAMP '2024-11-30' GROUP BY 1)
SELECT s.*, COALESCE(x.s, 0)::BIGINT AS total_sales
FROM suppliers s LEFT JOIN sales x ON x.supplier_id = s.id
ORDER BY total_sales, s.id LIMIT 5
"""


def supplier_price_bands(spark: SparkSession, source, lo: int = 500,
                         hi: int = 1000) -> DataFrame:
    """Per supplier, items priced below ``lo``, from ``lo`` to ``hi`` inclusive, and above."""
    t = Tables.of(spark, source)
    cost = F.col("cost")
    bands = _items(t).groupBy(F.col("supplier_id").alias("id")).agg(
        F.count(F.when(cost < lo, 1)).alias("low_price"),
        F.count(F.when((cost >= lo) & (cost <= hi), 1)).alias("medium_price"),
        F.count(F.when(cost > hi, 1)).alias("high_price"))
    zero = F.lit(0)
    return (t.suppliers.join(bands, "id", "left")
            .select("id", "name",
                    *[F.coalesce(c, zero).cast("long").alias(c)
                      for c in ("low_price", "medium_price", "high_price")]))


SUPPLIER_PRICE_BANDS_SQL = """
WITH items AS (SELECT supplier_id, cost FROM dishes
               UNION ALL SELECT supplier_id, cost FROM commodities)
SELECT s.id, s.name,
  COUNT(*) FILTER (WHERE i.cost < 500) AS low_price,
  COUNT(*) FILTER (WHERE i.cost BETWEEN 500 AND 1000) AS medium_price,
  COUNT(*) FILTER (WHERE i.cost > 1000) AS high_price
FROM suppliers s LEFT JOIN items i ON i.supplier_id = s.id GROUP BY s.id, s.name
"""


def _global_mean(df: DataFrame, col: str) -> Column:
    """The sum and count of a column over all rows, as a struct (``g_sum``, ``g_n``).

    An uncorrelated scalar subquery: Spark runs the global aggregate once and
    uses its single row as a literal, so no join is planned.
    """
    return df.agg(F.struct(F.sum(col).alias("g_sum"), F.count(col).alias("g_n"))).scalar()


def premium_suppliers(spark: SparkSession, source) -> DataFrame:
    """Suppliers with no dish priced at or below the global mean dish cost.

    Suppliers without dishes qualify.  The mean is compared exactly:
    ``cost <= sum / n`` is tested as ``cost * n <= sum``.
    """
    t = Tables.of(spark, source)
    g = _global_mean(t.dishes, "cost")
    cheap = (t.dishes.where(F.col("cost") * g["g_n"] <= g["g_sum"])
             .select(F.col("supplier_id").alias("id")))
    return t.suppliers.join(cheap, "id", "left_anti")


def avg_dishes_per_supplier(spark: SparkSession, source) -> DataFrame:
    """Mean number of dishes per supplier id that appears in the dish table."""
    t = Tables.of(spark, source)
    return (t.dishes.groupBy("supplier_id").count()
            .agg(F.avg("count").cast("double").alias("avg_dishes_per_supplier")))


AVG_DISHES_PER_SUPPLIER_SQL = """
SELECT AVG(n)::DOUBLE AS avg_dishes_per_supplier
FROM (SELECT supplier_id, COUNT(*) AS n FROM dishes GROUP BY 1)
"""


def above_average_suppliers(spark: SparkSession, source) -> DataFrame:
    """Suppliers whose exact mean dish rating beats the mean rating of all dishes."""
    t = Tables.of(spark, source)
    g = _global_mean(t.dishes, "rating")
    chosen = (_dish_stats(t).where(F.col("s") * g["g_n"] > g["g_sum"] * F.col("n"))
              .select("id", mean_double(F.col("s"), F.col("n")).alias("supplier_avg_rating")))
    return attach(chosen, t.suppliers)


def _peak_months(t: Tables, year: int, distinct_orders: bool) -> DataFrame:
    lo, hi = year_range(year)
    dated = t.orders.where(in_range("timestamp", lo, hi)).select(
        F.col("id").alias("order_id"), month_start("timestamp").alias("month"))
    sellers = t.dishes.select(F.col("id").alias("dish_id"), F.col("supplier_id").alias("id"))
    if distinct_orders:
        # Repeated lines don't matter where each order counts once.
        sold = t.lines_stored.drop("id").join(sellers, "dish_id").select("order_id", "id").distinct()
    else:
        sold = distinct_lines(t).drop("id").join(sellers, "dish_id").select("order_id", "id")
    counts = sold.join(dated, "order_id").groupBy("id", "month").agg(F.count("*").alias("order_count"))
    # At most twelve rows per supplier reach the window.
    best = F.max("order_count").over(Window.partitionBy("id"))
    peaks = counts.withColumn("best", best).where(F.col("order_count") == F.col("best"))
    return attach(peaks.select("id", "month", "order_count"), t.suppliers)


def supplier_peak_months(spark: SparkSession, source, year: int = 2024) -> DataFrame:
    """Each supplier's busiest month of ``year`` by dish lines, ties kept, as the SQL counts."""
    return _peak_months(Tables.of(spark, source), year, distinct_orders=False)


SUPPLIER_PEAK_MONTHS_SQL = """
WITH c AS (
  SELECT s.id, date_trunc('month', o.timestamp) AS month, COUNT(*) AS order_count
  FROM suppliers s JOIN dishes d ON d.supplier_id = s.id
  JOIN (SELECT DISTINCT * FROM orders_composition) oc ON oc.dish_id = d.id
  JOIN delivery_orders o ON o.id = oc.order_id
  WHERE o.timestamp >= TIMESTAMP '2024-01-01' AND o.timestamp < TIMESTAMP '2025-01-01'
  GROUP BY ALL)
SELECT s.*, c.month, c.order_count FROM suppliers s JOIN c ON c.id = s.id
WHERE c.order_count = (SELECT MAX(order_count) FROM c c2 WHERE c2.id = c.id)
"""


def supplier_peak_months_intended(spark: SparkSession, source, year: int = 2024) -> DataFrame:
    """Each supplier's busiest month of ``year`` by distinct orders with its dishes, ties kept."""
    return _peak_months(Tables.of(spark, source), year, distinct_orders=True)


SUPPLIER_PEAK_MONTHS_INTENDED_SQL = SUPPLIER_PEAK_MONTHS_SQL.replace(
    "COUNT(*) AS order_count", "COUNT(DISTINCT o.id) AS order_count")


def supplier_price_spread(spark: SparkSession, source) -> DataFrame:
    """Dish price range of every supplier with dishes, widest first."""
    t = Tables.of(spark, source)
    spread = _dish_stats(t).select(
        "id", (F.col("max_price") - F.col("min_price")).alias("price_difference"),
        "max_price", "min_price")
    return attach(spread, t.suppliers).orderBy(F.col("price_difference").desc())


def dish_line_counts(t: Tables) -> DataFrame:
    """Lines per dish id (orders need not exist), pre-aggregated per partition."""
    return (distinct_lines(t).where(F.col("dish_id").isNotNull())
            .groupBy("dish_id").agg(F.count("*").alias("lines")))


def busiest_supplier(spark: SparkSession, source, k: int = 1) -> DataFrame:
    """The ``k`` existing suppliers whose dishes appear in the most lines."""
    t = Tables.of(spark, source)
    per_supplier = (dish_line_counts(t)
                    .join(t.dishes.select(F.col("id").alias("dish_id"), "supplier_id"),
                          "dish_id")
                    .groupBy(F.col("supplier_id").alias("id"))
                    .agg(F.sum("lines").alias("total_dishes_ordered")))
    ranked = attach(per_supplier, t.suppliers)
    return top_k(ranked, k, F.col("total_dishes_ordered").desc(), F.col("id").asc())


def supplier_monthly_revenue(spark: SparkSession, source) -> DataFrame:
    """Revenue, contributing lines and distinct orders per supplier and month.

    A line contributes its existing dish's cost to the dish's supplier and its
    existing commodity's cost to the commodity's supplier, in the month of its
    dated order.  Lines are reduced to one row per (order, supplier) before
    meeting the orders, and a hot supplier is split by order until its final,
    map-side-combined aggregation by month.
    """
    t = Tables.of(spark, source)
    dishes = t.dishes.select(F.col("id").alias("dish_id"), F.col("supplier_id").alias("ds"),
                             F.col("cost").alias("dc"))
    goods = t.commodities.select(F.col("id").alias("commodity_id"),
                                 F.col("supplier_id").alias("cs"), F.col("cost").alias("cc"))
    priced = (distinct_lines(t).join(dishes, "dish_id", "left")
              .join(goods, "commodity_id", "left"))
    # Each line yields one part per supplier it pays: the dish part (with the
    # commodity's cost too when both items share a supplier) and a separate
    # commodity part otherwise, so counting parts counts contributing lines.
    same = F.col("ds").isNotNull() & F.col("cs").isNotNull() & (F.col("ds") == F.col("cs"))
    dish_part = F.when(F.col("ds").isNotNull(), F.struct(
        F.col("ds").alias("supplier_id"),
        (F.col("dc") + F.when(same, F.col("cc")).otherwise(0)).alias("cost")))
    good_part = F.when(F.col("cs").isNotNull() & ~F.coalesce(same, F.lit(False)), F.struct(
        F.col("cs").alias("supplier_id"), F.col("cc").alias("cost")))
    parts = (priced.select("order_id", F.explode(F.filter(F.array(dish_part, good_part),
                                                         lambda p: p.isNotNull())).alias("p"))
             .groupBy("order_id", F.col("p.supplier_id").alias("supplier_id"))
             .agg(F.sum("p.cost").alias("revenue"), F.count("*").alias("lines")))
    dated = t.orders.where(F.col("timestamp").isNotNull()).select(
        F.col("id").alias("order_id"), month_start("timestamp").alias("month"))
    return (parts.join(dated, "order_id")
            .groupBy("supplier_id", "month")
            .agg(F.sum("revenue").cast("long").alias("revenue"),
                 F.sum("lines").cast("long").alias("lines"),
                 F.count("*").alias("orders")))


SUPPLIER_MONTHLY_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM orders_composition),
parts AS (
  SELECT l.id, l.order_id, d.supplier_id, d.cost FROM lines l JOIN dishes d ON d.id = l.dish_id
  UNION ALL
  SELECT l.id, l.order_id, c.supplier_id, c.cost FROM lines l
  JOIN commodities c ON c.id = l.commodity_id)
SELECT p.supplier_id, date_trunc('month', o.timestamp) AS month,
       SUM(p.cost)::BIGINT AS revenue, COUNT(DISTINCT p.id) AS lines,
       COUNT(DISTINCT p.order_id) AS orders
FROM parts p JOIN delivery_orders o ON o.id = p.order_id
WHERE o.timestamp IS NOT NULL GROUP BY 1, 2
"""
