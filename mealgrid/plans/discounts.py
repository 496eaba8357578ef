"""What customers pay after discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.sources.tables import Tables

TERMS = "percentage double, value double, must_by long, get_for_free long"


def read_terms(discounts: DataFrame) -> DataFrame:
    """Discounts with their JSON terms as columns, and ``problem``, null if they can be used.

    Terms are either a percentage from 0 to 100, a value of at least 0, or, for every must_by units
    bought, get_for_free more of them free.
    """
    terms = F.from_json("terms", TERMS)
    given = lambda name: F.col(f"_terms.{name}").isNotNull()
    free = given("must_by") | given("get_for_free")
    kinds = given("percentage").cast("int") + given("value").cast("int") + free.cast("int")
    problem = (F.when(F.col("terms").isNull(), "no terms")
               .when(F.try_parse_json("terms").isNull(), "not JSON")
               .when(F.coalesce(kinds, F.lit(0)) != 1, "not one kind of discount")
               .when(~F.coalesce(F.col("_terms.percentage").between(0, 100), F.lit(True)), "percentage not from 0 to 100")
               .when(F.col("_terms.value") < 0, "negative value")
               .when(free & ~F.coalesce((F.col("_terms.must_by") >= 0) & (F.col("_terms.get_for_free") > 0), F.lit(False)),
                     "no number to buy or to get free"))
    return discounts.withColumn("_terms", terms).withColumn("problem", problem).select(*discounts.columns, "_terms.*", "problem")


def apply_discounts(spark: SparkSession, source, quarantine: str | None = None) -> DataFrame:
    """Every order's total, its discount, and what is left to pay.

    Each item of the menu that a line names is a unit at its cost.  A discount applies to the units it
    covers (discount_to_targets): a percentage of their cost; a value, once, up to their cost;
    or free units, the cheapest ones, for each full set of bought and free ones.  Inactive discounts, unknown ones
    and those with unusable terms give nothing; the last are written to the new folder ``quarantine``, if
    given, with their problem.
    """
    t = Tables.of(spark, source)
    terms = read_terms(t["discounts"])
    if quarantine:
        terms.where(F.col("problem").isNotNull()).select(*t["discounts"].columns, "problem").write.parquet(quarantine)
    usable = terms.where(F.col("active") & F.col("problem").isNull()).select(
        F.col("id").alias("discount_id"), "percentage", "value", "must_by", "get_for_free")
    items = (t.dishes.select(F.lit("dish").alias("kind"), F.col("id").alias("item"), "cost")
             .unionByName(t.commodities.select(F.lit("commodity").alias("kind"), F.col("id").alias("item"), "cost")))
    named = F.inline(F.array(F.struct(F.lit("dish").alias("kind"), F.col("dish_id").alias("item")),
                             F.struct(F.lit("commodity").alias("kind"), F.col("commodity_id").alias("item"))))
    covers = (t["discount_to_targets"].select("discount_id", named).where(F.col("item").isNotNull()).distinct()
              .withColumn("_covered", F.lit(True)))
    units = (t.lines.select("order_id", named).where(F.col("item").isNotNull()).groupBy("order_id", "kind", "item")
             .agg(F.count("*").alias("n")).join(items, ["kind", "item"]))

    orders = t.orders.select(F.col("id").alias("order_id"), "discount_id")
    priced = (units.join(orders.join(usable, "discount_id", "left"), "order_id").join(covers, ["discount_id", "kind", "item"], "left")
              .withColumn("_n", F.when(F.col("_covered"), F.col("n")).otherwise(0)))
    order = Window.partitionBy("order_id")
    cheaper = F.sum("_n").over(order.orderBy("cost", "kind", "item").rowsBetween(Window.unboundedPreceding, -1))
    free = F.floor(F.sum("_n").over(order) / (F.col("must_by") + F.col("get_for_free"))) * F.col("get_for_free")
    priced = priced.withColumn("_free", F.greatest(F.lit(0), F.least(F.col("_n"), free - F.coalesce(cheaper, F.lit(0)))))
    covered = F.sum(F.col("_n") * F.col("cost"))
    sums = priced.groupBy("order_id").agg(
        F.sum(F.col("n") * F.col("cost")).alias("total"),
        F.when(F.first("percentage").isNotNull(), covered * F.first("percentage") / 100)
        .when(F.first("value").isNotNull(), F.least(covered.cast("double"), F.first("value")))
        .when(F.first("must_by").isNotNull(), F.sum(F.col("_free") * F.col("cost"))).alias("discount"))
    total, discount = F.coalesce("total", F.lit(0)).cast("long"), F.coalesce("discount", F.lit(0.0))
    return orders.join(sums, "order_id", "left").select(
        F.col("order_id").alias("id"), "discount_id", total.alias("total"), discount.alias("discount"), (total - discount).alias("to_pay"))
