"""Nested JSON item catalogues.

A catalogue document holds two arrays, ``dishes`` and ``commodities``, of item
templates with nested fields (ingredient and allergen lists, a nutrition
record).  ``read_catalog`` flattens any number of such documents into one row
per template.  ``menu_catalog`` goes the other way: it writes the live menu of
the marketplace tables as catalogue documents, one per supplier, so a menu can
be exported and read back.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealgrid.session import new_run_dir
from mealgrid.sources.tables import Tables

NUTRITION = T.StructType([T.StructField(n, T.IntegerType())
                          for n in ("calories", "protein", "fat", "carbs")])
DISH_TEMPLATE = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("cuisine", T.StringType()),
    T.StructField("ingredients", T.ArrayType(T.StringType())),
    T.StructField("weight", T.IntegerType()), T.StructField("nutrition", NUTRITION),
    T.StructField("allergens", T.ArrayType(T.StringType())),
    T.StructField("rating", T.DoubleType()),
])
COMMODITY_TEMPLATE = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("ingredients", T.ArrayType(T.StringType())),
    T.StructField("weight", T.IntegerType()), T.StructField("rating", T.DoubleType()),
])
CATALOG_SCHEMA = T.StructType([
    T.StructField("supplier", T.StringType()),
    T.StructField("dishes", T.ArrayType(DISH_TEMPLATE)),
    T.StructField("commodities", T.ArrayType(COMMODITY_TEMPLATE)),
])

# The item catalogue shipped with the package, used by the generators.
BUILTIN_CATALOG = os.path.join(os.path.dirname(os.path.dirname(__file__)), "synth",
                               "catalog.json")

TEMPLATE_COLUMNS = ("kind", "name", "description", "category", "ingredients", "allergens",
                    "weight", "calories", "rating")


def flatten_catalog(docs: DataFrame) -> DataFrame:
    """One row per dish or commodity template of catalogue documents."""
    dishes = docs.select(F.explode("dishes").alias("d")).select(
        F.lit("dish").alias("kind"), "d.name", "d.description",
        F.col("d.cuisine").alias("category"), "d.ingredients", "d.allergens", "d.weight",
        F.col("d.nutrition.calories").alias("calories"), "d.rating")
    goods = docs.select(F.explode("commodities").alias("c")).select(
        F.lit("commodity").alias("kind"), "c.name", "c.description",
        F.col("c.category").alias("category"), "c.ingredients",
        F.lit(None).cast("array<string>").alias("allergens"), "c.weight",
        F.lit(None).cast("int").alias("calories"), "c.rating")
    return dishes.unionByName(goods)


def read_catalog(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Flatten catalogue documents into one row per dish or commodity template.

    Columns: kind ('dish' or 'commodity'), name, description, category (the
    dish's cuisine or the commodity's group), ingredients and allergens as
    arrays, weight, calories (null for commodities) and rating.  The schema is
    declared, never inferred.  ``multi_line`` reads one document per file;
    otherwise one document per line, which splits across tasks.
    """
    return flatten_catalog(spark.read.schema(CATALOG_SCHEMA).json(path, multiLine=multi_line))


def builtin_templates(spark: SparkSession) -> DataFrame:
    """Templates of the catalogue shipped with the package.

    The file lives inside the package, which executors need not see, so this
    fixed, small document is parsed here and handed to Spark with its schema.
    """
    with open(BUILTIN_CATALOG, encoding="utf-8") as fh:
        doc = json.load(fh)
    row = {"supplier": None, "dishes": doc["dishes"], "commodities": doc["commodities"]}
    return flatten_catalog(spark.createDataFrame([row], CATALOG_SCHEMA))


def _split(col: str) -> F.Column:
    # Joined text splits back exactly with the same separator, even when one
    # ingredient itself holds a comma: joining the parts again restores it.
    return F.when(F.col(col).isNull(), None).otherwise(F.split(F.col(col), ", ", -1))


def menu_catalog(t: Tables) -> DataFrame:
    """The live menu as catalogue documents, one per supplier.

    Each item's category is the name of a category it links to (the smallest
    link id wins); comma-joined ingredient and allergen text becomes lists.
    """
    links = t.category_links.join(
        t.categories.select(F.col("id").alias("category_id"), F.col("name").alias("cat")),
        "category_id")
    first = F.min(F.struct("id", "cat"))

    def category_of(item: str) -> DataFrame:
        return (links.where(F.col(item).isNotNull()).groupBy(item)
                .agg(first.getField("cat").alias("category")))

    dishes = (t.dishes.join(category_of("dish_id").withColumnRenamed("dish_id", "id"), "id", "left")
              .select("supplier_id", F.struct(
                  "name", F.lit(None).cast("string").alias("description"),
                  F.col("category").alias("cuisine"), _split("ingredients").alias("ingredients"),
                  "weight", F.struct(F.col("calories"), *[F.lit(None).cast("int").alias(n)
                                                          for n in ("protein", "fat", "carbs")]
                                     ).alias("nutrition"),
                  _split("allergens").alias("allergens"),
                  F.col("rating").cast("double").alias("rating")).alias("item")))
    goods = (t.commodities.join(category_of("commodity_id").withColumnRenamed("commodity_id", "id"),
                                "id", "left")
             .select("supplier_id", F.struct(
                 "name", F.lit(None).cast("string").alias("description"), "category",
                 _split("ingredients").alias("ingredients"), "weight",
                 F.col("rating").cast("double").alias("rating")).alias("item")))
    per_dish = dishes.groupBy("supplier_id").agg(F.collect_list("item").alias("dishes"))
    per_good = goods.groupBy("supplier_id").agg(F.collect_list("item").alias("commodities"))
    return (t.suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier"))
            .join(per_dish, "supplier_id", "left").join(per_good, "supplier_id", "left")
            .select("supplier", "dishes", "commodities"))


def read_catalog_job(spark: SparkSession, source) -> DataFrame:
    """Export the marketplace menu as a JSON catalogue, then read and flatten it.

    One catalogue document per supplier is written as a JSON line to the
    shared folder; reading it back gives one template row per dish and
    commodity of an existing supplier.
    """
    t = Tables.of(spark, source)
    out = f"{new_run_dir(spark, 'catalog')}/menu"
    menu_catalog(t).write.json(out)
    return read_catalog(spark, out, multi_line=False)
