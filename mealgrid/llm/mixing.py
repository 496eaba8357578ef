"""Mix sources to target weights without repeating any source too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.llm.tables import WORD, read_table, stored

BINS = 4096


def fill_targets(sizes: DataFrame, max_epochs: float) -> DataFrame:
    """Share the total size among sources by weight, no source above its capacity.

    ``sizes`` has one row per source: source, source_size, weight.  A source whose
    share would exceed ``max_epochs`` times its size is clamped there and the excess
    is shared again among the others, until none is above.  Filling sources in order
    of capacity per weight reaches that fixed point in one pass: the water level is what
    is left for a source and all later ones, per weight.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source"))
    level = ((F.sum("source_size").over(Window.partitionBy()) - F.sum("_cap").over(order) + F.col("_cap"))
             / (F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(order) + F.col("weight")))
    # The level rises while sources are clamped and falls after the first free one.
    levels = sizes.withColumn("_cap", cap).withColumn("_level", level)
    return (levels.withColumn("target", F.least(F.col("_cap"), F.max("_level").over(Window.partitionBy()) * F.col("weight")))
            .drop("_cap", "_level"))


def _prefix(need: Column) -> Column:
    """Whether a bin lies in the prefix of bins whose words come closest to ``need``."""
    return F.col("_before") + F.col("_words") / 2 <= need


def mix_sources(docs: DataFrame, weights: DataFrame, size: str = "size", max_epochs: float = 3.0,
                seed: int = 7) -> DataFrame:
    """Documents with the number of times each goes into the mix.

    ``docs`` has doc_id, source and the column named by ``size``; ``weights`` has one row per
    source (source, weight > 0).  Adds source_size, target, and repeats: every document
    of a source gets the whole part of target / source_size, and a seeded sample of its
    documents one more.  The sample is a threshold on a seeded hash, placed with a
    histogram of words per hash bin: first among documents above the source's mean size,
    then among the rest, which makes up for what the large ones left over.  So no
    source is ever sorted or gathered, however large it is.

    Null and empty texts have size 0 and weigh nothing; a null source is a source;
    rows with the same id and source share their fate; an empty table gives an empty one.
    Extra columns pass through, those named like a result column are replaced.
    """
    docs = docs.drop("source_size", "target", "repeats")
    size_class = F.floor(F.log2(F.col(size) + 1)).cast("int")
    bin_ = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(BINS)).cast("int")
    bins = stored(docs.groupBy("source", size_class.alias("_class"), bin_.alias("_bin"))
                  .agg(F.sum(size).alias("_words"), F.count("*").alias("_docs")), "mix-bins")
    sizes = (bins.groupBy("source").agg(F.sum("_words").alias("source_size"), F.sum("_docs").alias("_docs"))
             .join(weights.select(F.col("source").alias("_source"), "weight"),
                   F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = stored(fill_targets(sizes, max_epochs).select(
        F.col("source").alias("_source"), "source_size", "target", F.floor(ratio).alias("_whole"),
        ((ratio - F.floor(ratio)) * F.col("source_size")).alias("_extra"),
        F.floor(F.log2(F.col("source_size") / F.col("_docs") + 1)).cast("int").alias("_mean_class")), "mix-targets")

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    levels = (joined(bins, plan).withColumn("_large", F.col("_class") > F.col("_mean_class"))
              .groupBy("source", "_large", "_bin")
              .agg(F.sum("_words").alias("_words"), F.first("_extra").alias("_extra"),
                   F.first("source_size").alias("source_size"))
              .withColumn("_before", F.sum("_words").over(Window.partitionBy("source", "_large").orderBy("_bin"))
                          - F.col("_words")))
    in_source = Window.partitionBy("source")
    large_words = F.sum(F.when(F.col("_large"), F.col("_words"))).over(in_source)
    large_taken = F.coalesce(F.sum(F.when(F.col("_large") & F.col("_in"), F.col("_words"))).over(in_source), F.lit(0))
    picked = (levels.withColumn("_in", _prefix(F.col("_extra") * F.coalesce(large_words, F.lit(0)) / F.greatest("source_size", F.lit(1))))
              .withColumn("_in", F.when(F.col("_large"), F.col("_in"))
                          .otherwise(_prefix(F.col("_extra") - large_taken))))
    limit = lambda large: F.coalesce(F.max(F.when(F.col("_in") & (F.col("_large") == large), F.col("_bin"))), F.lit(-1))
    limits = picked.groupBy("source").agg(limit(True).alias("_large_limit"), limit(False).alias("_small_limit"))
    choice = stored(joined(limits, plan).withColumnRenamed("source", "_source"), "mix-limits")
    extra = (F.col("_extra") > 0) & (bin_ <= F.when(size_class > F.col("_mean_class"), F.col("_large_limit"))
                                     .otherwise(F.col("_small_limit")))
    return (joined(docs, choice).withColumn("repeats", (F.col("_whole") + extra.cast("int")).cast("long"))
            .drop("_whole", "_extra", "_mean_class", "_large_limit", "_small_limit"))


def word_count(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the sources in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", ((rank - 1) % cycle + 1).cast("double").alias("weight"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's target."""
    docs = stored(read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size")),
                  "mix-sizes")
    return mix_sources(docs, cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
        "repeats", "source")
