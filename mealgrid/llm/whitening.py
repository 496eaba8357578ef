"""Whitening of embeddings: rotate and scale vectors so that their components are uncorrelated."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.llm.tables import read_table, stored

BLOCK = 1024
# Each task multiplies the rows of this many blocks.
BLOCKS_A_TASK = 64


def usable(vector: str) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    infinite = F.array(F.lit(float("inf")), F.lit(float("-inf")), F.lit(float("nan")))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, lambda c: c.isNull())
                      & (F.size(F.array_intersect(F.col(vector), infinite)) == 0), F.lit(False))


def number_rows(df: DataFrame, purpose: str) -> DataFrame:
    """Store the rows with ``row``, numbers from 0 without gaps, in the order they were written."""
    placed = stored(df.withColumn("_at", F.monotonically_increasing_id()), purpose)
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    # One row for each partition written.
    starts = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
              .select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_start")))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("row", F.col("_start") + within).drop("_part", "_at", "_start"))


def block_matrix(rows: DataFrame, vector: Column, columns: int) -> BlockMatrix:
    """Rows of a table, placed by their ``row``, as distributed blocks.  Missing rows are zero."""
    indexed = rows.select(F.col("row").alias("index"), array_to_vector(vector).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), numCols=columns).toBlockMatrix(BLOCK, BLOCK)


def scatter(matrix: BlockMatrix, rows: int) -> np.ndarray:
    """The matrix, transposed, times itself.

    All products add up to few blocks, so the rows are dealt to many tasks that each
    add up their own; this form of the multiplication exists on the JVM side only.
    """
    blocks, parts = matrix._java_matrix_wrapper._java_model, 1 + rows // (BLOCKS_A_TASK * BLOCK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", blocks, parts)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def multiplied(matrix: BlockMatrix, by: np.ndarray) -> DataFrame:
    """Rows of matrix times a local matrix: row and values."""
    spark = SparkSession.getActiveSession()
    blocks = [((i // BLOCK, 0), DenseMatrix(len(part), by.shape[1], part.ravel(order="F")))
              for i in range(0, len(by), BLOCK) for part in [by[i:i + BLOCK]]]
    product = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize(blocks, 1), BLOCK, BLOCK))
    rows = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("row"), vector_to_array("vector").alias("values"))


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4,
           scale: int = 256) -> DataFrame:
    """The first components of each vector after whitening, one row for each.

    Entries are first rounded down to steps of 1 / ``scale``.  Mean and covariance are those of
    the different rounded vectors, so copies don't pull them.  Gives the key and
    n: how many vectors were fitted; deviation: the squared distance from the mean
    times n squared, in steps, exactly (null beyond 64 bits); component: from 1, by falling variance;
    whitened: the value, of variance 1 over the fitted vectors (null if that component doesn't vary);
    explained: the component's share of all variance (null if there is none); identity_error:
    the largest difference between the covariance of what was returned and the identity matrix.

    Vectors that are null, empty, or hold a null or infinite entry are left out, and so are
    those whose length isn't the commonest (of equally common ones the smallest).  Repeated rows
    and rows with a null key each get their components; an empty table gives an empty one; other columns are
    ignored, whatever their names.
    """
    steps = F.transform("_vector", lambda c: F.floor(c * F.lit(float(scale))).cast("long"))
    rows = number_rows(vectors.select(F.col(key).alias("_key"), F.col(vector).cast("array<double>").alias("_vector"))
                       .where(usable("_vector")).select("_key", steps.alias("x")), "whiten-rows")
    length = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if length is None:
        nothing = {"n": "long", "deviation": "long", "component": "int", "whitened": "double", "explained": "double",
                   "identity_error": "double"}
        return rows.select(F.col("_key").alias(key), *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()])
    columns = length.d
    rows = rows.where(F.size("x") == columns)
    fit = stored(rows.groupBy("x").agg(F.min("row").alias("row")), "whiten-fit")
    sums = (fit.select(F.posexplode("x").alias("at", "x")).groupBy("at")
            .agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("sum")).orderBy("at").collect())
    n = sums[0].n
    # The mean is a whole number of steps and a rest below one, so subtracting it loses no digits.
    whole, rest = F.lit([int(s.sum) // n for s in sums]), F.lit([int(s.sum) % n for s in sums])
    apart = F.zip_with("x", whole, lambda x, m: F.try_subtract(x, m))
    # Only entries near the ends of 64 bits are too far apart for an exact difference.
    near = F.zip_with(apart, F.zip_with("x", whole, lambda x, m: x.cast("double") - m), lambda a, b: F.coalesce(a.cast("double"), b))
    centred = F.zip_with(near, rest, lambda x, r: x - r / F.lit(float(n)))

    covariance = scatter(block_matrix(fit, centred, columns), n) / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varies = values > max(values[0], 0) * columns * np.finfo(float).eps
    share = [float(v / np.trace(covariance)) if np.trace(covariance) > 0 else None for v in np.maximum(values, 0)]
    spread = np.where(varies, np.sqrt(np.where(varies, values, 1)), np.inf)
    white = stored(multiplied(block_matrix(rows, centred, columns), axes / spread), "whiten-values")

    kept = [i for i in range(len(values)) if varies[i]]
    fitted = white.join(fit.select("row"), "row", "left_semi")
    pairs = [(i, j) for i in kept for j in kept if i <= j]
    error = None
    if pairs:
        found = fitted.agg(*[F.covar_pop(F.col("values")[i], F.col("values")[j]) for i, j in pairs]).first()
        error = float(max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs)))

    square = F.zip_with(apart, rest, lambda x, r: F.try_subtract(F.try_multiply(x, F.lit(n)), r))
    deviation = F.aggregate(square, F.lit(0).cast("long"), lambda total, c: F.try_add(total, F.try_multiply(c, c)))
    parts = F.array(*[F.struct(F.lit(i + 1).alias("component"),
                               (F.col("values")[i] if varies[i] else F.lit(None).cast("double")).alias("whitened"),
                               F.lit(share[i]).cast("double").alias("explained")) for i in range(len(values))])
    return (rows.select("row", F.col("_key").alias(key), deviation.alias("deviation")).join(white, "row")
            .select(key, F.lit(n).cast("long").alias("n"), "deviation", F.inline(parts))
            .withColumn("identity_error", F.lit(error).cast("double")))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(read_table(spark, folder, "embeddings")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
