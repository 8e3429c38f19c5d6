"""Whitening of embeddings with distributed block matrices.

Entries are read in steps of 1/64, so sums over all vectors are exact whole
numbers. The centred vectors form the rows of a block matrix *A*. The product of
its transpose with itself gives the covariance; its eigenvectors, each over the
root of its eigenvalue, form the whitening matrix, and *A* times that matrix
holds the whitened rows. Only matrices of dimension by dimension reach the driver.

Defined cases: vectors that are null, empty or hold null or non-finite entries are
left out, as are those of another length than most (of equally common lengths the
least counts); equal vectors each count; directions without variance give no
component, so a table of equal vectors, or an empty one, gives an empty result;
``deviation`` is null where it exceeds a long; extra columns don't matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix, RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebench.session import materialize

STEPS = 64
#: Added to every step count, which keeps common values above zero.
OFFSET = 1_000_000
ROWS_PER_BLOCK = 1 << 13
#: Blocks that one task multiplies and adds up.
BLOCKS_PER_TASK = 16
RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def step_counts(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers, of all usable rows of ``vec_id`` and ``embedding``."""
    finite = F.forall("embedding", lambda c: F.coalesce((c > float("-inf")) & (c < float("inf")), F.lit(False)))
    usable = vectors.select("vec_id", "embedding").where(finite & (F.size("embedding") > 0))
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    return usable.where(F.size("embedding") == (sizes["size"] if sizes else 0)).select("vec_id", whole.alias("x"))


def _with_index(rows: DataFrame) -> DataFrame:
    """Numbers stored rows from 0 without gaps: by partition, then by place in it."""
    placed = rows.withColumn("part", F.shiftright("place", 33))
    counts = placed.groupBy("part").agg(F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    index = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(before), "part").withColumn("index", index).drop("part", "before", "place")


def _rows_of(matrix: IndexedRowMatrix) -> DataFrame:
    """``index`` and ``vector`` of a distributed matrix, without a detour through Python."""
    return callMLlibFunc("getIndexedRows", matrix._java_matrix_wrapper._java_model)


def _scatter(centred: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix. Its result is a single
    block, so the rows are dealt over several tasks that each add up a part."""
    parts = max(1, -(-centred.numRowBlocks // BLOCKS_PER_TASK))
    turned = centred.transpose()._java_matrix_wrapper
    product = turned.call("multiply", centred._java_matrix_wrapper._java_model, parts)
    local = BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray()
    return (local + local.T) / 2


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """The first ``most`` whitened components of each usable vector of ``vec_id`` and ``embedding``.

    ``n`` is the number of vectors, ``deviation`` the exact sum of squares of *n*
    times the entries less their sums, ``explained`` the component's share of the
    variance, ``identity_error`` the largest difference between the covariance of
    all whitened rows and the identity."""
    spark = vectors.sparkSession
    rows = materialize(step_counts(vectors).withColumn("place", F.monotonically_increasing_id()), "whitening-steps")
    first = rows.first()
    size = len(first["x"]) if first else 0
    if not size:
        return spark.createDataFrame([], RESULT)
    n, *sums = rows.agg(F.count("*"), *[F.sum(F.col("x")[d]) for d in range(size)]).first()
    # Exact and without large numbers: x less the whole mean, and what the division left.
    whole = [s // n for s in sums]
    rest = [s % n for s in sums]
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    near = F.zip_with("x", longs(whole), lambda x, mean: x - mean)
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, v: a + v)
    exact = lambda value: value.cast("decimal(38,0)")
    squares = exact(total(F.transform("near", lambda y: y * y))) * n
    crossed = exact(total(F.zip_with("near", longs(rest), lambda y, r: y * r))) * 2
    deviation = (squares - crossed) * n + F.lit(sum(r * r for r in rest)).cast("decimal(38,0)")
    means = F.array(*[F.lit(r / n) for r in rest])
    indexed = _with_index(rows).withColumn("near", near)

    vector = array_to_vector(F.zip_with("near", means, lambda y, mean: y - mean)).alias("vector")
    centred = MLUtils.convertVectorColumnsFromML(indexed.select("index", vector), "vector")
    matrix = IndexedRowMatrix(centred, n, size).toBlockMatrix(ROWS_PER_BLOCK, size).cache()
    covariance = _scatter(matrix) / n
    values, directions = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values) if values[k] > 1e-12 * values.sum()][:most]
    if not order:
        return spark.createDataFrame([], RESULT)
    scaled = directions[:, order] / np.sqrt(values[order])
    block = DenseMatrix(size, len(order), scaled.ravel(order="F"))
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), size, len(order))
    projected = _rows_of(matrix.multiply(whitening).toIndexedRowMatrix())
    stored = materialize(projected.select("index", vector_to_array("vector").alias("whitened")), "whitening-rows")

    checked = MLUtils.convertVectorColumnsFromML(stored.select(array_to_vector("whitened").alias("vector")), "vector")
    identity = RowMatrix(checked).computeCovariance().toArray() * (n - 1) / n
    error = float(np.abs(identity - np.eye(len(order))).max())
    explained = F.array(*[F.lit(float(values[k] / values.sum())) for k in order])
    named = indexed.select("index", "vec_id", deviation.try_cast("long").alias("deviation"))
    return (
        named.join(stored, "index")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("at")].alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
