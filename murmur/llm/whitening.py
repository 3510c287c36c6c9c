"""Whitening of embeddings: uncorrelated components of unit variance, by Spark's block matrices.

Centred vectors are dealt into blocks of rows.  The product of that matrix with
its own transpose is the scatter matrix, as small as the vectors are wide; its
eigenvectors are found on the driver.  A second product projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.session import stored

COMPONENTS = 16
#: Entries are taken in steps of 1/64, counted from far below zero, so that sums are exact.
STEPS, OFFSET = 64, 1_000_000
BLOCK_ROWS = 1024
#: Blocks of rows that one task of a scatter product takes.
BLOCKS_PER_TASK = 64
#: Components whose share of the variance is below this are rounding noise.
LEAST_SHARE = 1e-12


def common_width(vectors: DataFrame, vector_col: str) -> int:
    """The length that most vectors have (of equally many the shortest), apart from empty ones; 0 without any."""
    counts = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("width")).count()
    most = counts.orderBy(F.desc("count"), "width").first()
    return most["width"] if most else 0


def _numbered(rows: DataFrame) -> DataFrame:
    """`rows` in a table of their own, with a column `place` counting from 0."""
    fixed = stored(rows.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    # One number for each written part.
    sizes = fixed.groupBy(part.alias("_part")).agg(F.count("*").alias("n")).collect()
    before, total = {}, 0
    for size in sorted(sizes, key=lambda r: r["_part"]):
        before[size["_part"]] = total
        total += size["n"]
    starts = fixed.sparkSession.createDataFrame(list(before.items()), "_part long, _start long")
    placed = fixed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return placed.withColumn("place", F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).drop("_part", "_start", "_at")


def _matrix(rows: DataFrame, vector: Column, n: int, width: int) -> BlockMatrix:
    """Block matrix of the `vector` (an array) of `n` rows, each at its `place`."""
    indexed = rows.select("place", array_to_vector(vector).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), n, width).toBlockMatrix(BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times itself.

    The product is a single block.  Its sum is split over tasks, which Spark offers
    on the matrix behind the Python class only; else one task would get all rows.
    """
    tasks = -(-matrix.numRows() // (BLOCK_ROWS * BLOCKS_PER_TASK))
    java = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(java, matrix.numCols(), matrix.numCols()).toLocalMatrix().toArray()


def _projected(matrix: BlockMatrix, onto: np.ndarray) -> BlockMatrix:
    block = DenseMatrix(*onto.shape, onto.ravel(order="F"))
    sc = matrix.blocks.context
    return matrix.multiply(BlockMatrix(sc.parallelize([((0, 0), block)], 1), *onto.shape))


def _rows(matrix: BlockMatrix) -> DataFrame:
    """(place, values) of every row, without passing through Python."""
    found = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return found.select(F.col("index").alias("place"), vector_to_array("vector").alias("values"))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector: one row for each vector and component, the widest spread first.

    Entries are rounded down to steps of 1/64.  Mean and covariance are those of
    the `n` different vectors, so copies don't weigh more.  Returned are the id,
    `component` (from 1), `n`, `deviation` (squared distance from the mean in steps,
    times n squared; null if it exceeds a long), `whitened`, `explained` (the
    component's share of the variance) and `identity_error`, how far the
    covariance of the whitened vectors is from the identity.

    Vectors that are null, hold null, infinite or huge entries, or have another
    length than most are left out.  There are fewer components if the vectors spread in fewer
    directions; without any spread, as in an empty table, there are no rows.
    """
    entries = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: F.coalesce(F.abs(c) < 2.0**30, F.lit(False)))
    steps = F.transform(entries, lambda c: F.floor(c * STEPS) + F.lit(OFFSET))
    usable = vectors.where(F.col(vector_col).isNotNull() & sound).select(F.col(id_col).alias("id"), steps.alias("x"))
    width = common_width(usable, "x")
    rows = _numbered(usable.where(F.size("x") == width))
    fit = _numbered(rows.select("x").distinct())
    kind = f"{id_col} {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    sums = fit.agg(F.count("*"), *[F.sum(F.col("x")[k]) for k in range(width)]).first()
    n, sums = sums[0], list(sums[1:])
    if not n or not width:
        return vectors.sparkSession.createDataFrame([], kind)

    times_n = F.transform("x", lambda v, k: v * F.lit(n) - F.get(F.lit(sums), k))
    centred = F.transform(times_n, lambda v: v.cast("double") / n)
    fit_matrix = _matrix(fit, centred, n, width).persist(StorageLevel.MEMORY_AND_DISK)
    covariance = scatter(fit_matrix) / n
    spread, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    total = spread.sum()
    order = np.argsort(-spread)[: min(components, int((spread > LEAST_SHARE * total).sum()))]
    if not total > 0:
        return vectors.sparkSession.createDataFrame([], kind)
    onto = directions[:, order] / np.sqrt(spread[order])
    error = float(np.abs(scatter(_projected(fit_matrix, onto)) / n - np.eye(len(order))).max())

    count = rows.agg(F.count("*")).first()[0]
    whitened = _rows(_projected(_matrix(rows, centred, count, width), onto))
    deviation = F.aggregate(times_n, F.lit(0).cast("long"), lambda total, v: F.try_add(total, F.try_multiply(v, v)))
    shares = F.lit((spread[order] / total).tolist())
    return (
        rows.select("place", F.col("id").alias(id_col), deviation.alias("deviation"))
        .join(whitened, "place")
        .select(id_col, "deviation", F.posexplode("values").alias("k", "whitened"))
        .select(id_col, (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.get(shares, F.col("k")).alias("explained"), F.lit(error).alias("identity_error"))
    )
