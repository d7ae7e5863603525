"""Whitening vectors with exact covariances.

Entries become integers. In each block of rows every dimension is shifted to start at zero and cut into bit
planes, and each plane is packed over the rows into words of 64 bits. ANDing two planes and counting the
bits that remain tells in how many rows both are set; these counts, weighted by powers of two, are the exact
cross-products of all dimensions. Spark adds them up, they are centred as integers, and only then do
floating-point numbers come in, for the eigenvectors.

What reaches the driver has one row per pair of dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.staging import staged

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Entries of this size or more count as infinite.
LARGEST = 2.0**40
BLOCK = 4096
#: Products of numbers with up to so many bits, summed over a block, fit 64 bits.
NARROW = 25
EXACT = pa.decimal128(38)


class Whitening(NamedTuple):
    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def usable(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < LARGEST))


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors' entries as integers, one row per vector."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.floor(SCALE * rows).astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of each column and of each product of two columns, the latter for i <= j, as Python's integers."""
    rows, width = x.shape
    low = x.min(axis=0)
    shifted = (x - low).T
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((width, bits, -(-rows // 64) * 64), bool)
    planes[:, :, :rows] = (shifted[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    words = np.packbits(planes, axis=2).view(np.uint64)
    weights = np.array([1 << k for k in range(bits)], np.int64 if bits <= NARROW else object)
    products = np.zeros((width, width), weights.dtype)
    for i in range(width):
        for k in range(bits):
            both = np.bitwise_count(words[i, k] & words[i:]).sum(axis=2, dtype=np.int64)
            products[i, i:] += weights[k] * (both @ weights)
    sums = (np.bitwise_count(words).sum(axis=2, dtype=np.int64) @ weights).astype(object)
    low = low.astype(object)
    return sums + rows * low, np.triu(products.astype(object) + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low))


def totals(vectors: DataFrame, width: int) -> DataFrame:
    """Sums over all vectors: of products (i, j), of entries (-1, j), and the number of vectors (-1, -1)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(width, object), np.zeros((width, width), object)
        for batch in batches:
            x = whole_numbers(batch["embedding"], width)
            for start in range(0, len(x), BLOCK):
                block = cross_products(x[start : start + BLOCK])
                sums, products = sums + block[0], products + block[1]
            n += len(x)
        if n:
            i, j = np.triu_indices(width)
            places = np.concatenate([i, np.full(width + 1, -1)]), np.concatenate([j, np.arange(width), [-1]])
            values = [Decimal(v) for v in (*products[i, j], *sums, n)]
            yield pa.RecordBatch.from_arrays([pa.array(places[0], pa.int32()), pa.array(places[1], pa.int32()), pa.array(values, EXACT)], ["i", "j", "total"])

    return vectors.select("embedding").mapInArrow(add, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))


def fit_whitening(vectors: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """The leading principal directions of ``vectors``; those without variance are left out."""
    found = {(row.i, row.j): int(row.total) for row in totals(vectors, width).collect()}
    n, sums = found[-1, -1], np.array([found[-1, j] for j in range(width)], object)
    products = np.array([[found[min(i, j), max(i, j)] for j in range(width)] for i in range(width)], object)
    centred = n * products - np.outer(sums, sums)
    covariance = (centred / n**2).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-variances) if variances[k] > variances.max() * width * np.finfo(float).eps][:components]
    chosen = directions[:, order]
    chosen = chosen * np.sign(chosen[np.abs(chosen).argmax(axis=0), np.arange(len(order))])
    return Whitening(n, sums, chosen, variances[order], variances[order] / np.trace(covariance) if order else variances[order])


def whitened_rows(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Per vector: vec_id, its deviation from the mean, and its whitened coordinates."""
    width = len(fit.sums)
    middle, rest = (fit.sums // fit.n), (fit.sums % fit.n)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = whole_numbers(batch["embedding"], width) - middle.astype(np.int64)
            deviations = ((fit.n * off.astype(object) - rest) ** 2).sum(axis=1)
            white = (off - (rest / fit.n).astype(np.float64)) @ fit.directions / np.sqrt(fit.variances)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([Decimal(d) for d in deviations], EXACT), pa.array([*white], pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"]
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def whiten(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten vectors (vec_id, embedding) along their leading principal directions.

    An entry c counts as the integer floor(1024 c) + 100000. Returns one row per vector and component: vec_id,
    component (from 1, by falling variance), n (vectors in the fit), deviation (n squared times the squared
    distance from the mean, exact), whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the whitened vectors is from the identity at most).

    Vectors that are null or empty, or hold null, non-finite or huge (2**40) entries, are left out, and so are
    those whose length is not the commonest. Repeated rows count and are returned each time. Components
    without variance do not exist, so equal vectors alone, like an empty table, give an empty result.
    """
    usable_ = table.filter(usable(F.col("embedding"))).select("vec_id", "embedding")
    lengths = usable_.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return whitened_schema(usable_)
    vectors = usable_.filter(F.size("embedding") == lengths["width"])
    fit = fit_whitening(vectors, lengths["width"], components)
    kept = len(fit.variances)
    if not kept:
        return whitened_schema(usable_)
    rows = staged(whitened_rows(vectors, fit), "whitened")
    pairs = [(a, b) for a in range(kept) for b in range(a, kept)]
    found = rows.agg(*[F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs]).first()
    error = max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))
    spread = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened"))
    return spread.select(
        "vec_id", (F.col("component") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(fit.explained.tolist())[F.col("component")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_schema(vectors: DataFrame) -> DataFrame:
    """An empty result for ``vectors``."""
    kind = vectors.schema["vec_id"].dataType.simpleString()
    columns = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return vectors.sparkSession.createDataFrame([], columns)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors of a folder's ``embeddings`` table, whitened.

    ``deviation`` is null where it exceeds 64 bits; ``exact_deviation`` always holds it.
    """
    white = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return white.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error", F.col("deviation").alias("exact_deviation"))
