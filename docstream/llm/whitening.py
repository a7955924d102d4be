"""Whiten embeddings by the principal components of their exact covariance.

Vectors are rounded down to whole numbers, of which Spark sums exact products. The scatter
matrix ``n * sum(x x') - S S'`` is then a matrix of whole numbers, ``n * n`` times the
covariance, and so is its characteristic polynomial:

* Spark computes the polynomial modulo many primes, each by reducing the matrix to
  Hessenberg form, and Chinese remaindering puts the coefficients together.
* All roots are real, so the sign changes of the polynomial's coefficients around a point
  count the roots above it exactly. Bisection by this count encloses each of the largest
  roots, with its multiplicity, to about 30 digits.
* The null space of ``matrix - root`` gives the components, by inverse iteration with 60 digits.

Only sums, residues and components pass through the driver: their size depends on the
vectors' dimension, not on their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.session import new_work_dir

SCALE = 256
ROOT_BITS = 100
DIGITS = 60
PRIME_LIMIT = 1 << 31


def whole_vector(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * c)`` of every entry; null for null vectors and those with null or non-finite entries."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _batch_vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _products(x: np.ndarray) -> np.ndarray:
    """The exact sum of ``x x'`` over rows, by floating point where that is exact."""
    most = int(np.abs(x).max(initial=0))
    lot = (1 << 53) // max(1, most * most)
    if not lot:
        return x.astype(object).T @ x.astype(object)
    total = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for at in range(0, len(x), lot):
        part = x[at : at + lot].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def exact_sums(vectors: DataFrame, dimension: int) -> tuple[int, list[int], np.ndarray]:
    """The number of vectors ``x``, their sum, and the matrix of summed products, exactly."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, np.zeros(dimension, dtype=object), np.zeros((dimension, dimension), dtype=object)
        for batch in batches:
            x = _batch_vectors(batch.column("x"))
            count, sums, products = count + len(x), sums + x.sum(axis=0), products + _products(x)
        rows, columns = np.triu_indices(dimension)
        i = np.concatenate([[-2], np.full(dimension, -1), rows])
        j = np.concatenate([[0], np.arange(dimension), columns])
        values = [count, *sums.tolist(), *products[rows, columns].tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(str, values), pa.string())], names=["i", "j", "value"])

    totals = vectors.select("x").mapInArrow(add, "i int, j int, value string")
    totals = totals.groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    count, sums, products = 0, [0] * dimension, np.zeros((dimension, dimension), dtype=object)
    for i, j, value in totals:
        if i == -2:
            count = int(value)
        elif i == -1:
            sums[j] = int(value)
        else:
            products[i, j] = products[j, i] = int(value)
    return count, sums, products


def largest_primes(count: int, limit: int = PRIME_LIMIT) -> list[int]:
    """The ``count`` largest primes below ``limit``."""
    small = np.ones(math.isqrt(limit) + 1, dtype=bool)
    small[:2] = False
    for i in range(2, math.isqrt(len(small)) + 1):
        if small[i]:
            small[i * i :: i] = False
    found, high = [], limit
    while len(found) < count:
        low = max(2, high - (1 << 16))
        prime = np.ones(high - low, dtype=bool)
        for p in np.flatnonzero(small).tolist():
            prime[max(p * p, -(-low // p) * p) - low :: p] = False
        found += (np.flatnonzero(prime)[::-1] + low).tolist()
        high = low
    return found[:count]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Coefficients of ``det(x - matrix)`` modulo a prime below 2**31, the leading one first."""
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(size - 2):
        nonzero = np.flatnonzero(h[k + 1 :, k])
        if not len(nonzero):
            continue
        pivot = k + 1 + int(nonzero[0])
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    # Polynomials of the leading blocks, the constant term first.
    blocks = np.zeros((size + 1, size + 1), dtype=np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        blocks[k + 1, 1:] = blocks[k, :-1]
        weights, below = np.zeros(k + 1, dtype=np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * below % prime
            below = below * int(h[i, i - 1]) % prime if i else 0
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[: k + 1] % prime).sum(axis=0)) % prime
    return blocks[size, ::-1].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x - matrix)``, the leading one first, for a matrix without negative eigenvalues."""
    size, trace = len(matrix), sum(matrix.diagonal().tolist())
    # The eigenvalues' mean bounds every coefficient by (1 + mean) ** size; one more bit holds the sign.
    bits = 2 + size * (trace // size + 2).bit_length()
    primes = largest_primes(bits // 30 + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [polynomial_modulo(matrix, prime) for prime in batch.column("prime").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("prime"), pa.array(values, pa.list_(pa.int64()))], names=["prime", "residues"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(tasks)
    residues = table.mapInArrow(reduce, "prime bigint, residues array<bigint>").collect()
    modulus, totals = math.prod(primes), [0] * (size + 1)
    for prime, own in residues:
        rest = modulus // prime
        unit = rest * pow(rest, -1, prime)
        totals = [total + unit * residue for total, residue in zip(totals, own, strict=True)]
    totals = [total % modulus for total in totals]
    return [total - modulus if 2 * total > modulus else total for total in totals]


def _roots_above(coefficients: list[int], point: int) -> int:
    """How many roots lie above a point, for a polynomial with real roots only."""
    shifted = list(coefficients)
    for end in range(len(shifted), 1, -1):
        value = shifted[0]
        for i in range(1, end):
            value = shifted[i] = shifted[i] + point * value
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(coefficients: list[int], count: int) -> list[tuple[int, int]]:
    """The largest positive roots, as ``(numerator, bits)`` for ``numerator / 2**bits``; repeated roots are repeated.

    The polynomial has real, non-negative roots only. Errors are below ``2**-ROOT_BITS`` of the roots' mean.
    """
    size, total = len(coefficients) - 1, -coefficients[1]
    if total <= 0:
        return []
    bits = max(0, ROOT_BITS - (total // size).bit_length())
    scaled = [c << (bits * i) for i, c in enumerate(coefficients)]
    roots: list[tuple[int, int]] = []
    for number in range(1, min(count, size) + 1):
        low, high = 0, total << bits
        above_low, above_high = _roots_above(scaled, low), 0
        if above_low < number:
            break
        while high - low > 1:
            middle = (low + high) // 2
            if above_low == number and above_high == number - 1:
                # One root is left, so the polynomial's sign tells on which side it is.
                value = 0
                for c in scaled:
                    value = value * middle + c
                if not value:
                    high = middle
                    break
                above = number if (value < 0) == (number % 2 == 1) else number - 1
            else:
                above = _roots_above(scaled, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append((high, bits))
    return roots


def _solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a nearly singular system of decimals; a pivot that vanishes counts as a tiny one."""
    a, b, size = matrix.copy(), right.copy(), len(matrix)
    tiny = max(abs(a).max(), Decimal(1)) * Decimal(10) ** (5 - DIGITS)
    for k in range(size):
        pivot = k + int(abs(a[k:, k]).argmax())
        a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
        a[k, k] = a[k, k] if abs(a[k, k]) > tiny else tiny
        factors = a[k + 1 :, k] / a[k, k]
        a[k + 1 :, k:] -= factors[:, None] * a[k, k:]
        b[k + 1 :] -= factors * b[k]
    for k in range(size - 1, -1, -1):
        b[k] = (b[k] - (a[k, k + 1 :] * b[k + 1 :]).sum()) / a[k, k]
    return b


def components(matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """Unit eigenvectors of a matrix of whole numbers for its largest eigenvalues, as rows."""
    size, found = len(matrix), []
    with localcontext(prec=DIGITS):
        exact = np.array([[Decimal(int(value)) for value in row] for row in matrix], dtype=object)
        for number, (numerator, bits) in enumerate(roots):
            shifted = exact.copy()
            shifted[np.diag_indices(size)] -= Decimal(numerator) / Decimal(1 << bits)
            vector = np.array([Decimal(1) / (1 + (number + 1) * i % (size + 1)) for i in range(size)], dtype=object)
            for _ in range(3):
                for other in found:  # repeated eigenvalues have a space of eigenvectors
                    vector = vector - (vector * other).sum() * other
                vector = _solved(shifted, vector / (vector * vector).sum().sqrt())
                vector = vector / (vector * vector).sum().sqrt()
            for other in found:
                vector = vector - (vector * other).sum() * other
            found.append(vector / (vector * vector).sum().sqrt())
    return np.array([[float(c) for c in vector] for vector in found]).reshape(len(found), size)


@dataclass(frozen=True)
class Whitening:
    """What maps whole vectors to whitened components: ``(x - mean) @ axes.T``."""

    count: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array([s / self.count for s in self.sums])) @ self.axes.T

    def deviation(self, x: np.ndarray) -> list[int]:
        """The exact sum over dimensions of ``(count * x - sum) ** 2``."""
        most = self.count * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if most * most * x.shape[1] < 1 << 63 else object
        apart = self.count * x.astype(kind) - np.array(self.sums, dtype=kind)
        return (apart * apart).sum(axis=1).tolist()


def fit_whitening(vectors: DataFrame, dimension: int, count: int = 4) -> Whitening:
    """Fit on each row of ``vectors`` (column ``x``) once; components without variance are left out."""
    n, sums, products = exact_sums(vectors, dimension)
    total = np.array(sums, dtype=object)
    scatter = n * products - total[:, None] * total
    trace = sum(scatter.diagonal().tolist())
    if not trace:
        return Whitening(n, sums, np.zeros((0, dimension)), [])
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), count)
    scales = [n * math.sqrt((1 << bits) / numerator) for numerator, bits in roots]
    explained = [numerator / (trace << bits) for numerator, bits in roots]
    return Whitening(n, sums, components(scatter, roots) * np.array(scales)[:, None], explained)


def _identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity."""
    size = len(fitted.axes)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            white = fitted.apply(_batch_vectors(batch.column("x")))
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], names=["at", "value"])

    sums = vectors.select("x").mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    covariance = np.zeros(size * size)
    for at, value in sums:
        covariance[at] = value / fitted.count
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, vector: str = "embedding", count: int = 4, keep: list[str] | None = None) -> DataFrame:
    """One row for each vector and component, with the vector's whitened coordinate.

    Adds ``component`` (from 1, by falling variance), ``n`` (distinct vectors fitted on),
    ``deviation`` (decimal: the exact squared distance from the mean, times ``n * n``),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the whitened covariance is from the identity). Null and empty vectors, those with
    null or non-finite entries, and those of another length than most (the greatest length, if
    there are ties) are left out. Repeated vectors count once in the fit and keep their rows.
    There are as many components as dimensions with variance, ``count`` at most: vectors that
    are all alike, and empty tables, give no rows. ``keep`` names the columns to return beside
    the new ones (default: all but the vector); those named like new ones are replaced.
    ``vectors`` must give the same rows each time it is read.
    """
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kept = [c for c in (vectors.columns if keep is None else keep) if c not in added and (keep is not None or c != vector)]
    fields = [f"`{name}` {kind}" for name, kind in vectors.select(*[F.col(f"`{c}`") for c in kept]).dtypes]
    schema = ", ".join([*fields, "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"])
    spark, x = vectors.sparkSession, whole_vector(F.col(f"`{vector}`"))
    lengths = vectors.select(F.size(x).alias("length")).where("length > 0").groupBy("length").count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    path = new_work_dir(spark, "distinct-vectors")
    vectors.select(x.alias("x")).where(F.size("x") == usual["length"]).distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    fitted = fit_whitening(distinct, usual["length"], count)
    size = len(fitted.axes)
    if not size:
        return spark.createDataFrame([], schema)
    error = _identity_error(distinct, fitted)
    inner = [f"c{i}" for i in range(len(kept))]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _batch_vectors(batch.column("x"))
            rows = pa.array(np.repeat(np.arange(len(own)), size))
            deviation = pa.array(fitted.deviation(own), pa.decimal128(38, 0)).take(rows)
            per_component = [np.tile(np.arange(1, size + 1, dtype=np.int32), len(own)), np.full(len(rows), fitted.count)]
            rest = [fitted.apply(own).ravel(), np.tile(fitted.explained, len(own)), np.full(len(rows), error)]
            columns = [*[batch.column(c).take(rows) for c in inner], *map(pa.array, per_component), deviation, *map(pa.array, rest)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added])

    rows = vectors.select(*[F.col(f"`{c}`").alias(i) for c, i in zip(kept, inner, strict=True)], x.alias("x"))
    return rows.where(F.size("x") == usual["length"]).mapInArrow(project, schema)
