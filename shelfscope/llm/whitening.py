"""Whiten embeddings: project them on the principal components and give each the variance 1.

Vectors are turned into whole numbers, so that their scatter matrix is exact and doesn't
depend on the order of the rows. Its characteristic polynomial is worked out modulo many
primes (reduction to Hessenberg form, then the recurrence for its leading blocks) and put
together by the Chinese remainder theorem. All its roots are real, so the signs of its
coefficients tell exactly how many lie above any number; halving intervals isolates them as
closely as wanted. Inverse iteration on the almost singular matrix gives each component.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfscope.llm.documents import stored

COMPONENTS = 16
UNITS = 64  # an entry c becomes the whole number floor(64 * c)

_DIGITS = 60
_TINY = Decimal(10) ** -50
_MOST = 2.0**62


def _cells(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable and, as one flat array, their entries as whole numbers."""
    lists = vectors.cast(pa.list_(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    units = np.floor(pc.list_flatten(lists).to_numpy(zero_copy_only=False) * UNITS)  # null entries become NaN
    with np.errstate(invalid="ignore"):
        bad = ~(np.abs(units) < _MOST)
    wrong = np.concatenate([[0], np.cumsum(bad)])
    ends = np.cumsum(sizes)
    usable = (sizes > 0) & (wrong[ends] == wrong[ends - sizes])
    return usable, units[np.repeat(usable, sizes)].astype(np.int64)


def _distinct_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole numbers of every usable vector as bytes, and how many there are."""
    for batch in batches:
        usable, cells = _cells(batch.column(0))
        sizes = pc.list_value_length(batch.column(0).filter(pa.array(usable))).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64) * 8
        data = cells.tobytes()
        yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int32()), pa.array(
            [data[end - 8 * size : end] for end, size in zip(ends.tolist(), sizes.tolist())], pa.binary())],
            ["size", "cells"])


def _products(cells: np.ndarray) -> np.ndarray:
    """Exact sums of products of columns: fast while double precision holds them, else with Python's integers."""
    top = int(max(cells.max(), -cells.min())) if cells.size else 0
    if top * top * len(cells) < 1 << 53:
        real = cells.astype(np.float64)
        return (real.T @ real).astype(np.int64).astype(object)
    return cells.T.astype(object) @ cells.astype(object)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, sums and sums of products of distinct vectors, as one row for each entry of the upper triangle.

    A vector gets a further entry 1, whose products are the plain sums and the number of vectors.
    """
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = batch.column(0).to_numpy()
        for size in np.unique(sizes).tolist():
            data = b"".join(batch.column(1).filter(pa.array(sizes == size)).to_pylist())
            cells = np.frombuffer(data, np.int64).reshape(-1, size)
            totals[size] = totals.get(size, 0) + _products(np.hstack([cells, np.ones((len(cells), 1), np.int64)]))
    for size, total in totals.items():
        row, column = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(size, pa.int32()), len(row)), pa.array(row, pa.int32()), pa.array(column, pa.int32()),
             pa.array([Decimal(value) for value in total[row, column]], pa.decimal128(38, 0))],
            ["size", "row", "column", "total"])


def _primes(bits: int) -> np.ndarray:
    """Primes below 2**31 whose product has more than ``bits`` bits."""
    sieve = np.ones(1 << 16, bool)
    sieve[:2] = False
    for number in range(2, 1 << 8):
        if sieve[number]:
            sieve[number * number :: number] = False
    small, found, candidate = np.nonzero(sieve)[0], [], (1 << 31) - 1
    while len(found) * 30 <= bits:
        if (candidate % small).all():
            found.append(candidate)
        candidate -= 2
    return np.array(found, np.int64)


def _modular_polynomials(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients (lowest first) of det(x - matrix) modulo every prime, a row for each."""
    size, p = len(matrix), primes[:, None]
    h = np.array([(matrix % int(prime)).astype(np.int64) for prime in primes])
    each = np.arange(len(primes))
    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(axis=1)
        for view in (h, h.transpose(0, 2, 1)):  # swap rows, then columns
            view[each, pivot], view[each, k + 1] = view[each, k + 1], view[each, pivot]
        inverse, power, exponent = np.ones(len(primes), np.int64), h[:, k + 1, k].copy(), primes - 2
        while exponent.any():
            inverse = np.where(exponent & 1, inverse * power % primes, inverse)
            power, exponent = power * power % primes, exponent >> 1
        factor = h[:, k + 2 :, k] * inverse[:, None] % p
        h[:, k + 2 :] = (h[:, k + 2 :] + (p - factor)[:, :, None] * h[:, k + 1, None, :]) % p[:, :, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None, :] % p[:, :, None]).sum(axis=2)) % p
    blocks = np.zeros((size + 1, len(primes), size + 1), np.int64)  # polynomials of the leading blocks
    blocks[0, :, 0] = 1
    for m in range(1, size + 1):
        blocks[m, :, 1:] = blocks[m - 1, :, :-1]
        blocks[m] = (blocks[m] + (p - h[:, m - 1, m - 1, None]) * blocks[m - 1]) % p
        chain = np.ones(len(primes), np.int64)
        for i in range(1, m):
            chain = chain * h[:, m - i, m - i - 1] % primes
            blocks[m] = (blocks[m] + (primes - h[:, m - i - 1, m - 1] * chain % primes)[:, None] * blocks[m - i - 1]) % p
    return blocks[size]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Exact coefficients (lowest first) of det(x - matrix), for a matrix of integers without negative eigenvalues."""
    size, trace = len(matrix), sum(int(matrix[i, i]) for i in range(len(matrix)))
    # Of all roots with this sum, equal ones have the largest coefficients.
    bound = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = _primes(bound.bit_length() + 2)
    product = 1
    for prime in primes.tolist():
        product *= prime
    shares = [product // prime * pow(product // prime, -1, prime) for prime in primes.tolist()]
    residues = _modular_polynomials(matrix, primes).T.tolist()
    values = [sum(map(int.__mul__, row, shares)) % product for row in residues]
    return [value - product if 2 * value > product else value for value in values]


def _roots_above(polynomial: list[int], at: int) -> int:
    """How many roots are larger than ``at``: the changes of sign after moving the polynomial there.

    In general that is only a bound; if all roots are real, it is exact.
    """
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += moved[i - 1] * at
    signs = [value > 0 for value in moved if value]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], number: int, digits: int = 24) -> list[Decimal]:
    """The ``number`` largest positive roots of a polynomial whose roots are all real, repeated ones repeated."""
    degree, shift = len(polynomial) - 1, 64
    scaled = [value << shift * (degree - k) for k, value in enumerate(polynomial)]  # roots times 2**shift
    top = (abs(polynomial[-2]) << shift) + 1  # the sum of all roots
    roots = []
    for nth in range(1, min(number, _roots_above(scaled, 0)) + 1):
        low, high = 0, top
        while high - low > 1 and (high - low) * 10**digits > low:
            middle = (low + high) // 2
            low, high = (middle, high) if _roots_above(scaled, middle) >= nth else (low, middle)
        roots.append(Decimal(low + high) / (2 << shift))
        top = high
    return roots


def _component(matrix: np.ndarray, root: Decimal, earlier: list[np.ndarray]) -> np.ndarray:
    """Unit vector that ``matrix`` stretches by ``root``, at right angles to the earlier ones."""
    size = len(matrix)
    work = matrix - np.diag([root] * size)
    vector = np.array([Decimal((7 * i + 3 * len(earlier)) % 11 + 1) for i in range(size)], object)
    order = np.arange(size)
    for k in range(size):  # elimination; the factors stay below the diagonal
        pivot = k + int(np.argmax(np.abs(work[k:, k])))
        work[[k, pivot]], order[[k, pivot]] = work[[pivot, k]], order[[pivot, k]]
        work[k, k] = work[k, k] or _TINY
        factor = work[k + 1 :, k] / work[k, k]
        work[k + 1 :, k + 1 :] -= np.outer(factor, work[k, k + 1 :])
        work[k + 1 :, k] = factor
    for _ in range(3):
        vector = vector[order]
        for k in range(size):
            vector[k + 1 :] -= work[k + 1 :, k] * vector[k]
        for k in reversed(range(size)):
            vector[k] = (vector[k] - work[k, k + 1 :].dot(vector[k + 1 :]) if k + 1 < size else vector[k]) / work[k, k]
        vector = vector / max(abs(value) for value in vector)
        for other in earlier:
            vector = vector - other * other.dot(vector)
        vector = vector / vector.dot(vector).sqrt()
    return vector


class Whitening:
    """What turns vectors into whitened ones: worked out on the driver from the exact sums alone."""

    def __init__(self, size: int, totals: dict[tuple[int, int], int], components: int):
        self.size, self.count = size, totals[size, size]
        self.sums = np.array([totals[i, size] for i in range(size)], object)
        products = np.array([[totals[min(i, j), max(i, j)] for j in range(size)] for i in range(size)], object)
        scatter = self.count * products - np.outer(self.sums, self.sums)  # the covariance times count squared
        with localcontext() as context:
            context.prec = _DIGITS
            roots = largest_roots(characteristic_polynomial(scatter), components)
            exact = np.array([[Decimal(value) for value in row] for row in scatter], object)
            found: list[np.ndarray] = []
            for root in roots:
                found.append(_component(exact, root, found))
            trace = sum(exact.diagonal())
            self.explained = np.array([float(root / trace) for root in roots])
            # Columns take n * x - sums to whitened values.
            self.columns = np.array([[float(value / root.sqrt()) for value in vector]
                                     for vector, root in zip(found, roots)]).reshape(-1, size).T
            used = np.array([[Decimal(value) for value in row] for row in self.columns], object).reshape(size, -1)
            left = used.T.dot(exact).dot(used) - np.diag([Decimal(1)] * len(roots)) if roots else np.zeros((0, 0))
            self.identity_error = float(max((abs(value) for value in left.flat), default=0))


def _whiten(batches: Iterator[pa.RecordBatch], model: Whitening, names: list[str],
            id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row for each usable vector and component."""
    many, sums = len(model.explained), model.sums
    small = max(map(abs, sums), default=0) < 1 << 62
    for batch in batches:
        right_size = pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), model.size), False)
        batch = batch.filter(right_size)
        usable, cells = _cells(batch.column(1))
        cells = cells.reshape(-1, model.size)
        if small and (not cells.size or int(np.abs(cells).max()) * model.count < 1 << 62):
            away = cells * model.count - sums.astype(np.int64)
        else:
            away = cells.astype(object) * model.count - sums
        real = away.astype(np.float64)
        fits = (real * real).sum(axis=1) < _MOST
        squares = np.zeros(len(away), np.int64)
        squares[fits] = (away[fits].astype(np.int64) ** 2).sum(axis=1)
        rows = len(away)
        yield pa.RecordBatch.from_arrays([
            batch.column(0).filter(pa.array(usable)).take(pa.array(np.repeat(np.arange(rows), many))).cast(id_type),
            pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), rows)),
            pa.array(np.full(rows * many, model.count, np.int64)),
            pa.array(np.repeat(squares, many), mask=np.repeat(~fits, many)),
            pa.array((real @ model.columns).ravel()),
            pa.array(np.tile(model.explained, rows)),
            pa.array(np.full(rows * many, model.identity_error))], names)


def whiten_embeddings(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                      components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector, one row for each of the first ``components`` components.

    Columns: the id column, ``component`` (from 1, by falling variance), ``n`` (distinct vectors, from
    which everything is learned), ``deviation`` (squared distance from the mean, times n squared,
    in whole units; null if it needs more than 64 bits), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (largest difference between the covariance of the whitened vectors and the identity).

    Rows whose vector is null, empty, or holds a null, non-finite or astronomically large entry are
    left out, and so are vectors of another length than most distinct ones have. Directions
    without variance can't be whitened and give no rows.
    """
    spark = vectors.sparkSession
    column = F.col(f"`{vector_column}`")
    distinct = vectors.select(column).mapInArrow(_distinct_cells, "size int, cells binary").distinct()
    totals = stored(distinct.mapInArrow(_sums, "size int, row int, column int, total decimal(38,0)")
                    .groupBy("size", "row", "column").agg(F.sum("total").alias("total")))
    usual = totals.where("row = size AND column = size").orderBy(F.desc("total"), "size").first()
    names = [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    id_type = vectors.schema[id_column].dataType
    schema = f"`{id_column}` {id_type.simpleString()}, component int, n long, deviation long, whitened double, " \
             "explained double, identity_error double"
    if usual is None:
        return spark.createDataFrame([], schema)
    sums = {(r.row, r.column): int(r.total) for r in totals.where(F.col("size") == usual.size).collect()}
    model = spark.sparkContext.broadcast(Whitening(usual.size, sums, components))
    return vectors.select(F.col(f"`{id_column}`"), column) \
        .mapInArrow(lambda batches: _whiten(batches, model.value, names, to_arrow_type(id_type)), schema)
