"""Whiten embeddings by components found from an exact characteristic polynomial.

Vectors become integers, so the scatter matrix is exact.  Tasks reduce it to
Hessenberg form modulo many primes, and the remainders give the integer
characteristic polynomial.  All its roots are real, so counting sign changes
after a shift counts the roots above any point exactly; bisection then encloses
each eigenvalue as closely as needed.  Inverse iteration on the matrix less an
eigenvalue gives the component.  Work on the table itself is two passes of sums;
the rest depends on the number of dimensions d only (about d ** 4), which suits
a few hundred.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.llm.common import add_columns, shuffle_width, store
from sheetflow.llm.vectors import fixed_point, whole_vectors

#: Binary places that eigenvalues are enclosed to, and decimal digits that components are computed with.
ROOT_BITS, DIGITS = 64, 90


@dataclass(frozen=True)
class Whitening:
    """Components of ``n`` distinct integer vectors with the given ``sums``, by falling eigenvalue.

    ``axes`` has one unit component per row; ``explained`` is each one's share of the whole variance.
    ``identity_error`` is the greatest difference between the whitened vectors' covariance and the identity.
    """

    scale: int
    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened rows of a matrix of integer vectors."""
        means = np.array([float(Fraction(s, self.n)) for s in self.sums])
        return (vectors - means) @ self.axes.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[Decimal]:
        """The exact squared distance of each vector from the mean, times n squared."""
        reach = (self.n * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums))) ** 2 * len(self.sums)
        kind = np.int64 if reach < 2 ** 63 else object
        apart = vectors.astype(kind) * self.n - np.array(self.sums, dtype=kind)
        return [Decimal(int(x)) for x in (apart ** 2).sum(axis=1)]


def _sums_of_products(rows: DataFrame, matrix, value_type: str) -> dict[tuple[int, int], int | float]:
    """Sums over all rows of x[i] * x[j], i <= j, for the vectors x = (1, ...) that ``matrix`` makes of a batch."""
    arrow = pa.decimal128(38) if value_type.startswith("decimal") else pa.float64()

    def exact(product: np.ndarray) -> np.ndarray:
        whole = arrow != pa.float64() and product.dtype == float
        return product.astype(np.int64).astype(object) if whole else product

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch)
                x = np.concatenate([np.ones((len(x), 1), dtype=x.dtype), x], axis=1)
                total = total + exact(x.T @ x)
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            values = [Decimal(int(v)) for v in total[i, j]] if arrow != pa.float64() else total[i, j]
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(values, arrow)],
                                             names=["i", "j", "value"])

    sums = rows.mapInArrow(run, f"i int, j int, value {value_type}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    return {(r.i, r.j): r.value for r in sums.collect()}


def _whole_numbers(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors in a type whose sums of products are exact."""
    x = np.array(batch.column("vector").flatten()).reshape(batch.num_rows, -1)
    return x.astype(float if batch.num_rows * int(np.abs(x).max()) ** 2 < 2 ** 53 else object)


def primes_below(start: int) -> Iterator[int]:
    """Primes under ``start`` (at most 2 ** 32), falling."""
    for n in range(start - 1, 61, -1):
        twos = ((n - 1) & -(n - 1)).bit_length() - 1
        if n % 2 and all(any(pow(a, (n - 1) >> twos << k, n) in ((1, n - 1) if k == 0 else (n - 1,)) for k in range(twos))
                         for a in (2, 7, 61)):  # these bases decide every number below 4,759,123,141
            yield n


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """The characteristic polynomial's coefficients modulo a prime under 2 ** 31, constant first."""
    h, d = np.array(matrix % p, dtype=np.int64), len(matrix)
    for j in range(d - 2):
        nonzero = np.flatnonzero(h[j + 1:, j])
        if not len(nonzero):
            continue
        at = j + 1 + nonzero[0]
        h[[j + 1, at]] = h[[at, j + 1]]
        h[:, [j + 1, at]] = h[:, [at, j + 1]]
        factors = h[j + 2:, j] * pow(int(h[j + 1, j]), -1, p) % p
        h[j + 2:] = (h[j + 2:] - factors[:, None] * h[j + 1] % p) % p
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2:] * factors % p).sum(axis=1)) % p
    minors = np.zeros((d + 1, d + 1), dtype=np.int64)
    minors[0, 0] = 1
    for k in range(1, d + 1):
        weights, below = [int(h[k - 1, k - 1])], 1
        for i in range(k - 2, -1, -1):
            below = below * int(h[i + 1, i]) % p
            weights.append(int(h[i, k - 1]) * below % p)
        minors[k, 1:] = minors[k - 1, :-1]
        minors[k] = (minors[k] - (np.array(weights[::-1])[:, None] * minors[:k] % p).sum(axis=0)) % p
    return minors[d].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients, constant first, for a positive semidefinite matrix of Python integers."""
    d = len(matrix)
    largest = 2 * (1 + -(-int(np.trace(matrix)) // d)) ** d  # no coefficient exceeds half of it
    primes, modulus = [], 1
    for p in primes_below(2 ** 31):
        if modulus > largest:
            break
        primes.append(p)
        modulus *= p

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(found, pa.list_(pa.int64()))],
                                             names=["p", "remainders"])

    tasks = min(len(primes), shuffle_width(spark))
    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    coefficients = [0] * (d + 1)
    for p, remainders in dealt.mapInArrow(run, "p long, remainders array<long>").collect():
        rest = modulus // p
        unit = rest * pow(rest, -1, p)
        coefficients = [c + r * unit for c, r in zip(coefficients, remainders, strict=True)]
    coefficients = [c % modulus for c in coefficients]
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point`` >= 0, by sign changes; exact if all roots are real."""
    shifted = polynomial[::-1]
    if point:  # the signs of the coefficients of polynomial(point * (x + 1))
        powers = accumulate(range(len(polynomial) - 1), lambda x, _: x * point, initial=1)
        left, shifted = [c * x for c, x in zip(polynomial, powers, strict=True)][::-1], []
        while left:
            left = list(accumulate(left))
            shifted.append(left.pop())
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], most: int, bound: int) -> list[Fraction]:
    """The ``most`` largest positive roots, falling, each too large by less than 2 ** -``ROOT_BITS``."""
    degree = len(polynomial) - 1
    fine = [c << ROOT_BITS * (degree - k) for k, c in enumerate(polynomial)]
    roots, high = [], (bound + 1) << ROOT_BITS
    for k in range(1, min(most, roots_above(fine, 0)) + 1):
        low = 0  # at least k roots exceed low, fewer exceed high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(fine, middle) >= k else (low, middle)
        roots.append(Fraction(high, 1 << ROOT_BITS))
    return roots


def component(matrix: np.ndarray, root: Fraction, earlier: list[np.ndarray]) -> np.ndarray:
    """A unit vector of the null space of ``matrix`` less ``root``, orthogonal to ``earlier`` ones."""
    d = len(matrix)
    draw = random.Random(len(earlier))
    with localcontext(prec=DIGITS):
        rows = np.array([[Decimal(int(x)) for x in row] for row in matrix], dtype=object)
        rows[np.diag_indices(d)] -= Decimal(root.numerator) / Decimal(root.denominator)
        least = max(abs(rows).max(), Decimal(1)).scaleb(-DIGITS // 2)
        order = np.arange(d)
        for j in range(d):  # triangular factors, kept in place
            at = j + int(np.argmax(abs(rows[j:, j])))
            rows[[j, at]], order[[j, at]] = rows[[at, j]], order[[at, j]]
            if abs(rows[j, j]) < least:
                rows[j, j] = least
            rows[j + 1:, j] /= rows[j, j]
            rows[j + 1:, j + 1:] -= rows[j + 1:, j][:, None] * rows[j, j + 1:]
        x = np.array([Decimal(draw.randint(1, 1_000_000)) for _ in range(d)], dtype=object)
        for _ in range(3):
            x = x[order]
            for j in range(1, d):
                x[j] -= (rows[j, :j] * x[:j]).sum()
            for j in range(d - 1, -1, -1):
                x[j] = (x[j] - (rows[j, j + 1:] * x[j + 1:]).sum()) / rows[j, j]
            for axis in earlier:
                x = x - axis * (axis * x).sum()
            x = x / (x * x).sum().sqrt()
    return x


def fit_whitening(rows: DataFrame, components: int = 16, scale: int = 64) -> Whitening:
    """Fit on the distinct vectors floor(``scale`` * embedding); each counts once however often it occurs.

    Up to ``components`` components are found, only such with some variance: none if the table is empty
    or all vectors are equal.
    """
    fixed = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    distinct = store(whole_vectors(rows, "embedding").select(fixed.alias("vector")).distinct(), "distinct-vectors")
    sums = _sums_of_products(distinct, _whole_numbers, "decimal(38,0)")
    n = int(sums.get((0, 0), 0))
    d = max((j for _, j in sums), default=0)
    totals = [int(sums[0, j]) for j in range(1, d + 1)]
    scatter = np.array([[n * int(sums[min(i, j), max(i, j)]) - totals[i - 1] * totals[j - 1] for j in range(1, d + 1)]
                        for i in range(1, d + 1)], dtype=object).reshape(d, d)
    whole = int(np.trace(scatter)) if d else 0
    if not whole:
        return Whitening(scale, n, totals, np.zeros((0, d)), np.zeros(0), [])
    axes: list[np.ndarray] = []
    roots = largest_roots(characteristic_polynomial(rows.sparkSession, scatter), components, whole)
    for root in roots:
        axes.append(component(scatter, root, axes))
    model = Whitening(scale, n, totals, np.array(axes, dtype=float), np.array([float(r / n ** 2) for r in roots]),
                      [float(r / whole) for r in roots])

    def whitened(batch: pa.RecordBatch) -> np.ndarray:
        return model.project(np.array(batch.column("vector").flatten()).reshape(batch.num_rows, -1))

    found = _sums_of_products(distinct, whitened, "double")
    errors = [abs(found[i, j] / n - found[0, i] * found[0, j] / n ** 2 - (i == j)) for i, j in found if i]
    return Whitening(**(vars(model) | {"identity_error": max(errors)}))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Add whitened (one number per component) and deviation, n squared times the squared distance from the mean.

    Both are computed from floor(scale * embedding).  Rows whose vector is null, empty, of another length or holds null,
    NaN or infinite entries drop out.  Repeated rows stay.  Columns of these two names are replaced.
    """
    def make():
        def compute(batch: pa.RecordBatch) -> list:
            vectors = fixed_point(batch.column("embedding"), model.scale)
            return [list(model.project(vectors)), model.deviations(vectors)] if batch.num_rows else [[], []]
        return compute

    return add_columns(whole_vectors(rows, "embedding", len(model.sums)),
                       [T.StructField("whitened", T.ArrayType(T.DoubleType())),
                        T.StructField("deviation", T.DecimalType(38, 0))], make)
