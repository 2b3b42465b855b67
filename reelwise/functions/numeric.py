"""Numeric column expressions for scores and vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Similarities and derived scores are compared at nine decimal places, so rankings do not depend
# on the order of floating-point summation across the cluster.
RANKING_SCALE = 1e9

# An unrolled sum is three times as fast as ``aggregate``, but longer ones fail to compile.
_MAX_UNROLLED_TERMS = 64


def round_for_ranking(value: str) -> Column:
    """Round ``value`` to nine decimals. Avoids ``F.round``, which builds a BigDecimal per row."""
    return F.expr(f"rint({value} * {RANKING_SCALE}D) / {RANKING_SCALE}D")


def weighted_mean(value: str, weight: str) -> Column:
    """Return the mean of ``value`` weighted by ``weight``, or null if the weights sum to 0."""
    return F.expr(f"try_divide(sum({value} * {weight}), sum({weight}))")


def dot(left: str, right: str, length: int | None = None) -> Column:
    """Return the dot product of two array columns, summed left to right in double precision."""
    if not length or length > _MAX_UNROLLED_TERMS:
        products = f"zip_with({left}, {right}, (x, y) -> double(x) * y)"
        return F.expr(f"aggregate({products}, 0D, (total, product) -> total + product)")
    terms = (f"double(get({left}, {i})) * get({right}, {i})" for i in range(length))
    return F.expr(" + ".join(terms))


def norm(vector: str) -> Column:
    """Return the L2 norm of an array column."""
    return F.expr(f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * x))")


def is_zero(vector: str) -> Column:
    """Check whether every element of the array column is 0."""
    return F.expr(f"array_max({vector}) = 0 AND array_min({vector}) = 0")


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic bucket from 0 to ``n_buckets`` - 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def hash_fraction(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudo-random number in [0, 1) that is stable across task retries."""
    modulus = 2**53
    return F.pmod(F.xxhash64(*columns), F.lit(modulus)) / modulus
