"""Column expressions over factor vectors stored as ``array<float>``.

All arithmetic runs in double so results do not depend on float rounding order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equally long arrays, in double; null if either is null."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def norm(a: Column | str) -> Column:
    """Euclidean length of an array, in double."""
    return F.sqrt(dot(a, a))


def constant_vector(values: Sequence[float]) -> Column:
    """A literal ``array<double>`` column."""
    return F.array(*[F.lit(float(v)).cast("double") for v in values])


def project(a: Column | str, axis: Sequence[float], center: Sequence[float] | None = None) -> Column:
    """Projection of ``a`` (minus ``center``) onto a fixed axis."""
    vec = _col(a)
    if center is not None:
        vec = F.zip_with(vec, constant_vector(center), lambda x, m: x.cast("double") - m)
    return dot(vec, constant_vector(axis))


def to_double_array(a: Column | str) -> Column:
    """Cast an array of numbers to ``array<double>``."""
    return F.transform(_col(a), lambda x: x.cast("double"))
