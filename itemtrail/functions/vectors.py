"""Vector math as Spark higher-order functions, evaluated in the JVM.

Vectors are ``array<float>`` columns. All arithmetic is done in double, summed
left to right, so results do not depend on the engine's summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def dot(a, b) -> Column:
    """Inner product of two equally long vectors, in double."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def squared_norm(a) -> Column:
    squares = F.transform(_col(a), lambda x: x.cast("double") * x.cast("double"))
    return F.aggregate(squares, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(a) -> Column:
    """Euclidean length, in double."""
    return F.sqrt(squared_norm(a))


def is_all_zero(a) -> Column:
    return F.forall(_col(a), lambda x: x == F.lit(0.0))


def all_finite(a) -> Column:
    """True when no element is null, NaN or infinite."""
    return F.forall(
        _col(a),
        lambda x: x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf"))),
    )


def unit(a, length) -> Column:
    """``a`` divided by ``length``, as single precision; null when length is 0."""
    n = _col(length)
    # The length is spread into an array so the lambda uses only its own
    # arguments and the length is computed once per row.
    lengths = F.array_repeat(n, F.size(_col(a)))
    return F.when(
        n > F.lit(0.0),
        F.zip_with(_col(a), lengths, lambda x, m: (x.cast("double") / m).cast("float")),
    )


def cosine(a, b) -> Column:
    """dot(a, b) / (|a| |b|) in double; null when either vector is missing or zero."""
    denominator = norm(a) * norm(b)
    return F.when(
        _col(a).isNotNull() & _col(b).isNotNull() & (denominator > F.lit(0.0)),
        dot(a, b) / denominator,
    )
