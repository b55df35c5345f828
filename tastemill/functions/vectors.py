"""Double-precision vector operations on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at this precision so floating-point summation order does not affect rankings.
SCORE_DECIMALS = 6


def dot(left: str, right: str, width: int) -> Column:
    """Return the dot product of arrays with up to ``width`` elements, or null if either is null.

    The expression is unrolled because higher-order functions do not support codegen.
    """
    products = (
        f"coalesce(double(get({left}, {i})) * get({right}, {i}), 0)"
        for i in range(width)
    )
    return F.expr(
        f"if({left} IS NULL OR {right} IS NULL, NULL, {' + '.join(['0D', *products])})"
    )


def total(array_col: str) -> Column:
    return F.expr(f"aggregate({array_col}, 0D, (sum, x) -> sum + x)")


def sparse_entries() -> Column:
    """Explode the ``terms`` and ``weights`` arrays into (``term_index``, ``weight``) rows."""
    return F.expr("inline(arrays_zip(terms, weights)) AS (term_index, weight)")


def sum_arrays(array_col: str, width: int) -> Column:
    """Sum arrays element-wise across rows, with partial aggregation before the shuffle."""
    return F.expr(f"array({', '.join(f'sum({array_col}[{i}])' for i in range(width))})")
