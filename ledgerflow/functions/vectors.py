"""Element-wise vector arithmetic on array and map columns.

Dense vectors are ``array<double>`` and sparse vectors are
``map<int, double>`` keyed by 0-based position, so the arithmetic runs as
native higher-order functions instead of Python UDFs over ``VectorUDT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import _col


def to_double_array(c: Column | str) -> Column:
    return _col(c).cast("array<double>")


def vector_abs(c: Column | str) -> Column:
    """Element-wise absolute value; a null element stays null."""
    return F.transform(to_double_array(c), lambda x: F.abs(x))


def vector_multiply(a: Column | str, b: Column | str) -> Column:
    """Element-wise product; null when either side is null or the lengths differ."""
    a, b = to_double_array(a), to_double_array(b)
    return F.when(F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x * y))


def dense_to_sparse(c: Column | str) -> Column:
    """Map of 0-based position to value for the non-zero elements of an array."""
    values = to_double_array(c)
    entries = F.transform(values, lambda x, i: F.struct(i.alias("key"), x.alias("value")))
    kept = F.filter(entries, lambda e: e["value"].isNotNull() & (e["value"] != 0))
    return F.map_from_entries(kept)


def sparse_add_positive(a: Column | str, b: Column | str) -> Column:
    """Sum of two sparse vectors, keeping only the positions whose sum is above zero."""
    summed = F.map_zip_with(
        _col(a), _col(b), lambda k, x, y: F.coalesce(x, F.lit(0.0)) + F.coalesce(y, F.lit(0.0))
    )
    return F.map_filter(summed, lambda k, v: v > 0)
