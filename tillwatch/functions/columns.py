"""General-purpose column expression helpers."""

import math
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps
from operator import or_

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    try_divide,
    when,
)


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per SparkContext, since building each expression node requires JVM calls."""
    cached_build = lru_cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite, or null for null. NaN yields false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), as_column(value))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step`."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its value.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate, which would parse a message once per condition. A generator blocks this pushdown.
    """
    return explode(array(value))
