"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Words of a text: runs of anything but space and tab to carriage return. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; letters beyond ASCII stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def indices(n: Column) -> Column:
    """``[0, ..., n - 1]``, empty for ``n`` of 0 or less."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def running_sum(numbers: Column, block: int = 256) -> Column:
    """Sum of the elements up to each position, in blocks so that long arrays stay cheap."""
    def sums(x: Column) -> Column:
        zero = F.array().cast("array<long>")
        return F.aggregate(x, zero, lambda a, v: F.array_append(
            a, F.coalesce(F.get(a, F.size(a) - 1), F.lit(0).cast("long")) + v))

    def joined(blocks: Column) -> Column:
        return let(sums(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1))), lambda ends: F.flatten(
            F.transform(blocks, lambda b, i: F.transform(b, lambda x: x + F.when(i > 0, F.get(ends, i - 1)).otherwise(0)))))

    return let(numbers, lambda x: let(
        F.transform(indices(F.ceil(F.size(x) / block).cast("int")), lambda b: sums(F.slice(x, b * block + 1, block))),
        joined))
