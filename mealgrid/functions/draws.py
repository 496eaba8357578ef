"""Repeatable random draws and small column helpers for the generators.

A draw is a 64-bit hash of (seed, column name, row key).  It depends on nothing
but those values, so a generated table is the same whatever the partitioning,
the executor count or the order rows arrive in; ``rand(seed)`` would change
with the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = 1 << 53


def draw(seed: int, name: str, *keys) -> Column:
    """A 64-bit hash of the seed, a column name and the row's key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(name), *cols)


def uniform(seed: int, name: str, *keys) -> Column:
    """A draw in [0, 1)."""
    return F.pmod(draw(seed, name, *keys), F.lit(_UNIT)).cast("double") / float(_UNIT)


def between(seed: int, name: str, lo, hi, *keys) -> Column:
    """An integer drawn uniformly from ``lo`` to ``hi`` inclusive (columns or ints)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(int(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(int(hi))
    return lo_c + F.pmod(draw(seed, name, *keys), hi_c - lo_c + 1)


def pick(seed: int, name: str, values: list[str], *keys) -> Column:
    """One of ``values``, drawn uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(draw(seed, name, *keys), F.lit(len(values))) + 1).cast("int"))


def digits(seed: int, name: str, n: int, *keys) -> Column:
    """``n`` random decimal digits as text (n <= 18)."""
    return F.lpad(F.pmod(draw(seed, name, *keys), F.lit(10 ** n)).cast("string"), n, "0")


def rating(seed: int, name: str, *keys) -> Column:
    """A rating from 1.00 to 4.99 in hundredths, about uniform."""
    return (between(seed, name, 100, 499, *keys).cast("decimal(10,0)") / 100).cast("decimal(5,2)")


def luhn_check_digit(body: Column, length: int) -> Column:
    """The Luhn check digit for a text of ``length`` digits.

    Counting from the right of the body, every first, third, ... digit is
    doubled (minus 9 when above 9), because the check digit will take the
    rightmost place.
    """
    chars = F.split(body, "")

    def digit(i):
        return F.element_at(chars, i).cast("int")

    total = F.aggregate(
        F.sequence(F.lit(1), F.lit(length)), F.lit(0),
        lambda acc, i: acc + F.when(
            F.pmod(F.lit(length) - i, F.lit(2)) == 0,
            digit(i) * 2 - F.when(digit(i) * 2 > 9, 9).otherwise(0)
        ).otherwise(digit(i)))
    return F.pmod(F.lit(10) - F.pmod(total, F.lit(10)), F.lit(10)).cast("string")


def luhn_valid(number: str) -> bool:
    """Plain Luhn test of a digit string."""
    total = 0
    for pos, ch in enumerate(reversed(number)):
        d = int(ch)
        if pos % 2 == 1:
            d = d * 2 - 9 if d * 2 > 9 else d * 2
        total += d
    return total % 10 == 0
