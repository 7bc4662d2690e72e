"""Equal-width range partitions closed on the right, and partition labels.

For n partitions over [lo, hi], partition 0 is [lo, lo + w] and partition i is
(lo + i*w, lo + (i+1)*w], w = (hi - lo) / n; so a value v goes to
max(0, ceil((v - lo) * n / (hi - lo)) - 1).  The column version computes this
in exact decimal arithmetic (a float ceil can put a boundary value in the next
partition), and the Python version uses fractions for pruning bounds.  Both
never decrease as v grows, so pruning by the buckets of a query's endpoints is
safe.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type that holds any double in a rating-like range exactly as printed.
VALUE_DECIMAL = "decimal(24,17)"

# Prefixes of the partition names that lookups print, one per layout scheme.
PARTITION_PREFIXES = {"range": "RangeRatingsPart", "round_robin": "RoundRobinRatingsPart"}


def _dec(x: float | int) -> Column:
    return F.lit(Decimal(str(x)))


def range_bucket(value: Column, n: int | Column, lo: float = 0, hi: float = 5) -> Column:
    """Partition of ``value`` (assumed inside [lo, hi]) among n right-closed ranges.

    ``n`` is a positive integer or an integer column.
    """
    if isinstance(n, int) and n < 1:
        raise ValueError("n must be a positive integer")
    width = Fraction(str(hi)) - Fraction(str(lo))
    if width == 0:
        return F.lit(0)
    count = F.lit(Decimal(n)) if isinstance(n, int) else n.cast("decimal(10,0)")
    last = F.lit(n - 1) if isinstance(n, int) else n - 1
    w = _dec(hi) - _dec(lo)
    t = (value.cast(VALUE_DECIMAL) - _dec(lo)) * count
    approx = F.ceil(t / w)
    # The decimal quotient is rounded; step it to the exact ceiling.
    exact = (F.when((approx - 1) * w >= t, approx - 1)
             .when(approx * w < t, approx + 1)
             .otherwise(approx))
    slow = F.least(F.greatest(exact - 1, F.lit(0)), last).cast("int")
    twice_lo, twice_w = Fraction(str(lo)) * 2, width * 2
    if twice_lo.denominator != 1 or twice_w.denominator != 1:
        return slow
    # Half steps (the usual ratings) in whole numbers: 2v is exact in binary, so with
    # a = (2v - 2lo) * n and b = 2(hi - lo), ceil(a / b) is integer arithmetic:
    # a - (a mod b) is a multiple of b, and a remainder adds one.
    doubled = value * F.lit(2.0)
    halves = doubled.cast("long") - F.lit(int(twice_lo))
    n_long = F.lit(n).cast("long") if isinstance(n, int) else n.cast("long")
    b = F.lit(int(twice_w))
    a = halves * n_long
    rest = F.pmod(a, b)
    ceiling = ((a - rest) / b).cast("long") + F.when(rest > 0, 1).otherwise(0)
    fast = F.least(F.greatest(ceiling - 1, F.lit(0)), last)
    whole = (doubled == F.floor(doubled)) & (F.abs(doubled) < F.lit(float(1 << 52)))
    return F.when(whole, fast.cast("int")).otherwise(slow)


def range_bucket_of(x: float, n: int, lo: float = 0, hi: float = 5) -> int:
    """The same partition number, computed exactly on the driver."""
    width = Fraction(str(hi)) - Fraction(str(lo))
    if width == 0:
        return 0
    q = (Fraction(str(x)) - Fraction(str(lo))) * n / width
    return min(max(math.ceil(q) - 1, 0), n - 1)


def range_bounds(n: int, lo: float = 0, hi: float = 5) -> list[tuple[int, float, float]]:
    """(part, lower, upper) of each of n ranges, as doubles."""
    return [(i, (lo * n + i * (hi - lo)) / n, (lo * n + (i + 1) * (hi - lo)) / n)
            for i in range(n)]


def partition_label(scheme: str, part: Column) -> Column:
    """Printed partition name, such as RangeRatingsPart3."""
    return F.concat(F.lit(PARTITION_PREFIXES[scheme]), part.cast("string"))


def rating_text(rating: Column) -> Column:
    """A rating printed with one decimal: 5.0, 4.5, 2.0."""
    return F.format_string("%.1f", rating)
