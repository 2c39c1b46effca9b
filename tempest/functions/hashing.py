"""The JVM string hash as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def jvm_string_hash_fold(c: Column | str, factor: int = 1) -> Column:
    """31-based hash over UTF-16 code units, times ``factor``, wrapped to 32 bits.

    ``h`` starts at 0 and takes ``h = (31 * h + unit) mod 2^32`` for each code
    unit in order; the result is ``(h * factor) mod 2^32`` read as a signed
    32-bit integer. Everything runs in 64-bit arithmetic without overflow: the
    factor is split into 16-bit halves before multiplying.
    """
    s = F.col(c) if isinstance(c, str) else c
    return _times_factor(_fold31(s), factor)


def _fold31(s: Column) -> Column:
    hx = F.hex(F.encode(s, "UTF-16BE"))
    n_units = (F.length(hx) / 4).cast("int")
    units = F.transform(
        F.sequence(F.lit(0), n_units - 1),
        lambda i: F.conv(hx.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("bigint"),
    )
    h = F.aggregate(units, F.lit(0).cast("bigint"),
                    lambda acc, u: F.pmod(acc * 31 + u, F.lit(_TWO_32)))
    return F.when(n_units == 0, F.lit(0).cast("bigint")).otherwise(h)


def _times_factor(h: Column, factor: int) -> Column:
    """``(h * factor) mod 2^32`` as a signed 32-bit int, for ``0 <= h < 2^32``."""
    f = factor % _TWO_32
    f_hi, f_lo = f >> 16, f & 0xFFFF
    prod = F.pmod(F.pmod(h * f_hi, F.lit(_TWO_32)) * 65536 + h * f_lo, F.lit(_TWO_32))
    return F.when(prod >= _TWO_31, prod - _TWO_32).otherwise(prod).cast("int")


def jvm_string_hash(c: Column | str, factor: int = 1) -> Column:
    """The same hash computed by the JDK's own ``String.hashCode`` (as specified for
    the language: the 31-based fold over UTF-16 units), called natively through
    ``reflect`` once per row; :func:`jvm_string_hash_fold` is the portable form."""
    s = F.col(c) if isinstance(c, str) else c
    h = F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), s).cast("bigint")
    return _times_factor(F.pmod(h, F.lit(_TWO_32)), factor)
