"""Column expressions that convert cell bytes to typed values and back.

Cell stores keep every value as raw bytes and leave the type to the reader.
These helpers do the conversions as built-in Spark expressions, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_31 = 2147483648
_TWO_POW_32 = 4294967296


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(b: Column | str) -> Column:
    """Decode bytes as UTF-8; each invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(b).cast("string"))


def utf8_bytes(s: Column | str) -> Column:
    """Encode text as UTF-8 bytes."""
    return _col(s).cast("binary")


def _unsigned32(b: Column) -> Column:
    return F.conv(F.hex(b), 16, 10).cast("bigint")


def int32_from_bytes(b: Column | str) -> Column:
    """Read a 4-byte big-endian two's-complement int; any other length gives null."""
    b = _col(b)
    u = _unsigned32(b)
    signed = F.when(u >= _TWO_POW_31, u - _TWO_POW_32).otherwise(u)
    return F.when(F.octet_length(b) == 4, signed.cast("int"))


def int32_to_bytes(i: Column | str) -> Column:
    """Write an int as 4 big-endian two's-complement bytes."""
    masked = _col(i).cast("bigint").bitwiseAND(F.lit(_TWO_POW_32 - 1))
    return F.unhex(F.lpad(F.hex(masked), 8, "0"))


def float32_from_bytes(b: Column | str) -> Column:
    """Read a 4-byte big-endian IEEE 754 float, widened to double.

    The bit fields are decoded arithmetically; every step is exact in double
    precision, so the result equals the float's value widened to double.
    Any length other than 4 gives null.
    """
    b = _col(b)
    bits = _unsigned32(b)
    sign = F.when(bits >= _TWO_POW_31, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = F.shiftright(bits, 23).bitwiseAND(F.lit(0xFF))
    mantissa = bits.bitwiseAND(F.lit(0x7FFFFF)).cast("double")
    normal = (F.lit(1.0) + mantissa / F.lit(8388608.0)) * F.pow(F.lit(2.0), exponent - 127)
    subnormal = mantissa / F.lit(8388608.0) * F.pow(F.lit(2.0), F.lit(-126))
    special = F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    magnitude = (
        F.when(exponent == 0, subnormal)
        .when(exponent == 255, special)
        .otherwise(normal)
    )
    value = F.when(magnitude.isNaN(), magnitude).otherwise(sign * magnitude)
    return F.when(F.octet_length(b) == 4, value)


def double_to_bytes(d: Column | str) -> Column:
    """Write a double as 8 big-endian IEEE 754 bytes (raw bits)."""
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), _col(d).cast("double"))
    return F.unhex(F.lpad(F.hex(bits.cast("bigint")), 16, "0"))


def double_from_bytes(b: Column | str) -> Column:
    """Read 8 big-endian IEEE 754 bytes as a double; any other length gives null."""
    b = _col(b)
    bits = F.conv(F.hex(b), 16, -10).cast("bigint")
    value = F.reflect(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bits).cast("double")
    return F.when(F.octet_length(b) == 8, value)


def decimal_text_bytes(n: Column | str) -> Column:
    """Write a number as its decimal text in UTF-8 bytes."""
    return _col(n).cast("string").cast("binary")


def java_trim(s: Column | str) -> Column:
    """Strip leading and trailing characters at or below U+0020.

    Spark's ``trim`` removes only spaces; this also removes tabs, line breaks
    and the other control characters, like ``String.trim`` on the JVM.
    """
    return F.regexp_replace(_col(s), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
