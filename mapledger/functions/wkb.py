"""Little-endian WKB for points, read and written with Spark expressions.

Spark has no cast between a double and its IEEE 754 bits, so the bits are
derived arithmetically (sign, exponent, mantissa) and printed as hex; the
reverse path parses the hex back. Both stay inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_NORMAL = 2.2250738585072014e-308
_MIN_SUBNORMAL = 5e-324
_TWO_52 = float(1 << 52)

# WKB geometry type codes.
WKB_POINT, WKB_LINESTRING, WKB_POLYGON = 1, 2, 3


def _double_bits(x: Column) -> Column:
    """IEEE 754 bit pattern of a double as a long (finite values)."""
    ax = F.abs(x)
    e0 = F.floor(F.log2(ax)).cast("int")
    # log2 may be one off near powers of two: scale, then correct by one step.
    m0 = ax / F.pow(F.lit(2.0), e0)
    adj = F.when(m0 >= 2.0, F.lit(1)).when(m0 < 1.0, F.lit(-1)).otherwise(F.lit(0))
    mant = ((m0 / F.pow(F.lit(2.0), adj) - 1.0) * _TWO_52).cast("long")
    normal = F.shiftleft((e0 + adj + 1023).cast("long"), 52).bitwiseOR(mant)
    magnitude = (F.when(ax < _MIN_NORMAL, (ax / _MIN_SUBNORMAL).cast("long"))
                 .otherwise(normal))
    sign = F.when(x < 0, F.shiftleft(F.lit(1).cast("long"), 63)).otherwise(F.lit(0).cast("long"))
    return sign.bitwiseOR(magnitude)


def _swap_hex_bytes(h: Column, nbytes: int) -> Column:
    """Reverse the byte order of a hex string of ``nbytes`` bytes.

    Reversing the text reverses the nibbles; swapping each character pair
    back restores the nibble order inside every byte.
    """
    return F.regexp_replace(F.reverse(F.substring(h, 1, 2 * nbytes)), "(.)(.)", "$2$1")


def double_le_hex(x: Column) -> Column:
    """16 hex digits of a double in little-endian byte order."""
    return _swap_hex_bytes(F.lpad(F.hex(_double_bits(x)), 16, "0"), 8)


def uint32_le_hex(n: Column) -> Column:
    """8 hex digits of an unsigned 32-bit integer in little-endian order."""
    return _swap_hex_bytes(F.lpad(F.hex(n.cast("long")), 8, "0"), 4)


def wkb_point(lon: Column, lat: Column) -> Column:
    """Little-endian WKB of a point; NULL when either coordinate is NULL."""
    body = F.concat(F.lit("0101000000"), double_le_hex(lon), double_le_hex(lat))
    return F.when(lon.isNull() | lat.isNull(), F.lit(None).cast("binary")).otherwise(F.unhex(body))


def _hex_to_long(h: Column) -> Column:
    return F.conv(h, 16, 10).cast("long")


def le_hex_to_double(h: Column) -> Column:
    """Parse 16 little-endian hex digits back into a double."""
    be = _swap_hex_bytes(h, 8)
    hi = _hex_to_long(F.substring(be, 1, 8))
    lo = _hex_to_long(F.substring(be, 9, 8))
    sign = F.when(F.shiftright(hi, 31).bitwiseAND(1) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exp = F.shiftright(hi, 20).bitwiseAND(0x7FF)
    mant = F.shiftleft(hi.bitwiseAND(0xFFFFF), 32) + lo
    normal = (1.0 + mant / _TWO_52) * F.pow(F.lit(2.0), exp - 1023)
    sub = mant * _MIN_SUBNORMAL
    return sign * F.when(exp == 0, sub).otherwise(normal)


def wkb_type(wkb: Column) -> Column:
    """Geometry type code of a little-endian WKB value (1 point, 2 line, 3 polygon)."""
    return _hex_to_long(_swap_hex_bytes(F.substring(F.hex(wkb), 3, 8), 4)).cast("int")


def wkb_point_lon(wkb: Column) -> Column:
    """Longitude (x) of a little-endian WKB point."""
    return le_hex_to_double(F.substring(F.hex(wkb), 11, 16))


def wkb_point_lat(wkb: Column) -> Column:
    """Latitude (y) of a little-endian WKB point."""
    return le_hex_to_double(F.substring(F.hex(wkb), 27, 16))


def wkb_count_at(wkb: Column, byte_offset: int) -> Column:
    """Unsigned 32-bit little-endian count stored at ``byte_offset``."""
    return _hex_to_long(_swap_hex_bytes(F.substring(F.hex(wkb), 2 * byte_offset + 1, 8), 4))


def wkb_from_wkt_point(text: Column):
    """(lon, lat) columns parsed from ``POINT (x y)`` text."""
    pattern = r"POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)"
    return (F.regexp_extract(text, pattern, 1).cast("double"),
            F.regexp_extract(text, pattern, 2).cast("double"))


def wkt_point(lon: Column, lat: Column) -> Column:
    """``POINT (x y)`` text of a point."""
    return F.concat(F.lit("POINT ("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")"))
