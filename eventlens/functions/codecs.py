"""Column-level codecs: record bytes, node addresses and numbers in payloads.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 2 ** 31
_TWO_32 = 2 ** 32

# Plain decimal text: optional sign, digits with an optional fraction, or a
# bare fraction, optionally with an exponent. "NaN", "Infinity", hex and text
# are not numbers here even though a double cast would accept some of them.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_from_bytes(b: str | Column) -> Column:
    """Read exactly 4 bytes as a big-endian two's-complement int32; else null."""
    b = _col(b)
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(F.length(b) == 4, signed.cast("int"))


def int32_to_bytes(v: str | Column) -> Column:
    """Write an int32 as 4 big-endian two's-complement bytes.

    Values outside the int32 range give null rather than wrapping, so callers
    can route them to a reject output.
    """
    v = _col(v).cast("bigint")
    in_range = (v >= -_TWO_31) & (v < _TWO_31)
    return F.when(in_range, F.unhex(F.lpad(F.hex(v.bitwiseAND(F.lit(_TWO_32 - 1))), 8, "0")))


def utf8_text(b: str | Column) -> Column:
    """Decode bytes as UTF-8 text (null stays null)."""
    return _col(b).cast("string")


def utf8_bytes(s: str | Column) -> Column:
    """Encode text as UTF-8 bytes (null stays null)."""
    return F.encode(_col(s), "UTF-8")


def address_text(b: str | Column) -> Column:
    """A 16-byte address as 8 groups of 4 lowercase hex digits joined by colons.

    No zero compression, so equal addresses always give equal text.
    """
    h = F.lower(F.hex(_col(b)))
    return F.concat_ws(":", *[F.substring(h, 1 + 4 * i, 4) for i in range(8)])


def decimal_number(text: str | Column) -> Column:
    """Text trimmed of white space read as a decimal number; else null."""
    t = F.btrim(_col(text), F.lit(" \t\n\v\f\r"))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def json_number(payload: str | Column, path: str, allow_numeric_string: bool = False) -> Column:
    """The JSON number at ``path`` (e.g. ``$.fields.temperature``) as a double.

    Payloads that are not one whole JSON object, a missing or null field, and non-numeric values
    give null. A JSON string holding a decimal number counts only when ``allow_numeric_string`` is
    set. Of a repeated field, the last value counts.
    """
    names = path.split(".")[1:]
    leaf = kind = "string" if allow_numeric_string else "double"
    for name in reversed(names):
        kind = f"struct<`{name}`: {kind}>"
    # The parser stops after the first value; inside brackets, text after it is an error or one
    # more value. The fold over these names the parser once, so that each payload is parsed once.
    text = F.when(_col(payload).rlike(r"\}\s*$"), F.concat(F.lit("["), _col(payload), F.lit("]")))
    values = F.from_json(text, f"array<{kind}>", _STRICT_JSON)

    def add(seen: Column, value: Column) -> Column:
        for name in names:
            value = value.getField(name)
        return F.struct((seen["n"] + 1).alias("n"), value.alias("value"))
    none = F.struct(F.lit(0).alias("n"), F.lit(None).cast(leaf).alias("value"))
    only = F.aggregate(values, none, add, lambda seen: F.when(seen["n"] == 1, seen["value"]))
    return decimal_number(only) if allow_numeric_string else only
