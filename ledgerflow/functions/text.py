"""Text forms of values, as the comparison and restatement reports print them.

* strings as stored (an empty string is treated as NULL by the callers that ask for it),
* numbers in plain decimal notation with no exponent, no trailing fractional zeros, no
  trailing point and no zero before the point: ``10``, ``100.25``, ``.5``, ``-.5``, ``0``,
* timestamps as ``yyyy-MM-dd HH:mm:ss``, dates as ``yyyy-MM-dd``,
* NULL stays NULL.

All of it is built from JVM-side Column expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# Trailing zeros of a fraction (keeping the significant digits), or a fraction of only zeros.
_TRAILING_ZEROS = r"(\.[0-9]*[1-9])0+$|\.0+$"
# A zero integer part before the point, with an optional sign.
_LEADING_ZERO = r"^(-?)0\."


def blank_to_null(col: Column) -> Column:
    """NULL for an empty string, the value otherwise (blanks are kept)."""
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)


def render_decimal(col: Column) -> Column:
    """Plain text of a decimal or integral value (see the module docstring)."""
    text = F.regexp_replace(col.cast("string"), _TRAILING_ZEROS, "$1")
    text = F.regexp_replace(text, _LEADING_ZERO, "$1.")
    return F.when(text == F.lit("-0"), F.lit("0")).otherwise(text)


def render_floating(col: Column) -> Column:
    """Plain text of a float or double: its shortest digits, with the exponent written out as zeros."""
    text = col.cast("string")
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*$", ""), r"[-.]", "")
    exponent = F.coalesce(F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    # places before the point; the text has the point after its first digits
    whole = F.length(F.regexp_extract(text, r"^-?([0-9]+)\.", 1)) + exponent
    padded = F.when(whole <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)).otherwise(
        F.concat(F.rpad(F.substring(digits, F.lit(1), whole), whole, F.lit("0")), F.lit("."),
                 F.substring(digits, whole + 1, F.length(digits)), F.lit("0")))
    plain = F.concat(F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit("")), padded)
    return F.when(text.rlike("[0-9]"), render_decimal(plain)).otherwise(text)


def render_value(col: Column, dtype: T.DataType) -> Column:
    """Text form of ``col`` whose Spark type is ``dtype``."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.DecimalType, T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return render_decimal(col)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return render_floating(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, TIMESTAMP_FORMAT)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, DATE_FORMAT)
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    return col.cast("string")


def type_label(dtype: T.DataType) -> str:
    """Type name printed in a cell difference: VARCHAR2, NUMBER, DATE, else the Spark name."""
    if isinstance(dtype, T.StringType):
        return "VARCHAR2"
    if isinstance(dtype, T.NumericType):
        return "NUMBER"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "DATE"
    return dtype.simpleString().upper()
