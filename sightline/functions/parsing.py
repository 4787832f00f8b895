"""Text-to-type parsing with fixed grammars and defaults.

Spark's own casts are lenient (they trim spaces, read ``yes`` and ``1`` as
true, accept date-only timestamps), so every cast here is guarded by a
regular expression that states the accepted grammar exactly; the cast then
only has to reject values out of range (64-bit overflow, impossible calendar
dates).  All of it runs as JVM expressions inside whole-stage code generation.

Regular expressions are anchored with ``\\A`` and ``\\z`` so that a trailing
line break is not accepted the way ``$`` would accept it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optional sign and decimal digits only: no spaces, point or exponent.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Optional surrounding spaces and sign; digits with an optional point and
# fraction (one side may be empty, not both) and an optional exponent; or
# NaN / Infinity in any letter case.
DOUBLE_TEXT = r"(?i)\A *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|infinity) *\z"

# YYYY-MM-DD HH:MM:SS, a T allowed for the space, up to six fraction digits.
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: str | Column, type_name: str = "bigint") -> Column:
    """True when the text is in the integer grammar and fits ``type_name``."""
    c = _col(c)
    return c.rlike(INTEGER_TEXT) & c.try_cast(type_name).isNotNull()


def parse_integer(c: str | Column, type_name: str = "bigint") -> Column:
    """The integer value, or NULL outside the grammar or the type's range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def parse_double(c: str | Column) -> Column:
    """The floating-point value, or NULL outside the grammar."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_TEXT), F.trim(c).try_cast("double"))


def parse_boolean(c: str | Column) -> Column:
    """True exactly for ``true`` in any letter case; otherwise false (NULL too)."""
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))


def parse_timestamp(c: str | Column) -> Column:
    """A ``timestamp_ntz`` for a well-formed, real calendar time; else NULL."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_date(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


_INTEGER_TYPES = {T.ByteType: "tinyint", T.ShortType: "smallint",
                  T.IntegerType: "int", T.LongType: "bigint"}


def coerce_column(c: str | Column, target: T.DataType, with_default: bool = True) -> Column:
    """Text converted to ``target``; unparsable numbers and flags take defaults.

    Integers become 0, floating point 0.0 and booleans false when the text is
    outside the grammar, too large or NULL.  Timestamps and dates are NULL
    then.  Other types use Spark's ``try_cast`` with no default.
    """
    c = _col(c)
    for kind, name in _INTEGER_TYPES.items():
        if isinstance(target, kind):
            value = parse_integer(c, name)
            return F.coalesce(value, F.lit(0).cast(name)) if with_default else value
    if isinstance(target, (T.DoubleType, T.FloatType)):
        value = parse_double(c).cast(target)
        return F.coalesce(value, F.lit(0.0).cast(target)) if with_default else value
    if isinstance(target, T.BooleanType):
        return parse_boolean(c)
    if isinstance(target, T.TimestampNTZType):
        return parse_timestamp(c)
    if isinstance(target, T.TimestampType):
        return parse_timestamp(c).cast("timestamp")
    if isinstance(target, T.DateType):
        return parse_date(c)
    if isinstance(target, T.StringType):
        return c.cast("string")
    return c.try_cast(target)


def coerce(df: DataFrame, schema: T.StructType) -> DataFrame:
    """One ``select`` that converts every column named in ``schema`` by name.

    Columns already of the target type pass through unchanged; text columns
    are parsed with :func:`coerce_column`.  Columns are output in schema order.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"cannot coerce: missing columns {missing}")
    out = []
    for f in schema.fields:
        source = df.schema[f.name].dataType
        if source == f.dataType:
            out.append(F.col(f.name))
        elif isinstance(source, T.StringType):
            out.append(coerce_column(f.name, f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*out)
