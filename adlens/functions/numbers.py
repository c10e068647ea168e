"""Typing of raw text fields the way the JVM number parsers accept them.

Spark's own casts are looser than the JVM parsers the log format was defined
with: a cast trims spaces from integers and accepts ``inf`` and ``nan`` as
doubles.  Each cast is therefore guarded by a regular expression of the
exact accepted syntax, and only text that passes the guard is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An int field: optional sign and ASCII digits, nothing else (range is
# checked by the cast, which yields NULL outside 32 bits).
INT_SYNTAX = r"\A[+-]?[0-9]+\z"

# A double field: the floating-point literal syntax of java.lang.Double
# (decimal with optional exponent, hexadecimal with binary exponent,
# optional f/F/d/D suffix, NaN, Infinity), with optional leading and
# trailing characters up to U+0020, which that parser trims.
DOUBLE_SYNTAX = (
    r"\A[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:"
    r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
    r")[fFdD]?)[\x00-\x20]*\z"
)


def parsed_int(text: Column) -> Column:
    """The int value of ``text``, or NULL when it is not a valid int."""
    return F.when(text.rlike(INT_SYNTAX), text.try_cast("int"))


def parsed_double(text: Column) -> Column:
    """The double value of ``text``, or NULL when it is not a valid double."""
    return F.when(text.rlike(DOUBLE_SYNTAX), text.try_cast("double"))


def parsed(text: Column, type_name: str) -> Column:
    """Parse ``text`` as ``int``, ``double`` or keep it as ``string``."""
    if type_name == "int":
        return parsed_int(text)
    if type_name == "double":
        return parsed_double(text)
    return text


def lenient(text: Column, type_name: str) -> Column:
    """Typed value, with an unparseable number replaced by 0."""
    if type_name == "string":
        return text
    zero = F.lit(0).cast(type_name)
    return F.coalesce(parsed(text, type_name), zero)


def strict(text: Column, type_name: str, column_name: str) -> Column:
    """Typed value; an unparseable number fails the running job."""
    if type_name == "string":
        return text
    value = parsed(text, type_name)
    message = F.concat(
        F.lit(f"unparseable {type_name} in log column {column_name}: '"),
        F.coalesce(text, F.lit("<null>")), F.lit("'"))
    return F.when(value.isNotNull(), value).otherwise(F.raise_error(message).cast(type_name))


def is_bad(text: Column, type_name: str) -> Column:
    """True when a numeric field does not parse (strings are never bad)."""
    if type_name == "string":
        return F.lit(False)
    return parsed(text, type_name).isNull()
