"""Strict parsing of CSV records.

`from_csv` silently repairs malformed quoting and requires one schema for all rows, so it cannot
detect malformed lines across files with different headers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.numeric import is_finite

# Candidate types for schema inference, ordered from narrowest to widest.
TYPES = ("bigint", "double", "string")

# A field is either quoted, with inner quotes doubled, or contains no commas or quotes.
# The quantifiers are possessive, so matching stays linear and iterative on very long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
# When detecting record boundaries, only a leading quote opens a field, as in most CSV readers.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_UNCLOSED_FIELD_PATTERN}"[^,]*+|[^",][^,]*+)?,)*+{_UNCLOSED_FIELD_PATTERN}\z'


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field. A stray mid-field quote does not open one."""
    prefixed_line = F.concat(F.lit('"'), line) if starts_inside else line
    return F.when(
        line.contains('"'), prefixed_line.rlike(_ENDS_IN_QUOTES_PATTERN)
    ).otherwise(starts_inside)


def split_record(line: Column) -> Column:
    """Split a line into raw fields, keeping quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    has_valid_quoting = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def to_number(value: Column) -> Column:
    """Parse a decimal number (optional sign, point and exponent) as a finite double, else null."""
    is_decimal = value.rlike(
        r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
    )
    number = F.when(is_decimal, value.try_cast("double"))
    return F.when(is_finite(number), number)


def type_rank(value: Column) -> Column:
    """Return the index in `TYPES` of the narrowest type that fits the value, or null if empty."""
    is_integer = value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast("long").isNotNull()
    return (
        F.when(is_integer, 0).when(to_number(value).isNotNull(), 1).when(value != "", 2)
    )


def to_integer(value: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer, else null."""
    return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("long"))
