"""Strict parsing of CSV records stored in a string column.

Spark's CSV reader silently repairs malformed quoting and trims numbers, which hides errors an audit must report.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

from plantshift.functions.dates import parse_day_first

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_lines(text: Column) -> Column:
    """Split file contents into physical lines, stripping a leading byte-order mark. Null yields one empty line."""
    text = F.coalesce(text, F.lit(""))
    return F.split(
        F.when(
            text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
        ).otherwise(text),
        r"\r?\n",
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    tokens = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    plain_fields = F.split(record, ",")
    unquoted_fields = F.transform(tokens, _unquote)
    return F.when(~record.contains('"'), plain_fields).when(
        record.rlike(_RECORD_PATTERN), unquoted_fields
    )


def _unquote(token: Column) -> Column:
    unescaped = F.replace(
        token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(token.startswith('"'), unescaped).otherwise(token)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``; null unless it is in plain notation and fits the type without rounding."""
    if isinstance(data_type, DateType):
        return parse_day_first(text)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return F.when(
            text.rlike(rf"\A-?[0-9]++(\.[0-9]{{1,{data_type.scale}}})?\z"),
            text.try_cast(data_type),
        )
    return text
