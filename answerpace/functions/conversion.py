"""Conversion of raw strings to the types declared in a schema."""

from pyspark.sql import Column
from pyspark.sql.types import IntegralType, StructField, TimestampType

from answerpace.functions import ColumnOrName, as_column
from answerpace.functions.dates import parse_timestamp
from answerpace.functions.text import parse_integer


def parse_as(text: ColumnOrName, field: StructField) -> Column:
    """Parse a string into a column with the type and name of ``field``; null if invalid."""
    if isinstance(field.dataType, IntegralType):
        value = parse_integer(text, field.dataType.simpleString())
    elif isinstance(field.dataType, TimestampType):
        value = parse_timestamp(text)
    else:
        value = as_column(text).try_cast(field.dataType)
    return value.alias(field.name)
