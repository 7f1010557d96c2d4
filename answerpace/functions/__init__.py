"""Column expressions that use only Spark built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def prevent_filter_pushdown(value: Column) -> Column:
    """Stop a later filter from re-evaluating an expensive ``select`` or ``withColumn`` expression.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot inline
    a generator, so the value is produced by exploding a single-element array.
    """
    return F.explode(F.array(value))
