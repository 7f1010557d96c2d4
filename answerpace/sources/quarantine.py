"""Quarantine handling for malformed or invalid input lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.sources import files
from answerpace.sources.scratch import write_parquet

MALFORMED = "malformed"


class RejectedInputError(ValueError):
    """Raised in strict mode when an input record fails validation."""


def quarantine(lines: DataFrame, path: str, strict: bool = False) -> None:
    """Write the rows of ``lines`` with a non-null rejection ``reason`` to ``path``.

    Strict mode then raises an error quoting one of them. :data:`MALFORMED` lines never trigger
    the error, because they contain no record to validate.
    """
    rejects = write_parquet(lines.filter(F.col("reason").isNotNull()), path)
    invalid_row = (
        rejects.filter(F.col("reason") != MALFORMED).first() if strict else None
    )
    if invalid_row is not None:
        raise RejectedInputError(
            f"{invalid_row.reason}: {invalid_row.line!r} (all rejects are in {path})"
        )


def write_split_by_validity(
    df: DataFrame,
    is_invalid: Column,
    columns: Sequence[Column],
    folder: str,
    file_format: str,
) -> None:
    """Write each row's ``columns`` to ``<folder>/sound`` or ``<folder>/faulty`` in a single pass.

    Writing valid and invalid rows separately would read and parse the whole input twice.
    """
    labeled = df.select(
        *columns, F.when(is_invalid, "faulty").otherwise("sound").alias("verdict")
    )
    labeled.write.partitionBy("verdict").format(file_format).save(folder)
    for status in ("sound", "faulty"):
        files.make_folder(df.sparkSession, f"{folder}/verdict={status}")
        files.move(df.sparkSession, f"{folder}/verdict={status}", f"{folder}/{status}")
