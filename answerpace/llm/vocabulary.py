"""Locate tokenizer files and broadcast them to the executors."""

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from answerpace.sources import files

# Tokenizers process distinct words, and larger slices of text have proportionally fewer of them.
TOKENIZER_SLICE_SIZE = 4 << 20
_MAX_FILE_BYTES = 64 << 20


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder of {file_name}"
        )
    return f"{str(directory).rstrip('/')}/{file_name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a local file or URI (up to 64 MB), so executors need no local copy."""
    uri = str(path) if "://" in str(path) else f"file://{os.path.abspath(path)}"
    file_system, hadoop_path = files.resolve_path(spark, uri)
    if file_system.getFileStatus(hadoop_path).getLen() > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    stream = file_system.open(hadoop_path)
    try:
        return spark.sparkContext.broadcast(bytes(stream.readAllBytes()))
    finally:
        stream.close()
