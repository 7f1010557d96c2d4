"""Hadoop SequenceFiles with double keys and text values.

Spark has no DataFrame source for the format, so this is the only module that uses RDDs.
"""

from pyspark.sql import DataFrame, SparkSession

from answerpace.functions import ColumnOrName, as_column

_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
_KEY_CLASS = "org.apache.hadoop.io.DoubleWritable"
_VALUE_CLASS = "org.apache.hadoop.io.Text"


def sink_sequence_file(
    df: DataFrame, key: ColumnOrName, value: ColumnOrName, path: str
) -> None:
    """Write one uncompressed file per partition. Keys and values must be non-null."""
    records = df.select(
        as_column(key).cast("double").alias("key"),
        as_column(value).cast("string").alias("value"),
    )
    records.rdd.map(tuple).saveAsNewAPIHadoopFile(
        path,
        _OUTPUT_FORMAT,
        _KEY_CLASS,
        _VALUE_CLASS,
        conf={"mapreduce.output.fileoutputformat.compress": "false"},
    )


def scan_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read SequenceFiles as ``(key, value)``."""
    rdd = spark.sparkContext.sequenceFile(path, _KEY_CLASS, _VALUE_CLASS)
    return spark.createDataFrame(rdd, "key double, value string", verifySchema=False)
