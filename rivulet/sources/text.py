"""UTF-8 text files as one record per line, in batch or as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One string column named ``value``: the line without its newline.
TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path``.

    Only ``\\n`` separates lines (the reader's default would also split on ``\\r``), so
    tabs and carriage returns stay in the values; empty lines give empty strings.
    """
    return spark.read.schema(TEXT_SCHEMA).option("lineSep", "\n").text(path)


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of files arriving in ``path``.

    Each file is read once: the query's checkpoint records the files already processed,
    so a restart resumes without re-reading them.
    """
    reader = spark.readStream.schema(TEXT_SCHEMA).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (for demos only: the socket source is not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
