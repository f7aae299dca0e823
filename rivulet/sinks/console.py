"""Labelled text lines for a console or a text sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def print_lines(lines: DataFrame, checkpoint: str | None = None) -> StreamingQuery:
    """Stream a ``line`` (or ``value``) column to the console sink, untruncated."""
    col = "line" if "line" in lines.columns else "value"
    writer = lines.select(col).writeStream.format("console").option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a batch of lines as UTF-8 text files, one line per row."""
    col = "line" if "line" in lines.columns else "value"
    lines.select(col).write.mode("errorifexists").option("lineSep", "\n").text(path)
