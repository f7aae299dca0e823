"""Rendering records as text lines, as the stream jobs print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.text import utc_text


def _text(c: Column) -> Column:
    """A value as Java string concatenation prints it: null becomes 'null'."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def _as_col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def sensor_text(id_col="id", ts_col="ts", vc_col="vc") -> Column:
    """``WaterSensor{id='ID', ts=TS, vc=VC}`` with the id as stored and nulls printed as null."""
    return F.concat(F.lit("WaterSensor{id='"), _text(_as_col(id_col)), F.lit("', ts="),
                    _text(_as_col(ts_col)), F.lit(", vc="), _text(_as_col(vc_col)), F.lit("}"))


def labelled_line(label: Column, body: Column) -> Column:
    """A console line prefixed with the label of the output it belongs to: ``label> body``."""
    return F.concat(label, F.lit("> "), body)


def window_line(start: Column, end: Column, count: Column, items: Column) -> Column:
    """``S,E: N rows ===> [R1, R2, ...]`` with bounds to the millisecond in UTC."""
    return F.concat(utc_text(start), F.lit(","), utc_text(end), F.lit(": "), count.cast("string"),
                    F.lit(" rows ===> ["), F.array_join(items, ", "), F.lit("]"))
