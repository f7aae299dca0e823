"""Table-wide column rewrites: digests and trimming."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import CONTROL_AND_SPACE, strip_chars


def md5_hex(c) -> Column:
    """Lower-case hex MD5 of a string's UTF-8 bytes; null stays null.

    Unsalted MD5 is kept only to match digests already stored; it is not a safe way to
    store passwords, which is why :func:`digest_columns` takes the digest as a parameter.
    """
    return F.md5((F.col(c) if isinstance(c, str) else c).cast("binary"))


def digest_columns(df: DataFrame, columns: Sequence[str], digest: Callable[[Column], Column] = md5_hex) -> DataFrame:
    """Replace each of ``columns`` with its digest, keeping column order and other columns."""
    return df.withColumns({c: digest(F.col(c)) for c in columns})


def trim_columns(df: DataFrame, chars: str = CONTROL_AND_SPACE) -> DataFrame:
    """Strip leading and trailing characters U+0000..U+0020 from every string column.

    Unlike ``F.trim`` this also removes tabs, carriage returns and other control
    characters; no-break and other Unicode spaces stay. Null stays null.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: strip_chars(F.col(c), chars) for c in strings})
