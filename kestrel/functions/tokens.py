"""Tokenizing lines the way ``String.split`` on a single character does.

Rules: split at every delimiter; empty tokens before or between delimiters
stay; empty tokens after the last non-delimiter are dropped; an empty line
gives one empty token; a line made only of delimiters gives none; a null
line gives none. ``pos`` is the 0-based index of the token in its line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_tokens(line: Column | str, delimiter: str = " ") -> Column:
    """Array of tokens of ``line`` (null for a null line)."""
    col = F.col(line) if isinstance(line, str) else line
    pattern = re.escape(delimiter)
    if len(delimiter) == 1:
        stripped = F.rtrim(col, F.lit(delimiter))
    else:
        stripped = F.regexp_replace(col, f"(?:{pattern})+\\z", "")
    return (F.when(col == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def token_count(line: Column | str, delimiter: str = " ") -> Column:
    """Number of tokens of ``line``; 0 for a null line."""
    return F.coalesce(F.size(split_tokens(line, delimiter)), F.lit(0)).cast("long")


def explode_tokens(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",),
                   delimiter: str = " ", word: str = "word", pos: str = "pos") -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (int) and ``word``."""
    return df.select(*keep, F.posexplode(split_tokens(line, delimiter)).alias(pos, word))
