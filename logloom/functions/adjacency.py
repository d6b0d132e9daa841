"""Parsing of adjacency text lines: ``uid, friend friend ...``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional sign, then digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Separators between friend ids: runs of spaces or tabs.
TOKEN_SEPARATOR = r"[ \t]+"


def stripped_line(value) -> Column:
    """The line without leading or trailing white space."""
    c = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def uid_text(line: Column) -> Column:
    """Text before the first comma, trimmed of spaces and tabs."""
    return F.regexp_replace(F.substring_index(line, ",", 1), r"^[ \t]+|[ \t]+$", "")


def friend_tokens(line: Column) -> Column:
    """Tokens after the first comma, split on runs of spaces or tabs, empty ones removed."""
    rest = F.substring(line, F.instr(line, ",") + 1, F.lit(2_147_483_647))
    return F.filter(F.split(rest, TOKEN_SEPARATOR), lambda t: t != F.lit(""))


def as_long(token: Column) -> Column:
    """The token as a long if it is a decimal integer that fits, else null."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))
