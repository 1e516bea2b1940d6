"""Splitting raw log lines into positional fields, as JVM-side expressions.

Fields are separated by single spaces, so two spaces in a row stand for an
empty field (the blank pad some sites write before ``sc_status``).  A field
wrapped in double quotes may hold spaces and loses its quotes; a bracketed
``[...]`` time is one field.  ``-`` and empty fields are null.

The split is one ``regexp_extract_all`` per line: each match is a field that
starts at the line start or right after a space and ends at the next space or
the line end.  It runs inside the JVM and needs no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted run, a bracketed run, or anything up to the next space.
FIELD_PATTERN = r'(?<=^| )(?:"[^"]*"|\[[^\]]*\]|[^ ]*)(?= |$)'


def split_fields(line: Column | str) -> Column:
    """The raw text of every field of a line, quotes still on."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(c, F.lit(FIELD_PATTERN), 0)


def clean_field(token: Column) -> Column:
    """A field's value: quotes removed, and ``-`` or empty turned into null."""
    unquoted = F.when(
        (F.length(token) >= 2) & token.startswith('"') & token.endswith('"'),
        token.substr(F.lit(2), F.length(token) - 2),
    ).otherwise(token)
    return F.when((unquoted == "-") | (unquoted == ""), F.lit(None)).otherwise(unquoted)


def field_values(tokens: Column) -> Column:
    """Every field's value (see :func:`clean_field`) as an array."""
    return F.transform(tokens, clean_field)


def field_at(tokens: Column, pos: Column | int) -> Column:
    """The cleaned value of the field at a 0-based position; null when out of range.

    Jobs take only the fields they need this way, so the cleanup stays an
    ordinary generated expression instead of a lambda over every field.
    """
    p = F.lit(pos) if isinstance(pos, int) else pos
    return clean_field(F.get(tokens, p))


def is_comment(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.startswith("#")


def is_empty(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c == ""


def is_data_line(line: Column | str) -> Column:
    """A data line is non-empty and does not start with '#'."""
    c = F.col(line) if isinstance(line, str) else line
    return (c != "") & ~c.startswith("#")
