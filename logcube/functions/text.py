"""String Column expressions shared by the jobs: keys, users, hosts, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, including the ASCII separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip(col: Column | str) -> Column:
    """Trim all Unicode white space at both ends (Spark's trim only drops ' ')."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def norm_key(col: Column | str) -> Column:
    """Trimmed, lower-cased text: the join and grouping key for names."""
    return F.lower(strip(col))


def norm_user(col: Column | str = "cs_username") -> Column:
    """A request's user: the name trimmed and lower-cased; blank becomes null."""
    k = norm_key(col)
    return F.when(k != "", k)


def to_long(col: Column | str) -> Column:
    """Whole number in text as a long; null when absent or not an integer."""
    c = _c(col)
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).try_cast("bigint"))


def base_name(col: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_c(col), r"([^/]*)$", 1)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
