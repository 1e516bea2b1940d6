"""Splitting whole request URLs into their parts with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme://[user@]host[:port][/path][?query][#fragment]
_URL = r"^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?(?:#.*)?$"


def split_url(col: Column | str) -> dict[str, Column]:
    """Scheme, host, port, path, query and extension of a URL.

    The host drops any user part and port; port is the digits after ':' in
    the authority (null if none); path runs from the first '/' after the
    authority up to '?' or '#'; query is the text after '?' up to '#' (null
    if none); extension follows the last '.' of the last path segment (null if
    none).  Every part is null when the text is not a URL.
    """
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(_URL) & (F.regexp_extract(c, _URL, 2) != "")

    def part(i: int) -> Column:
        return F.regexp_extract(c, _URL, i)

    port = part(3)
    path = part(4)
    has_query = F.regexp_extract(c, r"^[^#]*(\?)", 1) == "?"
    last_segment = F.regexp_extract(path, r"([^/]*)$", 1)
    ext = F.regexp_extract(last_segment, r"\.([^.]*)$", 1)
    return {
        "scheme": F.when(ok, part(1)),
        "host": F.when(ok, part(2)),
        "port": F.when(ok & (port != ""), port),
        "path": F.when(ok, path),
        "query": F.when(ok & has_query, part(5)),
        "extension": F.when(ok & last_segment.contains("."), ext),
    }
