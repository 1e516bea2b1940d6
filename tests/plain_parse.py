"""A plain-Python reading of raw proxy lines, used to check the Spark scans row by row."""

from __future__ import annotations

import datetime as dt

from logcube import schemas


def split_line(line: str) -> list[str | None]:
    """Fields on single spaces; quoted and bracketed runs are one field; '-' and '' are null."""
    fields, i, n = [], 0, len(line)
    while True:
        closed = False
        for opener, closer in (('"', '"'), ("[", "]")):
            if i < n and line[i] == opener:
                j = line.find(closer, i + 1)
                if j != -1 and (j + 1 == n or line[j + 1] == " "):
                    fields.append(line[i:j + 1])
                    i = j + 2
                    closed = True
                    break
        if closed:
            if i > n:
                break
            continue
        j = line.find(" ", i)
        if j == -1:
            fields.append(line[i:])
            break
        fields.append(line[i:j])
        i = j + 1
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1]
        out.append(None if f in ("-", "") else f)
    return out


def resolved_layout(cfg: dict) -> tuple[str, list[str]]:
    if cfg["new_schema"]:
        name, pad = schemas.NEW_SCHEMA_LAYOUT, False
    else:
        name, pad = cfg["layout"].strip(), bool(cfg["magic_space"])
    fields = schemas.LAYOUTS[name]
    return name, (schemas.padded(fields) if pad else list(fields))


def parse_time(rec: dict) -> dt.datetime | None:
    if "localtime" in rec:
        v = rec["localtime"]
        try:
            return dt.datetime.strptime(v, "[%d/%b/%Y:%H:%M:%S %z]").astimezone(
                dt.timezone.utc).replace(tzinfo=None)
        except (TypeError, ValueError):
            return None
    try:
        return dt.datetime.strptime(f"{rec['date']} {rec['time']}", "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError, KeyError):
        return None
