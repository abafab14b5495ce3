"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

TIME_OPEN = {"updated_at"}

# Session time zone of the test session: results must not depend on it.
SESSION_TZ = "America/Los_Angeles"


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def spark_rows(df, columns):
    """Rows of a Spark DataFrame as normalised tuples (timestamps read back in UTC)."""
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(_norm(_utc(r[c])) for c in columns))
    return out


def _utc(v):
    # collect() returns naive datetimes in the Python process's local zone.
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in cur.fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(actual, expected, label=""):
    a, e = Counter(actual), Counter(expected)
    missing, extra = list((e - a).elements()), list((a - e).elements())
    # Rows that differ only by float rounding at the last kept digit still match.
    for row in list(missing):
        hit = next((x for x in extra if _close(row, x)), None)
        if hit is not None:
            missing.remove(row)
            extra.remove(hit)
    if missing or extra:
        raise AssertionError(
            f"{label}: {len(actual)} rows vs {len(expected)} expected\n"
            f"missing (first 10): {missing[:10]}\nunexpected (first 10): {extra[:10]}"
        )


def compare(df, con, sql, label="", ignore=TIME_OPEN):
    """Compare on the columns the SQL states; columns whose value is left open
    (processing times) are simply absent from the SQL."""
    stated = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert set(stated) <= set(df.columns), f"{label}: SQL columns {stated} not in {df.columns}"
    columns = [c for c in df.columns if c not in ignore and c in stated]
    assert_same(spark_rows(df, columns), duck_rows(con, sql, columns), label)
