"""Run a DuckDB statement over a folder of tables and compare it with a Spark result."""

import datetime as dt
import glob
import math
import os

import duckdb


def run_sql(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dict):
        return ("d", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("d", tuple(_norm(x) for x in v.asDict().values()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def _key(row):
    return tuple(repr(x) if x[0] != "f" else ("f", round(x[1], 6)) for x in row)


def _close(a, b, tol):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if a[0] in ("l", "d") and b[0] == a[0]:
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, tol: float = 1e-9):
    """Assert the Spark DataFrame equals the DuckDB result as a multiset of rows."""
    cols, expected = run_sql(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    got.sort(key=lambda r: repr(_key(r)))
    exp.sort(key=lambda r: repr(_key(r)))
    for g, e in zip(got, exp):
        assert all(_close(a, b, tol) for a, b in zip(g, e)), f"{g} != {e}"
