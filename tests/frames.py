"""Helpers comparing query results as multisets of rows."""

import datetime as dt
import math

import duckdb

TABLES = ("yellow_taxi", "green_taxi", "yellow_staging", "green_staging", "fhv_trips", "fhvhv_trips",
          "ingest_control", "taxi_zones")


def duck(source_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in columns]
    return normalise([tuple(r[i] for i in idx) for r in rel.fetchall()])


def assert_same(actual, expected):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
