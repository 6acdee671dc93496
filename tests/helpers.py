"""Test helpers: build change envelopes by hand and compare DataFrames with DuckDB results."""

from __future__ import annotations

import math

from tideline.schemas import LANDED_ENVELOPE_SCHEMA

FIELDS = ("id", "transactionno", "date", "productno", "productname", "price", "quantity", "customerno", "country")


def row(id, transactionno=1, date="1/2/2025", productno=10, productname="MUG", price=2.5, quantity=3,
        customerno=100, country="United Kingdom", **changes):
    r = dict(id=id, transactionno=transactionno, date=date, productno=productno, productname=productname,
             price=price, quantity=quantity, customerno=customerno, country=country)
    r.update(changes)
    return tuple(r[f] for f in FIELDS)


def envelope(op, key, ts, lsn=None, after=None, before=None, table="order_lines", enq="2025-06-01T00:00:00.0000000Z",
             landing_file="f1"):
    """One landed change envelope as a tuple in LANDED_ENVELOPE_SCHEMA order."""
    if after is None and op != "d":
        after = row(key)
    if op == "d" and before is None:
        before = (key,) + (None,) * 8
    source = ("2.5", "pgsql", "src", ts, "false", "db", "public", table, 1, lsn, None)
    return (before, after, source, op, ts, None, "2025-06-01T01:00:00.0000000Z", 0, enq, landing_file)


def changes_df(spark, envelopes):
    return spark.createDataFrame(envelopes, LANDED_ENVELOPE_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return round(v, 2) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
