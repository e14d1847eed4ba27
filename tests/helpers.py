"""Shared helpers: read a landed table with pandas and compare row sets."""

import collections
import datetime as dt

import pyarrow.parquet as pq


def table_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def spark_bag(df):
    return bag(df.collect())


def distinct_records(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())
