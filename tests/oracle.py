"""Run a query and its equivalent DuckDB SQL over the same Parquet tables and compare."""

import datetime
import os

import duckdb


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con


def _norm(value):
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 12)
    return value


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)


def assert_matches(df, con, sql):
    columns, expected = rows_of_sql(con, sql)
    assert df.columns == columns
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    assert got == expected
