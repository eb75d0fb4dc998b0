"""Compare a Spark result with DuckDB reference SQL over the same raw exports."""

import decimal
import os

import duckdb

TABLES = ["transaction_docs", "user_docs", "product_docs", "source_configs"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(x) for x in r) for r in df.select(*cols).collect()), key=_key)


def sql_rows(con, sql, columns=None):
    rel = con.sql(sql)
    if columns:
        rel = rel.select(", ".join(columns))
    return sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
