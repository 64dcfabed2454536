"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "weather_messages",
    "device_profiles",
    "weather_history",
    "people",
    "shoppers",
    "products",
    "crm_messages",
    "crm_touches",
    "purchases",
]


def _spark_column(field: T.StructField):
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(t, T.DateType):
        return c.cast("string")
    if isinstance(t, (T.DecimalType, T.FloatType)):
        return c.cast("double")
    if isinstance(t, T.BinaryType):
        return F.lower(F.hex(c))
    if isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = [_spark_column(f).alias(f.name) for f in df.schema.fields]
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    # A zone with daylight saving: the SQL must not depend on the session time zone.
    con.execute("SET TimeZone = 'America/New_York'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q})")
        elif t == "DATE":
            exprs.append(f"strftime({q}, '%Y-%m-%d')")
        elif t.startswith("DECIMAL") or t in ("FLOAT", "REAL"):
            exprs.append(f"CAST({q} AS DOUBLE)")
        elif t == "BLOB":
            exprs.append(f"lower(hex({q}))")
        elif t.endswith("[]"):
            exprs.append(f"CAST(to_json({q}) AS VARCHAR)")
        elif t == "HUGEINT":
            exprs.append(f"CAST({q} AS BIGINT)")
        else:
            exprs.append(q)
    del rel
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM ({sql}) AS _result").fetchall()
    return names, [tuple(r) for r in rows]


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (2, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (4, f"{v:.6g}")
    return (5, str(v))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(tables_dir, sql)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    assert len(s_rows) == len(d_rows), f"row count {len(s_rows)} vs {len(d_rows)}"
    s_sorted = sorted(s_rows, key=lambda r: [_key(v) for v in r])
    d_sorted = sorted(d_rows, key=lambda r: [_key(v) for v in r])
    bad = [(a, b) for a, b in zip(s_sorted, d_sorted) if not all(_same(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"
