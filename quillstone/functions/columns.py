"""Column jobs on strings, patterns, JSON, dates, numbers, arrays and vectors.

Each helper returns built-in Spark expressions (JVM-side, inside whole-stage codegen);
none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .parsing import col_of

# Validity patterns for common identifiers.
PATTERNS = {
    "email": r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$",
    "phone": r"^\+?[0-9][0-9 ()-]{6,}[0-9]$",
    "url": r"^https?://[^\s/$.?#].[^\s]*$",
    "ipv4": r"^((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])$",
}
URL_IN_TEXT = r"https?://[^\s\"'<>)]+"


def normalize_strings(df: DataFrame, rules: dict) -> DataFrame:
    """Per column a list of steps: 'trim', 'lower', 'upper', 'underscore' (spaces to
    underscores), ('substring', start, length) or ('concat', other, sep)."""
    out = df
    for col, steps in rules.items():
        c = F.col(col)
        for step in steps:
            if step == "trim":
                c = F.trim(c)
            elif step == "lower":
                c = F.lower(c)
            elif step == "upper":
                c = F.upper(c)
            elif step == "underscore":
                c = F.regexp_replace(c, r"\s+", "_")
            elif step[0] == "substring":
                c = F.substring(c, step[1], step[2])
            elif step[0] == "concat":
                c = F.concat_ws(step[2], c, F.col(step[1]))
        out = out.withColumn(col, c)
    return out


def match_patterns(df: DataFrame, col: str, kinds: Sequence[str] = ("email", "phone", "url", "ipv4"),
                   like: str | None = None) -> DataFrame:
    """Validity flags (``is_<kind>``) of a text column, and an optional LIKE flag."""
    c = F.trim(F.col(col))
    out = df.withColumns({f"is_{k}": F.coalesce(c.rlike(PATTERNS[k]), F.lit(False)) for k in kinds})
    if like is not None:
        out = out.withColumn("is_like", F.coalesce(F.col(col).like(like), F.lit(False)))
    return out


def extract_patterns(df: DataFrame, col: str) -> DataFrame:
    """Email user and domain, double-quoted strings and every URL in a text column."""
    c = F.col(col)
    return df.withColumns({
        "email_user": F.nullif(F.regexp_extract(c, r"([A-Za-z0-9._%+-]+)@([A-Za-z0-9.-]+\.[A-Za-z]{2,})", 1), F.lit("")),
        "email_domain": F.nullif(F.regexp_extract(c, r"([A-Za-z0-9._%+-]+)@([A-Za-z0-9.-]+\.[A-Za-z]{2,})", 2), F.lit("")),
        "quoted": F.regexp_extract_all(c, F.lit(r'"([^"]*)"'), 1),
        "urls": F.regexp_extract_all(c, F.lit(f"({URL_IN_TEXT})"), 1),
    })


def parse_json(df: DataFrame, col: str, schema: str, prefix: str = "") -> DataFrame:
    """Text (or bytes) JSON to typed columns; unparsable values give NULL fields."""
    parsed = F.from_json(F.col(col).cast("string"), schema)
    fields = df.select(parsed.alias("_j")).schema["_j"].dataType.fieldNames()
    return df.withColumn("_j", parsed).select(
        *df.columns, *[F.col(f"_j.{f}").alias(f"{prefix}{f}") for f in fields])


def nested_query(df: DataFrame, col: str, paths: dict, contains: dict | None = None) -> DataFrame:
    """JSON path lookups with casts (``{name: (path, type)}``) and array containment flags
    (``{name: (path, [values])}``: true when the JSON array holds every value)."""
    out = df.withColumns({name: F.get_json_object(col, path).cast(t) for name, (path, t) in paths.items()})
    for name, (path, values) in (contains or {}).items():
        arr = F.from_json(F.get_json_object(col, path), "array<string>")
        out = out.withColumn(name, F.forall(F.array(*[F.lit(v) for v in values]),
                                            lambda v: F.coalesce(F.array_contains(arr, v), F.lit(False))))
    return out


def date_features(df: DataFrame, ts: str, as_of: str, lookback_days: int | None = None) -> DataFrame:
    """Date, year, month, hour, day of week, month start, days and months to ``as_of``;
    optionally keep only the look-back window before ``as_of``."""
    t = F.col(ts)
    ref = F.lit(as_of).cast("timestamp")
    out = df.withColumns({
        f"{ts}_date": F.to_date(t), f"{ts}_year": F.year(t), f"{ts}_month": F.month(t),
        f"{ts}_hour": F.hour(t), f"{ts}_dow": F.dayofweek(t), f"{ts}_month_start": F.date_trunc("month", t),
        f"days_to_{ts}": F.datediff(F.to_date(ref), F.to_date(t)),
        f"months_to_{ts}": F.months_between(ref, t)})
    if lookback_days is not None:
        out = out.filter((t >= ref - F.expr(f"INTERVAL {int(lookback_days)} DAYS")) & (t < ref))
    return out


def numeric_features(df: DataFrame, exprs: dict) -> DataFrame:
    """Named arithmetic with safe division, rounding, clamping and decimal casts, written as
    ``{name: ("ratio", a, b)}``, ``("round", col, digits)``, ``("clamp", col, lo, hi)``,
    ``("cents", col)``."""
    out = {}
    for name, spec in exprs.items():
        kind = spec[0]
        if kind == "ratio":
            out[name] = F.try_divide(F.col(spec[1]).cast("double"), F.col(spec[2]))
        elif kind == "round":
            out[name] = F.round(spec[1] if isinstance(spec[1], Column) else F.col(spec[1]), spec[2])
        elif kind == "clamp":
            out[name] = F.least(F.greatest(F.col(spec[1]), F.lit(spec[2])), F.lit(spec[3]))
        elif kind == "cents":
            out[name] = (F.round(F.col(spec[1]).cast("decimal(38,10)"), 2) * 100).cast("bigint")
    return df.withColumns(out)


# ---------------------------------------------------------------- arrays and vectors

def array_build(n: Column | int, kind: str = "range", start: float = 0.0, stop: float = 1.0,
                value: float = 0.0, index: Column | int = 0) -> Column:
    """Array columns: 0..n-1 ('range'), n evenly spaced values from start to stop
    ('linspace'), n copies of a value ('full') or an identity row ('eye')."""
    n = F.lit(n) if isinstance(n, int) else n
    seq = F.sequence(F.lit(0), n - 1)
    if kind == "range":
        return seq
    if kind == "linspace":
        step = (F.lit(stop) - F.lit(start)) / F.greatest(n - 1, F.lit(1))
        return F.transform(seq, lambda i: F.lit(start) + i * step)
    if kind == "full":
        return F.array_repeat(F.lit(value), n)
    if kind == "eye":
        idx = F.lit(index) if isinstance(index, int) else index
        return F.transform(seq, lambda i: F.when(i == idx, 1.0).otherwise(0.0))
    raise ValueError(kind)


def array_mask(col: str | Column, predicate, replace: float | None = None, start: int | None = None,
               length: int | None = None) -> Column:
    """Select elements by a predicate (``replace`` None) or set matching elements to
    ``replace``; optionally slice first (1-based ``start``)."""
    arr = col_of(col)
    if start is not None:
        arr = F.slice(arr, start, length)
    if replace is None:
        return F.filter(arr, predicate)
    return F.transform(arr, lambda x: F.when(predicate(x), F.lit(replace)).otherwise(x))


def array_reshape(col: str | Column, rows: int, cols: int, order: str = "C") -> Column:
    """A flat array as an array of ``rows`` arrays of ``cols`` values, in C (row-major) or
    F (column-major) order."""
    arr = col_of(col)
    r_idx = F.sequence(F.lit(0), F.lit(rows - 1))
    c_idx = F.sequence(F.lit(0), F.lit(cols - 1))
    if order == "C":
        return F.transform(r_idx, lambda r: F.transform(c_idx, lambda c: F.element_at(arr, r * cols + c + 1)))
    return F.transform(r_idx, lambda r: F.transform(c_idx, lambda c: F.element_at(arr, c * rows + r + 1)))


def transpose(col: str | Column, rows: int, cols: int) -> Column:
    m = col_of(col)
    return F.transform(F.sequence(F.lit(0), F.lit(cols - 1)),
                       lambda c: F.transform(F.sequence(F.lit(0), F.lit(rows - 1)),
                                             lambda r: F.element_at(F.element_at(m, r + 1), c + 1)))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def vector_math(a: str | Column, b: str | Column) -> dict:
    """Element-wise sum, difference and product, dot product and Euclidean distance."""
    x, y = col_of(a), col_of(b)
    return {
        "sum": F.zip_with(x, y, lambda p, q: p + q), "diff": F.zip_with(x, y, lambda p, q: p - q),
        "product": F.zip_with(x, y, lambda p, q: p * q), "dot": dot(x, y),
        "distance": F.sqrt(F.aggregate(F.zip_with(x, y, lambda p, q: (p - q) * (p - q)), F.lit(0.0),
                                       lambda acc, v: acc + v))}


def matmul_small(col: str | Column, matrix: Sequence[Sequence[float]]) -> Column:
    """One row vector times a small constant matrix (inlined into the expression)."""
    x = col_of(col)
    out_cols = len(matrix[0])
    terms = []
    for j in range(out_cols):
        column = F.array(*[F.lit(float(matrix[i][j])) for i in range(len(matrix))])
        terms.append(dot(x, column))
    return F.array(*terms)


def project(vector: str | Column, columns: str | Column) -> Column:
    """A vector times a matrix given as an array of its columns, in double precision.

    Null elements, and places that only one side has, add nothing. A null vector gives null.
    """
    x = col_of(vector)
    each = F.transform(col_of(columns), lambda column: F.aggregate(
        F.zip_with(x, column, lambda p, q: F.coalesce(p.cast("double") * q, F.lit(0.0))), F.lit(0.0), lambda total, v: total + v))
    return F.when(x.isNotNull(), each)
