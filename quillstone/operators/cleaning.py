"""Projection, filtering, deduplication and cleaning operators.

Keyed deduplication is an aggregate (``max_by``/``min_by`` over a struct) rather than
a window, so Spark can combine map-side before the shuffle and never sorts whole
partitions just to keep one row per key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.rules import SALARY_RANGE, bucketize

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None,
            rename: dict | None = None, derive: dict | None = None) -> DataFrame:
    """Select, drop, rename and add computed columns in one projection."""
    if keep:
        df = df.select(*keep)
    if drop:
        df = df.drop(*drop)
    if rename:
        df = df.withColumnsRenamed(rename)
    if derive:
        df = df.withColumns({k: (v if isinstance(v, Column) else F.expr(v)) for k, v in derive.items()})
    return df


def filter_rows(df: DataFrame, predicate: Column | str | None = None,
                equals: dict | None = None) -> DataFrame:
    """Filter by a predicate and/or a map of equalities (None values are skipped)."""
    if predicate is not None:
        df = df.filter(predicate)
    for column, value in (equals or {}).items():
        if value is not None:
            df = df.filter(F.col(column) == F.lit(value))
    return df


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              earliest: bool = False) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order`` tuple.

    Remaining columns break ties, so the choice is deterministic.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    # One struct, ordering columns first: max/min picks the newest (oldest) row and the
    # remaining columns break ties, with a single copy of the row in the buffer.
    row = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    agg = F.min if earliest else F.max
    picked = df.groupBy(*keys).agg(agg(row).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None,
                order: Sequence[str] | None = None, keep: str = "first") -> DataFrame:
    """Whole-row deduplication, or keyed deduplication that requires an explicit order."""
    if not keys:
        return df.dropDuplicates()
    if not order:
        raise ValueError("keyed deduplication needs an order to choose the kept row")
    return latest_by(df, keys, order, earliest=(keep == "first"))


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how="any", subset=subset)


def null_mask(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """0/1 missing flag per cell (NaN counts as missing for floating columns)."""
    types = dict(df.dtypes)
    exprs = []
    for c in cols:
        missing = F.col(c).isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(c)
        exprs.append(missing.cast("int").alias(f"{c}_missing"))
    return df.select(*df.columns, *exprs)


def fill_nulls(df: DataFrame, strategy: dict) -> DataFrame:
    """Fill per column with a constant, ``"mean"`` of the column, or ``("column", other)``.

    Means come from one aggregate over all columns, cross-joined as a single row.
    """
    means = [c for c, s in strategy.items() if s == "mean"]
    out = df
    if means:
        stats = df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in means])
        out = out.crossJoin(F.broadcast(stats))
    exprs = {}
    for c, s in strategy.items():
        if s == "mean":
            exprs[c] = F.coalesce(F.col(c), F.col(f"_mean_{c}")).cast(dict(df.dtypes)[c])
        elif isinstance(s, tuple) and s[0] == "column":
            exprs[c] = F.coalesce(F.col(c), F.col(s[1]))
        else:
            exprs[c] = F.coalesce(F.col(c), F.lit(s))
    out = out.withColumns(exprs)
    return out.select(*df.columns)


def clean_table(df: DataFrame, key: str, salary: str | None = "salary") -> DataFrame:
    """Drop null keys, trim strings, turn NaN into 0 with other numeric gaps, band the salary."""
    out = df.filter(F.col(key).isNotNull())
    exprs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            exprs.append(F.trim(c).alias(field.name))
        elif field.name != key and isinstance(field.dataType, NUMERIC_TYPES):
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                c = F.when(F.isnan(c), None).otherwise(c)
            exprs.append(F.coalesce(c, F.lit(0)).cast(field.dataType).alias(field.name))
        else:
            exprs.append(c)
    out = out.select(*exprs)
    if salary:
        out = out.withColumn("salary_range", bucketize(salary, SALARY_RANGE, null_label="Unknown"))
    return out


def quarantine(df: DataFrame, rules: Iterable[tuple[str, Column]]) -> DataFrame:
    """Attach ``reasons`` (names of every broken rule, in rule order) and ``is_valid``."""
    flags = [F.when(broken, F.lit(name)) for name, broken in rules]
    reasons = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (df.withColumn("reasons", reasons)
            .withColumn("is_valid", F.size("reasons") == 0))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append rows by column name, keeping duplicates; missing columns become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    return union_all(dfs).distinct()


def update_where(df: DataFrame, condition: Column, assignments: dict) -> DataFrame:
    """Conditional update: assigned columns take the new value where ``condition`` holds."""
    return df.withColumns({c: F.when(condition, v if isinstance(v, Column) else F.lit(v))
                           .otherwise(F.col(c)) for c, v in assignments.items()})


def downcast_types(df: DataFrame, category_ratio: float = 0.5) -> DataFrame:
    """Narrowest type per numeric column whose limits strictly contain its minimum and
    maximum (tinyint, smallint, int, bigint; float for doubles within float range and
    precision is not checked), and string columns whose distinct share is below
    ``category_ratio`` flagged as categories. One aggregate over all columns."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    stats = df.agg(F.count("*").alias("_n"),
                   *[F.min(c).cast("double").alias(f"lo_{c}") for c in numeric],
                   *[F.max(c).cast("double").alias(f"hi_{c}") for c in numeric],
                   *[F.countDistinct(c).alias(f"nd_{c}") for c in strings])
    items = []
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    for f in df.schema.fields:
        c = f.name
        if c in numeric:
            lo, hi = F.col(f"lo_{c}"), F.col(f"hi_{c}")
            if isinstance(f.dataType, integral):
                target = (F.when((lo > -128) & (hi < 127), "tinyint")
                          .when((lo > -32768) & (hi < 32767), "smallint")
                          .when((lo > -2147483648) & (hi < 2147483647), "int").otherwise("bigint"))
            else:
                target = F.when((F.abs(lo) < 3.4e38) & (F.abs(hi) < 3.4e38), "float").otherwise("double")
            items.append(F.struct(F.lit(c).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                  target.alias("suggested_type"), F.lit(False).alias("is_category")))
        elif c in strings:
            items.append(F.struct(F.lit(c).alias("column_name"), F.lit("string").alias("data_type"),
                                  F.when(F.col(f"nd_{c}") < category_ratio * F.col("_n"), "category")
                                  .otherwise("string").alias("suggested_type"),
                                  (F.col(f"nd_{c}") < category_ratio * F.col("_n")).alias("is_category")))
    return stats.select(F.explode(F.array(*items)).alias("x")).select("x.*")


def interpolate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], col: str,
                name: str | None = None) -> DataFrame:
    """Linear interpolation of NULL values by row position within each key: interior gaps
    are filled on the line between the neighbouring known values, leading gaps stay NULL
    and trailing gaps repeat the last known value.

    Positions come from ``position_within`` (range partitions plus offsets) and the
    neighbouring known values from windows inside (key, position block) slices with the
    block summaries carried across blocks, so a hot key is spread over its blocks.
    """
    from pyspark.sql import Window
    from .windows import position_within
    keys = list(keys)
    name = name or f"{col}_filled"
    block = 4096
    placed = position_within(df, keys, list(order_by), "_pos").withColumn("_blk", F.floor(F.col("_pos") / block))
    known = F.when(F.col(col).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(col).cast("double").alias("v")))
    w_prev = Window.partitionBy(*keys, "_blk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    w_next = Window.partitionBy(*keys, "_blk").orderBy("_pos").rowsBetween(0, Window.unboundedFollowing)
    local = (placed.withColumn("_k", known)
             .withColumn("_prev", F.last("_k", ignorenulls=True).over(w_prev))
             .withColumn("_next", F.first("_k", ignorenulls=True).over(w_next)))
    summary = placed.withColumn("_k", known).groupBy(*keys, "_blk").agg(
        F.max_by("_k", F.when(F.col("_k").isNotNull(), F.col("_pos"))).alias("_last"),
        F.min_by("_k", F.when(F.col("_k").isNotNull(), F.col("_pos"))).alias("_first"))
    w_before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    w_after = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(*keys, "_blk",
                           F.last("_last", ignorenulls=True).over(w_before).alias("_cprev"),
                           F.first("_first", ignorenulls=True).over(w_after).alias("_cnext"))
    j = local.join(carry, [*keys, "_blk"])
    prev = F.coalesce("_prev", "_cprev")
    nxt = F.coalesce("_next", "_cnext")
    filled = (F.when(F.col(col).isNotNull(), F.col(col).cast("double"))
              .when(prev.isNull(), F.lit(None).cast("double"))
              .when(nxt.isNull(), prev["v"])
              .otherwise(prev["v"] + (nxt["v"] - prev["v"]) * (F.col("_pos") - prev["p"]) / (nxt["p"] - prev["p"])))
    return j.withColumn(name, filled).select(*df.columns, name)


def apply_steps(df: DataFrame, steps: Sequence[dict]) -> DataFrame:
    """Run a list of steps: {'select': [...]}, {'filter': 'sql predicate'},
    {'add_column': (name, 'sql expr')}, {'aggregate': (keys, {'out': 'sql agg'})},
    {'join': (other_df, on, how)}. Expressions are Spark SQL, parsed by Spark."""
    out = df
    for step in steps:
        (kind, arg), = step.items()
        if kind == "select":
            out = out.select(*arg)
        elif kind == "filter":
            out = out.filter(F.expr(arg))
        elif kind == "add_column":
            out = out.withColumn(arg[0], F.expr(arg[1]))
        elif kind == "aggregate":
            keys, aggs = arg
            out = out.groupBy(*keys).agg(*[F.expr(e).alias(n) for n, e in aggs.items()])
        elif kind == "join":
            other, on, how = arg
            out = out.join(other, on, how)
        else:
            raise ValueError(f"unknown step {kind}")
    return out


def apply_policy(df: DataFrame, rule) -> Column:
    """Evaluate a nested rule over a table's columns: ('and', r1, r2, ...), ('or', ...),
    ('not', r), or a leaf (column, op, value) with op in = != < <= > >= in between."""
    kind = rule[0]
    if kind in ("and", "or"):
        parts = [apply_policy(df, r) for r in rule[1:]]
        out = parts[0]
        for p in parts[1:]:
            out = (out & p) if kind == "and" else (out | p)
        return out
    if kind == "not":
        return ~apply_policy(df, rule[1])
    col, op, value = rule
    c = F.col(col)
    ops = {"=": lambda: c == value, "!=": lambda: c != value, "<": lambda: c < value,
           "<=": lambda: c <= value, ">": lambda: c > value, ">=": lambda: c >= value,
           "in": lambda: c.isin(list(value)), "between": lambda: c.between(value[0], value[1])}
    return F.coalesce(ops[op](), F.lit(False))
