"""Window operators: calendars, running values, ranks, period changes, sequence windows.

Windows are partitioned on a key whose groups stay bounded (a category's days, a
customer's months). Where a key may be hot, ``chunked_running`` runs the window
inside (key, chunk) slices and adds per-chunk offsets computed on the small
(key, chunk) summary, so no single task sorts a whole hot key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _materialize(df: DataFrame) -> DataFrame:
    """Range bounds are sampled from the data, so a plan that used a range-partitioned frame
    twice could place a row in different partitions in its two branches; reading both
    branches from one materialisation keeps the partition ids consistent."""
    from ..session import materialize
    return materialize(df)


def fill_date_gaps(df: DataFrame, keys: Sequence[str], date: str, start: str, end: str,
                   sums: Sequence[str], last_date_name: str | None = None,
                   zero: dict | None = None) -> DataFrame:
    """Dense calendar per key between ``start`` and ``end`` (inclusive).

    The calendar is generated from the distinct keys with ``explode(sequence())``;
    measures are zero-filled and the last date with data is carried forward.
    """
    zero = zero or {}
    key_set = df.select(*keys).distinct()
    cal = key_set.select(*keys, F.explode(F.sequence(F.to_date(F.lit(start)),
                                                     F.to_date(F.lit(end)))).alias(date))
    out = cal.join(df, [*keys, date], "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(zero.get(c, 0)).cast(dict(df.dtypes)[c]))
                           for c in sums})
    if last_date_name:
        w = Window.partitionBy(*keys).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
        present = df.select(*keys, date, F.lit(True).alias("_has")).distinct()
        out = (out.join(present, [*keys, date], "left")
               .withColumn(last_date_name, F.last(F.when(F.col("_has"), F.col(date)), True).over(w))
               .drop("_has"))
    return out


def running_total(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], col: str,
                  name: str = "running_total", frame: str = "rows") -> DataFrame:
    """Cumulative sum; ROWS frame, or RANGE (ties share a value)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    w = (w.rowsBetween(Window.unboundedPreceding, 0) if frame == "rows"
         else w.rangeBetween(Window.unboundedPreceding, 0))
    return df.withColumn(name, F.sum(col).over(w))


def moving_average(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], col: str,
                   n: int, name: str | None = None) -> DataFrame:
    """Mean of this row and up to n - 1 previous rows."""
    w = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(1 - n, 0)
    return df.withColumn(name or f"moving_avg_{n}", F.avg(col).over(w))


def period_change(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], col: str) -> DataFrame:
    """Previous and next value, difference and percent change (2 decimals, NULL when previous is 0)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    prev = F.lag(col).over(w)
    return (df.withColumn("prev_value", prev).withColumn("next_value", F.lead(col).over(w))
            .withColumn("change", F.col(col) - F.col("prev_value"))
            .withColumn("pct_change", F.round(F.try_divide(
                (F.col(col) - F.col("prev_value")) * 100, F.col("prev_value")).cast("double"), 2)))


def first_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], col: str) -> DataFrame:
    w = (Window.partitionBy(*keys).orderBy(*order_by)
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (df.withColumn(f"first_{col}", F.first(col).over(w))
            .withColumn(f"last_{col}", F.last(col).over(w)))


def rank_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], tie: Sequence[Column]) -> DataFrame:
    """row_number (ties broken by ``tie``), rank and dense_rank."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    w_total = Window.partitionBy(*keys).orderBy(*order_by, *tie)
    return (df.withColumn("row_num", F.row_number().over(w_total))
            .withColumn("rank", F.rank().over(w))
            .withColumn("dense_rank", F.dense_rank().over(w)))


def partition_stat(df: DataFrame, keys: Sequence[str], col: str, fn: str = "max") -> DataFrame:
    """Group statistic on every row (the decorrelated scalar subquery)."""
    w = Window.partitionBy(*keys)
    return df.withColumn(f"{fn}_{col}", getattr(F, fn)(col).over(w))


def chunked_running(df: DataFrame, keys: Sequence[str], chunk: Column, order_by: Sequence[Column],
                    sums: dict, count_name: str | None = None) -> DataFrame:
    """Row number and running sums per key, computed inside (key, chunk) slices.

    ``chunk`` must be monotone in the order (for example the month of the order time).
    Each slice is windowed on its own; per-chunk totals, summed over earlier chunks of
    the key on the small (key, chunk) summary, become offsets added back by a join.
    """
    keys = list(keys)
    staged = df.withColumn("_chunk", chunk)
    w = (Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
         .rowsBetween(Window.unboundedPreceding, 0))
    local = staged
    if count_name:
        local = local.withColumn(count_name, F.row_number().over(
            Window.partitionBy(*keys, "_chunk").orderBy(*order_by)))
    for name, col in sums.items():
        local = local.withColumn(name, F.sum(col).over(w))
    totals = staged.groupBy(*keys, "_chunk").agg(
        F.count("*").alias("_n"), *[F.sum(col).alias(f"_t_{name}") for name, col in sums.items()])
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.sum(f"_t_{name}").over(before).alias(f"_off_{name}") for name in sums])
    out = local.join(offsets, [*keys, "_chunk"])
    if count_name:
        out = out.withColumn(count_name, (F.col(count_name) + F.col("_off_n")).cast("int"))
    for name in sums:
        out = out.withColumn(name, F.col(name) + F.coalesce(F.col(f"_off_{name}"), F.lit(0)))
    return out.drop("_chunk", "_off_n", *[f"_off_{n}" for n in sums])


def resample_hourly(df: DataFrame, ts: str, value: str, pct: float = 0.95) -> DataFrame:
    """Per hour from the first to the last hour: count, mean and continuous percentile of
    ``value``; empty hours carry count 0 and NULL statistics."""
    from .aggregates import with_percentiles
    rows = df.select(F.date_trunc("hour", ts).alias("hour"), value)
    hourly = with_percentiles(rows, ["hour"], value, {f"p{int(pct * 100)}_{value}": pct}, [
        F.count("*").alias("events"), F.avg(value).alias(f"avg_{value}")])
    bounds = hourly.agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
    cal = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return (cal.join(hourly, "hour", "left")
            .withColumn("events", F.coalesce("events", F.lit(0)).cast("bigint")))


def sequence_windows(df: DataFrame, keys: Sequence[str], order_by: str, col: str,
                     size: int = 50, horizon: int = 1) -> DataFrame:
    """Supervised pairs: ``size`` past values and the next ``horizon`` values per position.

    Two ROWS frames collect the inputs and targets; only full windows are kept, so a
    series of n points gives n - size - horizon + 1 rows.
    """
    w_in = Window.partitionBy(*keys).orderBy(order_by).rowsBetween(-size, -1)
    w_out = Window.partitionBy(*keys).orderBy(order_by).rowsBetween(0, horizon - 1)
    return (df.withColumn("inputs", F.collect_list(F.col(col).cast("double")).over(w_in))
            .withColumn("targets", F.collect_list(F.col(col).cast("double")).over(w_out))
            .filter((F.size("inputs") == size) & (F.size("targets") == horizon))
            .withColumnRenamed(order_by, "target_day")
            .select(*keys, "target_day", "inputs", "targets"))


def with_row_index(df: DataFrame, order_by: Sequence[str], name: str = "row_index",
                   partitions: int | None = None) -> DataFrame:
    """Dense zero-based position in a total order, without a single-partition window.

    Rows are shuffled once, into ranges of the order, and sorted there. Spark's increasing id
    then holds the range in its upper bits and the place within it in the lower 33. Places are
    shifted by the row counts of all earlier ranges (a list as long as the partition count).
    """
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order_by)
    placed = _materialize(ranged.sortWithinPartitions(*order_by).withColumn("_id", F.monotonically_increasing_id()))
    local = placed.withColumns({"_part": F.shiftright("_id", 33),
                                "_local": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}).drop("_id")
    counts = local.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_local") + F.col("_off")).cast("long"))
            .drop("_part", "_local", "_off"))


def slice_rows(df: DataFrame, order_by: Sequence[str], start: int, stop: int,
               invert: bool = False) -> DataFrame:
    """Keep (or drop) positions [start, stop) of a total order."""
    indexed = with_row_index(df, order_by, "_pos")
    inside = (F.col("_pos") >= start) & (F.col("_pos") < stop)
    return indexed.filter(~inside if invert else inside).drop("_pos")


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], sums: dict[str, Column],
                   partitions: int | None = None) -> DataFrame:
    """Running sums (whole numbers or doubles, null as 0) per key in ``order``, this row included.

    Rows are shuffled once, into ranges of keys and order, and each range is scanned in its
    order. Only the first key of a range can have rows before it, so what must be added is one
    row per range. No key is ever gathered into one task. Rows equal in keys and order are added
    in any order.
    """
    keys, names = list(keys), list(sums)
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    staged = df.withColumns(sums)
    columns_in = staged.columns
    ranged = staged.repartitionByRange(*([partitions] if partitions else []), *keys, *order) if keys or order else staged
    schema = T.StructType([*staged.schema.fields, T.StructField("_part", T.IntegerType()), T.StructField("_at", T.LongType()),
                           T.StructField("_first", T.BooleanType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, group, before, carried = TaskContext.get().partitionId(), 0, 0, None, dict.fromkeys(names, 0)
        for batch in filter(len, batches):
            changed = np.zeros(len(batch), bool)
            for key in keys:
                column = batch[key]
                other = pa.concat_arrays([before[key] if before else column[:1], column[:-1]])
                same = pc.or_(pc.fill_null(pc.equal(column, other), False), pc.and_(column.is_null(), other.is_null()))
                changed |= ~same.to_numpy(zero_copy_only=False)
            groups = group + changed.cumsum()
            columns = {name: batch[name] for name in columns_in}
            for name in names:
                total = pd.Series(pc.fill_null(batch[name], 0).to_numpy(zero_copy_only=False)).groupby(groups).cumsum().to_numpy(copy=True)
                total[groups == group] += carried[name]
                carried[name] = total[-1]
                columns[name] = pa.array(total, batch[name].type)
            yield pa.record_batch([*columns.values(), pa.array(np.full(len(batch), part), pa.int32()),
                                   pa.array(at + np.arange(len(batch))), pa.array(groups == 0)], schema.names)
            at, group, before = at + len(batch), groups[-1], {key: batch[key][-1:] for key in keys}

    scanned = _materialize(ranged.sortWithinPartitions(*keys, *order).mapInArrow(scan, schema))
    edge = F.struct(*keys, *names, F.lit(0).alias("_none"))
    edges = scanned.groupBy("_part").agg(F.min_by(edge, "_at").alias("low"), F.max_by(edge, "_at").alias("high"))
    # Each range has its first key, where sums from before are due, and then its last key with its sums.
    marks = edges.select("_part", F.inline(F.array(*[
        F.struct(*[side[key].alias(key) for key in keys], *[value(side, name).alias(name) for name in names], F.lit(last).alias("_last"))
        for side, last, value in ((F.col("low"), 0, lambda side, name: side[name] * 0), (F.col("high"), 1, lambda side, name: side[name]))])))
    earlier = Window.partitionBy(*keys).orderBy("_part", "_last").rowsBetween(Window.unboundedPreceding, -1)
    due = marks.withColumns({f"_due_{name}": F.coalesce(F.sum(name).over(earlier), F.lit(0)) for name in names})
    due = due.filter("_last = 0").select("_part", *[f"_due_{name}" for name in names])
    types = dict(staged.dtypes)
    return scanned.join(F.broadcast(due), "_part").withColumns({
        name: F.when(F.col("_first"), F.col(name) + F.col(f"_due_{name}")).otherwise(F.col(name)).cast(types[name]) for name in names
    }).select(*staged.columns)


def prefix_sums(df: DataFrame, keys: Sequence[str], order_col: str, values: Sequence[str],
                descending: bool = False, partitions: int | None = None) -> DataFrame:
    """Running sums ``cum_*`` of ``values`` per key in ``order_col`` order (rows unique on key and order)."""
    order = F.desc(order_col) if descending else F.asc(order_col)
    return running_totals(df, keys, [order], {f"cum_{v}": F.col(v) for v in values}, partitions)


def position_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Zero-based position of each row within its key group in ``order`` (rows ordered totally by ``order``)."""
    placed = running_totals(df, keys, order, {name: F.lit(1).cast("long")}, partitions)
    return placed.withColumn(name, F.col(name) - 1)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, salt_of: str,
                    name: str = "rank", buckets: int = 64) -> DataFrame:
    """The first ``k`` rows per group in ``order`` (which must be a total order), ranked.

    Rows are first cut to k per (group, hash bucket of ``salt_of``) and only those
    candidates are ranked per group, so a group holding most of the rows is never sorted
    in one task and the final window sees at most k x buckets rows per group.
    """
    group = list(group)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_of)), F.lit(buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(name, F.row_number().over(final)).filter(F.col(name) <= k)
