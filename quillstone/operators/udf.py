"""Hooks for users' own Python functions, vectorised through Arrow.

``apply_function`` wraps a pandas function of one or more columns as a ``pandas_udf``;
``map_batches`` runs a per-partition function over Arrow batches with a setup step, and
turns a failure in a batch into an error column instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_function(df: DataFrame, fn: Callable[..., pd.Series], inputs: Sequence[str], return_type: str,
                   name: str) -> DataFrame:
    """Add ``name`` = fn(*input series) evaluated batch by batch (scalar, struct or map result)."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in inputs]))


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame, object], pd.DataFrame], schema: str,
                setup: Callable[[], object] | None = None) -> DataFrame:
    """Run ``fn(batch, resource)`` on every Arrow batch, with ``setup()`` called once per
    partition; a failing batch yields its rows' keys with an ``error`` message.

    ``schema`` must contain an ``error string`` column.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup() if setup else None
        for batch in batches:
            try:
                out = fn(batch, resource)
                out["error"] = None
                yield out
            except Exception as exc:
                failed = batch.iloc[:, :1].copy()
                failed["error"] = f"{type(exc).__name__}: {exc}"
                yield failed.reindex(columns=[c.split()[0] for c in schema.split(",")])
    return df.mapInPandas(run, schema)
