"""Partitioning helpers for CPU-heavy narrow stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's default parallelism when its
    scan yields fewer partitions than that.

    JSON decoding costs far more CPU than reading the bytes; a feed landed
    as a few large files would otherwise be parsed by a few tasks. Inputs
    that already have enough splits are returned unchanged, so large scans
    pay no extra shuffle; so are streams, whose micro-batches are split by
    their source.
    """
    if df.isStreaming:
        return df
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without an RDD layer (Spark Connect) keep the scan as is
        return df
    if splits < target:
        return df.repartition(target)
    return df


def compute_once(df: DataFrame, *columns) -> DataFrame:
    """Evaluate ``columns`` once per row, so later filters on them do not
    re-evaluate their expressions.

    The optimizer pushes a filter below the projection that defines the
    columns it tests, substituting each column's expression into the
    predicate; with a costly expression (a JSON parse referenced by many
    fields) that repeats the work per reference, and moves it below any
    exchange that was meant to spread it. A one-element ``inline`` is a
    generator, which filters on its output cannot pass. It only hands
    finished values on, as Spark interprets what stands in this generator
    expression by expression instead of compiling it.
    """
    from pyspark.sql import functions as F
    values = df.select(*columns)
    return values.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in values.columns]))))
