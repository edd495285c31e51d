"""Order-dependent steps per group, split so that no group has to fit in one task.

Looking at the previous row of a group, or carrying a value forward through a group,
is a window over the whole group. A gateway or device holding a large share of all
readings would then be sorted by a single task. These helpers cut every group into
chunks of a column that grows with the order (a UTC day of device time, or a block
of arrival positions), run the window within each chunk, and repair the first rows
of each chunk from a small per-chunk summary: one row per (group, chunk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from essflow.functions.columns import MS_PER_DAY
from essflow.session import computed_once

# Arrival positions per chunk when a group is ordered by arrival (seq).
SEQ_BLOCK = 1 << 20


def day_chunk(ts: Column) -> Column:
    """Chunk by UTC day of device time: grows with (ts, seq) order."""
    return F.floor(ts / F.lit(MS_PER_DAY))


def seq_chunk(seq: Column) -> Column:
    """Chunk by blocks of arrival positions: grows with seq order."""
    return F.floor(seq / F.lit(SEQ_BLOCK))


def _summary_join(df: DataFrame, summary: DataFrame, group: list[str]) -> DataFrame:
    return df.join(summary, [*group, "_chunk"], "left")


def with_previous(
    df: DataFrame, group: list[str], order: list[str], carry: list[str], chunk: Column
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value in the previous row of the group.

    Also adds ``_first``, true for the first row of each group. Group columns must not
    be null. The chunk expression must not decrease along ``order``.
    """
    base = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*group, "_chunk").orderBy(*order)
    inner = base.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_tail", F.lead(F.lit(1)).over(w).isNull()
    )
    for c in carry:
        inner = inner.withColumn(f"_lag_{c}", F.lag(c).over(w))
    # The summary keeps whole rows: both branches then shuffle the same columns, which Spark does once.
    last_in_chunk = inner.filter(F.col("_tail")).select(*group, "_chunk", F.struct(*df.columns).alias("_last"))
    wc = Window.partitionBy(*group).orderBy("_chunk")
    summary = last_in_chunk.select(*group, "_chunk", F.lag("_last").over(wc).alias("_before"))
    joined = _summary_join(inner, summary, group)
    head = F.col("_rn") == 1
    out = joined.withColumn("_first", head & F.col("_before").isNull())
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(head, F.col("_before")[c]).otherwise(F.col(f"_lag_{c}")))
    return out.drop("_rn", "_tail", "_before", "_chunk", *[f"_lag_{c}" for c in carry])


def with_last_marked(
    df: DataFrame, group: list[str], order: list[str], mark: str, carry: list[str], chunk: Column
) -> DataFrame:
    """Add ``mark_<c>``: the values of the latest row at or before this one whose ``mark`` is true."""
    base = df.withColumn("_chunk", chunk)
    marked = F.when(F.col(mark), F.struct(*carry))
    w = Window.partitionBy(*group, "_chunk").orderBy(*order)
    inner = base.withColumn(
        "_in", F.last(marked, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_tail", F.lead(F.lit(1)).over(w).isNull())
    per_chunk = inner.filter(F.col("_tail")).select(*group, "_chunk", F.col("_in").alias("_last"))
    wc = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = per_chunk.select(*group, "_chunk", F.last("_last", ignorenulls=True).over(wc).alias("_before"))
    joined = _summary_join(inner, summary, group)
    out = joined
    for c in carry:
        out = out.withColumn(f"mark_{c}", F.coalesce(F.col("_in")[c], F.col("_before")[c]))
    return out.drop("_in", "_tail", "_before", "_chunk")


def with_running_max(
    df: DataFrame, group: list[str], order: list[str], value: str, chunk: Column, name: str
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among earlier rows of the group (null for the first)."""
    base = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = base.withColumn("_in", F.max(value).over(w))
    # Each chunk's maximum needs no order, so it is combined before the shuffle.
    per_chunk = base.groupBy(*group, "_chunk").agg(F.max(value).alias("_m"))
    wc = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = per_chunk.select(*group, "_chunk", F.max("_m").over(wc).alias("_before"))
    joined = _summary_join(inner, summary, group)
    return joined.withColumn(name, F.greatest(F.col("_in"), F.col("_before"))).drop("_in", "_before", "_chunk")


def with_floored_sums(df: DataFrame, group: list[str], order: list[str], steps: dict[str, Column], chunk: Column) -> DataFrame:
    """Add a column per entry of ``steps``: the sum of its expression up to this row, starting at 0 and set back to 0 whenever it falls below.

    Such a sum lies above the plain one by as much as the plain one has ever been below 0, and both the plain sum and its least value
    can be found chunk by chunk.
    """
    w = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = df.withColumn("_chunk", chunk).withColumns({f"_sum_{n}": F.sum(step).over(w) for n, step in steps.items()}).withColumns(
        {f"_low_{n}": F.min(f"_sum_{n}").over(w) for n in steps})
    per_chunk = summed.groupBy(*group, "_chunk").agg(
        *[F.sum(step).alias(f"_total_{n}") for n, step in steps.items()], *[F.min(f"_sum_{n}").alias(f"_least_{n}") for n in steps])
    wc = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.withColumns({f"_offset_{n}": F.coalesce(F.sum(f"_total_{n}").over(wc), F.lit(0)) for n in steps})
    before = [F.min(F.col(f"_offset_{n}") + F.col(f"_least_{n}")).over(wc).alias(f"_before_{n}") for n in steps]
    joined = _summary_join(summed, offsets.select(*group, "_chunk", *[f"_offset_{n}" for n in steps], *before), group)
    lowest = lambda n: F.least(F.lit(0), F.col(f"_before_{n}"), F.col(f"_offset_{n}") + F.col(f"_low_{n}"))
    return joined.select(*df.columns, *[(F.col(f"_offset_{n}") + F.col(f"_sum_{n}") - lowest(n)).alias(n) for n in steps])


def with_neighbours(df: DataFrame, ts: str, before_ms: int, after_ms: int, chunk_ms: int = MS_PER_DAY) -> DataFrame:
    """Cut the rows into chunks of time so that a window over each chunk sees all it needs.

    Adds ``_chunk``, and repeats a row in every chunk with a row up to ``before_ms`` later or ``after_ms`` earlier than it.
    Only where ``_own`` is true does a row stand for itself; the others are there to be looked at. Unlike a range
    join this lists no pairs, and a group of any length spreads over tasks.
    """
    at = lambda shift: F.floor((F.col(ts) + F.lit(shift)) / F.lit(chunk_ms))
    repeated = df.withColumn("_chunk", F.explode(F.sequence(at(-after_ms), at(before_ms))))
    return repeated.withColumn("_own", F.col("_chunk") == at(0))


def running_sums(df: DataFrame, group: list[str], order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add one column per entry of ``sums``: the running total of its expression, this row included.

    The rows are range-partitioned on (group, order), so a hot group is spread over
    several tasks in sorted pieces. Each piece sums its own rows, and the per-piece
    totals (one row per group and piece) give the offset of every piece. Rows equal in
    (group, order) must be equal in the summed expressions.

    Range boundaries are sampled anew whenever a plan runs, so the pieces are cut once and
    kept in the shared checkpoint folder; the rows and the totals then agree on them. There
    are as many as the session's shuffle partitions, less those that adaptive execution joins.
    """
    ordered = computed_once(df.repartitionByRange(*group, *order).withColumn("_piece", F.spark_partition_id()))
    w = Window.partitionBy(*group, "_piece").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.withColumn("_tail", F.lead(F.lit(1)).over(w).isNull())
    for name, expr in sums.items():
        local = local.withColumn(f"_local_{name}", F.sum(expr).over(upto))
    totals = local.filter(F.col("_tail")).select(*group, "_piece", *[F.col(f"_local_{n}").alias(f"_n_{n}") for n in sums])
    before = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_piece", *[F.coalesce(F.sum(f"_n_{n}").over(before), F.lit(0)).alias(f"_offset_{n}") for n in sums]
    )
    out = local.join(offsets, [*group, "_piece"], "left")
    for name in sums:
        out = out.withColumn(name, F.col(f"_local_{name}") + F.col(f"_offset_{name}"))
    return out.drop("_piece", "_tail", *[f"_local_{n}" for n in sums], *[f"_offset_{n}" for n in sums])


def rank_within(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order`` (unique per group)."""
    ranked = running_sums(df, group, order, {name: F.lit(1)})
    return ranked.withColumn(name, F.col(name).cast("bigint"))
