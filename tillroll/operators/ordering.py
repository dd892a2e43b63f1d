"""Total-order operators that never route a whole table through one task.

A window with ``orderBy`` but no ``partitionBy`` sends every row to a single
task, and a window partitioned by a hot key (one customer may own a third of
all rows) does the same for that key.  These operators range-partition on the
full ordering instead: each range partition numbers its own rows, the
per-partition row counts (one row per partition, a bounded broadcast) give
the offsets, and position = offset + local number.  Running sums work the
same way with per-partition totals.  Grouped positions and quantiles derive
from the global order, so a hot group is spread over many range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir, shuffle_partitions

_PID, _LOCAL = "_ord_pid", "_ord_local"


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_global_order(df: DataFrame, order_by: Sequence, position: str | None = "position",
                      running: dict[str, Column | str] | None = None,
                      partitions: int | None = None,
                      running_max: dict[str, Column | str] | None = None) -> DataFrame:
    """Add a 1-based ``position`` and running sums in the total order ``order_by``.

    ``order_by`` must order the rows totally (append a unique key) so that the
    result does not depend on partitioning.  ``running`` maps output names to
    value columns whose cumulative sum through the current row is wanted, and
    ``running_max`` likewise for cumulative maxima.
    """
    order = _as_cols(order_by)
    running = {k: (F.col(v) if isinstance(v, str) else v) for k, v in (running or {}).items()}
    running_max = {k: (F.col(v) if isinstance(v, str) else v) for k, v in (running_max or {}).items()}
    n_parts = partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n_parts, *order).withColumn(_PID, F.spark_partition_id())
    local_w = Window.partitionBy(_PID).orderBy(*order)
    cum_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranged.withColumn(_LOCAL, F.row_number().over(local_w))
    for name, value in running.items():
        numbered = numbered.withColumn(f"_loc_{name}", F.sum(value).over(cum_w))
    for name, value in running_max.items():
        numbered = numbered.withColumn(f"_lmx_{name}", F.max(value).over(cum_w))
    # The range bounds are sampled when the shuffle runs; materialising once
    # makes the offsets and the local numbers come from the same partitioning.
    numbered = materialize(numbered)
    # One row per range partition: bounded by the partition count.
    totals = numbered.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("_size"),
        *[F.sum(v).alias(f"_tot_{k}") for k, v in running.items()],
        *[F.max(v).alias(f"_pmx_{k}") for k, v in running_max.items()])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID,
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off_pos"),
        *[F.coalesce(F.sum(f"_tot_{k}").over(before), F.lit(0)).alias(f"_off_{k}")
          for k in running],
        *[F.max(f"_pmx_{k}").over(before).alias(f"_omx_{k}") for k in running_max])
    out = numbered.join(F.broadcast(offsets), _PID)
    if position:
        out = out.withColumn(position, (F.col(_LOCAL) + F.col("_off_pos")).cast("long"))
    for name in running:
        out = out.withColumn(name, F.col(f"_loc_{name}") + F.col(f"_off_{name}"))
    for name in running_max:
        out = out.withColumn(name, F.greatest(F.col(f"_lmx_{name}"), F.col(f"_omx_{name}")))
    drop = ([_PID, _LOCAL, "_off_pos"] + [f"_loc_{k}" for k in running] + [f"_off_{k}" for k in running]
            + [f"_lmx_{k}" for k in running_max] + [f"_omx_{k}" for k in running_max])
    return out.drop(*drop)


def with_group_position(df: DataFrame, group_by: Sequence[str], order_by: Sequence,
                        position: str = "position", group_size: str | None = None) -> DataFrame:
    """1-based position inside each group, skew-safe (a hot group spans partitions).

    Positions come from the global order (group columns first); the first
    global position of each group is subtracted.  The per-group table has one
    row per group and is joined by key (adaptive execution splits a skewed key).
    """
    group_by = list(group_by)
    ordered = with_global_order(df, [*group_by, *order_by], position="_gpos")
    starts = ordered.groupBy(*group_by).agg(
        F.min("_gpos").alias("_gstart"), F.count(F.lit(1)).alias("_gsize"))
    out = (ordered.join(starts, group_by)
           .withColumn(position, F.col("_gpos") - F.col("_gstart") + 1))
    if group_size:
        out = out.withColumnRenamed("_gsize", group_size)
    return out.drop("_gpos", "_gstart", "_gsize")


def previous_in_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence,
                      carry: Sequence[str]) -> DataFrame:
    """Attach ``prev_<c>`` of the preceding row of the same group (a skew-safe ``lag``).

    Rows are numbered in the global order; row p's predecessor is row p - 1,
    found by an equi-join on the unique position, which spreads evenly over
    all partitions whatever the group sizes are.
    """
    group_by = list(group_by)
    ordered = with_global_order(df, [*group_by, *order_by], position="_gpos")
    prev = ordered.select(
        (F.col("_gpos") + 1).alias("_gpos"),
        *[F.col(g).alias(f"_prev_key_{g}") for g in group_by],
        *[F.col(c).alias(f"prev_{c}") for c in carry])
    joined = ordered.join(prev, "_gpos", "left")
    same = F.lit(True)
    for g in group_by:
        same = same & F.col(g).eqNullSafe(F.col(f"_prev_key_{g}"))
    for c in carry:
        joined = joined.withColumn(f"prev_{c}", F.when(same, F.col(f"prev_{c}")))
    return joined.drop("_gpos", *[f"_prev_key_{g}" for g in group_by])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group_by: Sequence[str] = (), prob_col: str = "p",
                    out: str = "quantile") -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For n sorted values v[0..n-1] and probability p: h = (n-1)p,
    q = v[floor h] + (h - floor h)(v[ceil h] - v[floor h]) (the rule of
    numpy's default and SQL ``percentile_cont``).  The work is on the table of
    distinct (group, value) counts, numbered by a global running count, so
    neither a hot group nor a large table is gathered in one task.  Nulls are
    ignored; a group without values has no row.
    """
    group_by = list(group_by)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("_cnt")))
    cum = with_global_order(counts, [*group_by, value], position=None,
                            running={"_cum": "_cnt"})
    cum = cum.withColumn("_start", F.col("_cum") - F.col("_cnt"))
    if group_by:
        bounds = cum.groupBy(*group_by).agg(F.min("_start").alias("_gstart"),
                                            F.sum("_cnt").alias("_n"))
        cum = cum.join(bounds, group_by)
    else:
        total = counts.agg(F.sum("_cnt")).scalar()
        cum = cum.withColumn("_gstart", F.lit(0).cast("long")).withColumn("_n", total)
    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    exploded = cum.withColumn(prob_col, F.explode(prob_array))
    h = (F.col("_n") - 1).cast("double") * F.col(prob_col)
    lo, hi = F.floor(h).cast("long"), F.ceil(h).cast("long")
    first = F.col("_start") - F.col("_gstart")
    last = first + F.col("_cnt") - 1
    flagged = (exploded.withColumn("_h", h)
               .withColumn("_has_lo", (first <= lo) & (lo <= last))
               .withColumn("_has_hi", (first <= hi) & (hi <= last))
               .where(F.col("_has_lo") | F.col("_has_hi")))
    agg = flagged.groupBy(*group_by, prob_col).agg(
        F.max(F.when(F.col("_has_lo"), F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_has_hi"), F.col(value))).alias("_vhi"),
        F.first("_h").alias("_h"))
    frac = F.col("_h") - F.floor(F.col("_h"))
    return agg.select(
        *group_by, prob_col,
        (F.col("_vlo").cast("double") + frac * (F.col("_vhi").cast("double") - F.col("_vlo").cast("double"))).alias(out))
