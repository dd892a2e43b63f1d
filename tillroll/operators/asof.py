"""As-of join: each row meets the latest earlier row of another table with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_global_order


def latest_at_or_before(rows: DataFrame, facts: DataFrame, keys: Sequence[str], time: str, tie: str) -> DataFrame:
    """Add ``fact_<time>`` and ``fact_<tie>`` of the latest fact with equal keys at or before each row's time.

    Of several facts at that time, the one with the largest ``tie`` counts.  Both
    are null where no fact fits, which includes rows with a null key or time.

    Rows and facts are laid in one order of keys and time, and the greatest fact
    so far travels along it.  No row is paired with all facts of its key, and a
    key that owns a large share of both tables spreads over many tasks.
    """
    known = F.struct(*keys, time, tie)
    latest = (facts.where(F.col(time).isNotNull()).groupBy(*keys, time).agg(F.max(tie).alias(tie))
              .select(*keys, time, known.alias("_fact"), F.lit(0).alias("_kind"), F.lit(None).cast(rows.schema).alias("_row")))
    asking = rows.select(*keys, time, F.lit(None).cast(latest.schema["_fact"].dataType).alias("_fact"), F.lit(1).alias("_kind"),
                         F.struct(*rows.columns).cast(rows.schema).alias("_row"))
    laid = with_global_order(latest.union(asking), [*keys, time, "_kind"], position=None, running_max={"_latest": "_fact"})
    fits = F.lit(True)
    for key in keys:
        fits = fits & (F.col(f"_latest.{key}") == F.col(key))
    fits = fits & F.col(time).isNotNull()
    return laid.where("_kind = 1").select("_row.*", F.when(fits, F.col(f"_latest.{time}")).alias(f"fact_{time}"),
                                          F.when(fits, F.col(f"_latest.{tie}")).alias(f"fact_{tie}"))
