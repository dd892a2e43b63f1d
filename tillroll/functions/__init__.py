"""Column-expression helpers shared by the jobs (all JVM-side built-ins)."""

from tillroll.functions.columns import (
    MICROS_PER_DAY, customer_number, day_diff, normalize_customer_id,
    quantile_bucket, round_half_up, safe_ratio, strip_ws,
)

__all__ = ["MICROS_PER_DAY", "customer_number", "day_diff", "normalize_customer_id",
           "quantile_bucket", "round_half_up", "safe_ratio", "strip_ws"]
