"""tillroll: Spark-native retail customer analytics.

From raw invoice lines the library profiles and cleans the data, builds
point-in-time customer features with forward-looking targets, scores and
segments customers, trains and evaluates revenue and repurchase models,
explains the scores, mines association rules for cross-selling and assembles
one ranked recommendation record per customer.  Every step is a DataFrame job
that Spark partitions and shuffles; nothing is gathered on the driver.
"""

__all__ = ["session"]
