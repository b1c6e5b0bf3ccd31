"""Approximate monitoring aggregates with stated error bounds.

They replace exact distinct counts and sorts by mergeable sketches, so each
is one pass with map-side combining and constant-size state per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.schemas import AMOUNT_TYPE


def approx_distinct_accounts(bronze: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per batch: HyperLogLog++ estimate of distinct non-NULL account ids, and exact row count."""
    return bronze.groupBy("batch_date").agg(
        F.approx_count_distinct("account_id", rsd=relative_sd).cast("double").alias("n_accounts_est"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_amount_quantiles(
    accepted: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Per batch: approximate amount quantiles (rank error about 1/accuracy) and exact count."""
    estimate = F.percentile_approx("amount", list(quantiles), accuracy)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    per_batch = accepted.groupBy("batch_date").agg(
        estimate.alias("_q"), F.count(F.lit(1)).alias("n_accepted")
    )
    return per_batch.select(
        "batch_date", *[F.col("_q")[i].cast(AMOUNT_TYPE).alias(n) for i, n in enumerate(names)], "n_accepted"
    )


def approx_top_accounts(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``min_share`` of all rows (NULL accounts are never reported).

    A frequent-items sketch with half the support finds a bounded candidate
    set (at most a few hundred ids) in one distributed pass.  A second pass
    counts rows per candidate and all rows together, grouping by the
    candidate id or NULL for every other row, so at most one group more than
    there are candidates exists and nothing grows with the number of accounts.
    """
    accounts = bronze.select("account_id")
    sketch = accounts.where(F.col("account_id").isNotNull()).stat.freqItems(["account_id"], support=min_share / 2).first()
    candidates = sorted(c for c in (sketch[0] if sketch else []) if c is not None)
    if not candidates:
        return bronze.sparkSession.createDataFrame([], "account_id string, n_rows_est double, share_est double")
    candidate = F.when(F.col("account_id").isin(*candidates), F.col("account_id"))
    counts = accounts.groupBy(candidate.alias("account_id")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col("account_id").isNotNull())
        .select(
            "account_id",
            F.col("n").cast("double").alias("n_rows_est"),
            (F.col("n") / F.col("_total")).cast("double").alias("share_est"),
        )
        .where(F.col("share_est") >= min_share)
    )
