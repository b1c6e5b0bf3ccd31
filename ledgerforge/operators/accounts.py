"""Account analytics over the typed ledger (transaction_id, account_id, amount).

Amounts are decimal(18,2) and stay decimal: totals are exact.  Aggregations
use partial (map-side) aggregation, so a hot account is combined before the
shuffle.  Joins with the account master are semi or anti joins, which never
multiply ledger rows however often an account is listed.
"""

from __future__ import annotations

from decimal import Decimal
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.schemas import AMOUNT_TYPE, LEDGER_COLUMNS

HIGH_VALUE_THRESHOLD = Decimal("300.00")
FEE_RATE = Decimal("0.01")


def filter_by_sign(ledger: DataFrame) -> DataFrame:
    """Rows with a non-NULL amount, labelled 'negative' (< 0) or 'non_negative' (>= 0)."""
    amount = F.col("amount")
    return ledger.where(amount.isNotNull()).withColumn(
        "side", F.when(amount < 0, F.lit("negative")).otherwise(F.lit("non_negative"))
    )


def amount_correction(ledger: DataFrame, corrections: Mapping[str, Decimal | None] | DataFrame) -> DataFrame:
    """Replace amount on every row whose transaction_id is a correction key; others unchanged.

    A small mapping is inlined as a literal map; a DataFrame of
    (transaction_id, corrected_amount) is joined, after checking its ids are
    unique, so corrections of any size work.
    """
    tid, amount = F.col("transaction_id"), F.col("amount")
    if isinstance(corrections, DataFrame):
        fixes = corrections.select(
            F.col("transaction_id").alias("_fix_id"), F.col("corrected_amount").cast(AMOUNT_TYPE).alias("_fix_amount")
        )
        repeated = fixes.groupBy("_fix_id").count().where("count > 1").limit(1).collect()
        if repeated:
            raise ValueError(f"correction ids must be unique, {repeated[0]['_fix_id']!r} repeats")
        joined = ledger.join(fixes, tid == F.col("_fix_id"), "left")
        return joined.select(
            "transaction_id", "account_id",
            F.when(F.col("_fix_id").isNotNull(), F.col("_fix_amount")).otherwise(amount).alias("amount"),
            *[c for c in ledger.columns if c not in LEDGER_COLUMNS],
        )
    if not corrections:
        return ledger
    pairs: list[Column] = []
    for key, value in corrections.items():
        pairs.extend([F.lit(key), F.lit(value).cast(AMOUNT_TYPE)])
    corrected = F.try_element_at(F.create_map(*pairs), tid)
    return ledger.withColumn("amount", F.when(tid.isin(*corrections.keys()), corrected).otherwise(amount))


def fee_projection(ledger: DataFrame, rate: Decimal = FEE_RATE) -> DataFrame:
    """fee = amount x rate, exact (decimal(21,4) for the default 1% rate), no rounding."""
    scale = max(0, -rate.as_tuple().exponent)
    precision = max(scale, len(rate.as_tuple().digits))
    rate_lit = F.lit(rate).cast(f"decimal({precision},{scale})")
    return ledger.select("transaction_id", "amount", (F.col("amount") * rate_lit).alias("fee"))


def account_totals(ledger: DataFrame) -> DataFrame:
    """Per account: total_amount (NULLs skipped) and num_transactions (all rows)."""
    return ledger.groupBy("account_id").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("num_transactions")
    )


def customer_account_totals(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer of the account master: accounts, active ones, ledger rows and their total.

    Repeated account rows count once; an account listed under several customers
    counts for each.  The ledger is aggregated by account before the join, so a
    busy account moves as one row.
    """
    totals = account_totals(ledger)
    return accounts.select("customer_id", "account_id").distinct().join(totals, "account_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count("num_transactions").alias("n_active_accounts"),
        F.coalesce(F.sum("num_transactions"), F.lit(0)).alias("n_transactions"),
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
    )


def high_value_accounts(totals: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Totals strictly above the threshold (a HAVING filter)."""
    return totals.where(F.col("total_amount") > F.lit(threshold))


def positive_account_totals(ledger: DataFrame) -> DataFrame:
    """Per account sum of strictly positive amounts; accounts without any are absent."""
    return ledger.where(F.col("amount") > 0).groupBy("account_id").agg(F.sum("amount").alias("total_amount"))


def _account_ids(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id").distinct()


def orphan_transactions(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger rows whose account_id matches no account exactly."""
    return ledger.join(_account_ids(accounts), "account_id", "left_anti").select(*ledger.columns)


def known_account_transactions(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger rows whose account exists; a repeated account does not multiply rows."""
    return ledger.join(_account_ids(accounts), "account_id", "left_semi").select(*ledger.columns)


def ledger_append(ledger: DataFrame, accepted: DataFrame) -> DataFrame:
    """The ledger followed by accepted Silver rows projected to the ledger columns; duplicates kept."""
    incoming = accepted.select(
        F.trim("transaction_id").alias("transaction_id"), "account_id", F.col("amount").cast(AMOUNT_TYPE).alias("amount")
    )
    return ledger.select(*LEDGER_COLUMNS).unionByName(incoming)


def account_summary_report(
    ledger: DataFrame, accounts: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """One row per ledger account: totals, positive total, high-value flag and master membership.

    Both sides are aggregated by account_id before they meet, so the join is
    one row to at most one row and reuses the aggregation's partitioning.
    """
    amount = F.col("amount")
    per_account = ledger.groupBy("account_id").agg(
        F.sum(amount).alias("total_amount"),
        F.count(F.lit(1)).alias("num_transactions"),
        F.sum(F.when(amount > 0, amount)).alias("positive_total"),
    )
    master = accounts.groupBy("account_id").agg(F.array_sort(F.collect_set("account_type")).alias("_types"))
    joined = per_account.join(master, "account_id", "left")
    return joined.select(
        "account_id",
        "total_amount",
        "num_transactions",
        F.coalesce(F.col("positive_total"), F.lit(Decimal("0.00")).cast("decimal(28,2)")).alias("positive_total"),
        F.coalesce(F.col("total_amount") > F.lit(threshold), F.lit(False)).alias("is_high_value"),
        F.col("_types").isNotNull().alias("is_known"),
        F.coalesce(F.col("_types"), F.array().cast("array<string>")).alias("account_types"),
    )
