"""Gold reports and planned controls over Silver transactions.

All of them are single aggregations (or two stacked ones) over Silver rows;
none collects a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.operators.running import running_totals
from ledgerforge.schemas import REJECTION_CODES

MONEY = "decimal(38,2)"


def zero_money() -> F.Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


def _sum_money(condition: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(condition, F.col("amount"))).cast(MONEY), zero_money())


def daily_transaction_summary(accepted: DataFrame) -> DataFrame:
    """Per transaction day: counts and totals of deposits and withdrawals, and the net flow."""
    ttype = F.col("transaction_type")
    return (
        accepted.groupBy("created_date")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.count_if(ttype == "Deposit").alias("n_deposits"),
            F.count_if(ttype == "Withdrawal").alias("n_withdrawals"),
            _sum_money(ttype == "Deposit").alias("deposit_total"),
            _sum_money(ttype == "Withdrawal").alias("withdrawal_total"),
        )
        .withColumn("net_flow", (F.col("deposit_total") - F.col("withdrawal_total")).cast(MONEY))
    )


def signed_amount() -> F.Column:
    """Deposits add, withdrawals subtract."""
    ttype, amount = F.col("transaction_type"), F.col("amount")
    return F.when(ttype == "Deposit", amount).when(ttype == "Withdrawal", -amount).otherwise(F.lit(0))


def account_balances(accepted: DataFrame) -> DataFrame:
    """Per account: deposits minus withdrawals, activity count and first/last transaction day."""
    ttype = F.col("transaction_type")
    return accepted.groupBy("account_id").agg(
        (_sum_money(ttype == "Deposit") - _sum_money(ttype == "Withdrawal")).cast(MONEY).alias("balance"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.min("created_date").alias("first_date"),
        F.max("created_date").alias("last_date"),
    )


def account_statements(accepted: DataFrame) -> DataFrame:
    """Every account's transactions in order of day, batch and id, numbered, with the balance after each.

    Account ids are taken as they are; transactions without one are one account's.
    """
    entries = accepted.select("account_id", "created_date", "batch_date", "transaction_id", "transaction_type", "amount")
    totals = {"entry_no": F.lit(1), "balance_after": signed_amount()}
    found = running_totals(entries, ["account_id"], ["created_date", "batch_date", "transaction_id"], totals)
    return found.select(
        "account_id", F.col("entry_no").cast("bigint").alias("entry_no"), *entries.columns[1:],
        F.col("balance_after").cast(MONEY).alias("balance_after"),
    )


def exception_report(silver: DataFrame) -> DataFrame:
    """Per account with a rejection: row counts, rejection rate and the most frequent reason.

    One aggregation counts every code per account; the top code is the
    largest (count, earliest code) pair, so ties go to the earlier code.
    """
    rejected = ~F.col("is_valid_record").eqNullSafe(True)
    code_counts = [
        F.count_if(F.array_contains("rejection_reasons", code)).alias(f"_n{i}") for i, code in enumerate(REJECTION_CODES)
    ]
    per_account = silver.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if(rejected).alias("n_rejected"), *code_counts
    )
    ranked = F.array(
        *[
            F.struct(F.col(f"_n{i}").alias("n"), F.lit(-i).alias("rank"), F.lit(code).alias("code"))
            for i, code in enumerate(REJECTION_CODES)
        ]
    )
    return per_account.where(F.col("n_rejected") > 0).select(
        "account_id",
        "n_total",
        "n_rejected",
        (F.col("n_rejected") / F.col("n_total")).cast("double").alias("rejection_rate"),
        F.array_max(ranked)["code"].alias("top_reason"),
    )


def monthly_account_change(accepted: DataFrame) -> DataFrame:
    """Per account and month: net flow and change from the immediately preceding calendar month.

    Rows are aggregated to one per account and month first; the window then
    sees at most one row per active month of an account.
    """
    monthly = (
        accepted.withColumn("month", F.trunc("created_date", "month"))
        .groupBy("account_id", "month")
        .agg(F.sum(signed_amount()).cast(MONEY).alias("net_flow"))
    )
    by_account = Window.partitionBy("account_id").orderBy("month")
    previous_month = F.lag("month").over(by_account)
    previous_flow = F.lag("net_flow").over(by_account)
    prev = F.when(previous_month == F.add_months(F.col("month"), -1), previous_flow).otherwise(zero_money())
    return monthly.withColumn("prev_net_flow", prev.cast(MONEY)).withColumn(
        "change", (F.col("net_flow") - F.col("prev_net_flow")).cast(MONEY)
    ).select("account_id", "month", "net_flow", "prev_net_flow", "change")


def control_totals(silver: DataFrame) -> DataFrame:
    """Per batch: parsed amounts of input, accepted and rejected rows and whether they balance."""
    accepted = F.col("is_valid_record").eqNullSafe(True)
    amount = F.col("amount")
    return (
        silver.groupBy("batch_date")
        .agg(
            _sum_money(F.lit(True)).alias("input_amount"),
            _sum_money(accepted).alias("accepted_amount"),
            _sum_money(~accepted).alias("rejected_amount"),
            F.count_if(amount.isNull()).alias("n_null_amount"),
        )
        .withColumn("balanced", F.col("input_amount") == F.col("accepted_amount") + F.col("rejected_amount"))
    )


def cross_batch_duplicates(silver: DataFrame) -> DataFrame:
    """Trimmed ids present in two or more batches, with batch and row counts.

    Two stacked aggregations (id and batch, then id) replace a distinct count,
    each with map-side combining.
    """
    tid = F.col("transaction_id")
    per_batch = (
        silver.where(tid.isNotNull() & (tid != ""))
        .groupBy("transaction_id", "batch_date")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("is_valid_record").eqNullSafe(True)).alias("_accepted"),
        )
    )
    return (
        per_batch.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("n_batches"),
            F.sum("_rows").cast("bigint").alias("n_rows"),
            F.sum("_accepted").cast("bigint").alias("n_accepted"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
        )
        .where(F.col("n_batches") >= 2)
    )


def unique_transactions(accepted: DataFrame) -> DataFrame:
    """Per transaction id the accepted row of its earliest batch, and how many later ones there are.

    Ids occur once per batch in ``accepted``, so the order of loads doesn't matter.
    """
    values = ["account_id", "created_date", "amount", "currency", "transaction_type", "batch_date"]
    kept = accepted.groupBy("transaction_id").agg(
        F.min_by(F.struct(*values), "batch_date").alias("_kept"), (F.count(F.lit(1)) - 1).alias("n_set_aside")
    )
    return kept.select("transaction_id", "_kept.*", "n_set_aside")


def later_repeats(accepted: DataFrame, kept: DataFrame) -> DataFrame:
    """Accepted rows whose id an earlier batch holds already, with that batch as ``kept_batch_date``."""
    first = kept.where("n_set_aside > 0").select("transaction_id", F.col("batch_date").alias("kept_batch_date"))
    return accepted.join(first, "transaction_id").where(F.col("batch_date") > F.col("kept_batch_date"))


def account_reference_check(accepted: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accepted rows whose account is missing (NULL or '') or unknown to the master (exact match)."""
    known = accounts.select("account_id").distinct().withColumn("_known", F.lit(True))
    joined = accepted.select("batch_date", "transaction_id", "account_id").join(known, "account_id", "left")
    account = F.col("account_id")
    reason = F.when(account.isNull() | (account == ""), F.lit("MISSING_ACCOUNT")).when(
        F.col("_known").isNull(), F.lit("UNKNOWN_ACCOUNT")
    )
    return joined.select("batch_date", "transaction_id", "account_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def normalize_currency(currency: F.Column) -> F.Column:
    """Surrounding white space removed, upper-cased; blank becomes NULL."""
    stripped = F.regexp_replace(currency, r"(?U)^\s+|\s+$", "")
    return F.nullif(F.upper(stripped), F.lit(""))


def currency_exceptions(accepted: DataFrame, supported: Sequence[str] = ("JMD",)) -> DataFrame:
    """Accepted rows whose normalized currency is NULL or not a supported code."""
    normalized = normalize_currency(F.col("currency"))
    return accepted.select(
        "batch_date", "transaction_id", "currency", normalized.alias("normalized_currency")
    ).where(F.col("normalized_currency").isNull() | ~F.col("normalized_currency").isin(*supported))


def sign_by_type_check(silver: DataFrame) -> DataFrame:
    """Rows whose amount sign disagrees with the transaction type's direction.

    The feed carries direction in the type and expects positive amounts for
    both deposits and withdrawals.  For every row with a parsed amount and a
    recognised type (compared after trimming, case-insensitively, so the check
    also covers rows the type rule rejects), a negative amount is reported as
    NEGATIVE_DEPOSIT or NEGATIVE_WITHDRAWAL and a zero as ZERO_AMOUNT.
    """
    ttype = F.lower(F.col("transaction_type"))
    amount = F.col("amount")
    issue = (
        F.when(amount == 0, F.lit("ZERO_AMOUNT"))
        .when((amount < 0) & (ttype == "deposit"), F.lit("NEGATIVE_DEPOSIT"))
        .when((amount < 0) & (ttype == "withdrawal"), F.lit("NEGATIVE_WITHDRAWAL"))
    )
    return (
        silver.where(amount.isNotNull() & ttype.isin("deposit", "withdrawal"))
        .select(
            "batch_date", "transaction_id", "account_id", "transaction_type", "amount", "is_valid_record",
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull())
    )


def file_rejection_rates(silver: DataFrame) -> DataFrame:
    """Per delivered file: rows, rejected rows, rejection rate and the most frequent reason.

    Points operations at a bad delivery rather than a bad account; the same
    single aggregation as the per-account exception report.
    """
    rejected = ~F.col("is_valid_record").eqNullSafe(True)
    code_counts = [
        F.count_if(F.array_contains("rejection_reasons", code)).alias(f"_n{i}") for i, code in enumerate(REJECTION_CODES)
    ]
    per_file = silver.groupBy("batch_date", "source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(rejected).alias("n_rejected"), *code_counts
    )
    ranked = F.array(
        *[
            F.struct(F.col(f"_n{i}").alias("n"), F.lit(-i).alias("rank"), F.lit(code).alias("code"))
            for i, code in enumerate(REJECTION_CODES)
        ]
    )
    return per_file.select(
        "batch_date",
        "source_file",
        "n_rows",
        "n_rejected",
        (F.col("n_rejected") / F.col("n_rows")).cast("double").alias("rejection_rate"),
        F.when(F.col("n_rejected") > 0, F.array_max(ranked)["code"]).alias("top_reason"),
    )
