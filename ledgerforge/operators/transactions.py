"""Silver validation of Bronze transactions.

Every Bronze row is typed, normalized and flagged by five rules; no row is
dropped.  Rejected rows list every failed rule in a fixed code order.
Duplicate ids are counted per batch over all rows of the batch, valid or not,
after trimming, with all NULL ids forming one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.parsing import amount_text_is_plain, parse_amount, parse_date
from ledgerforge.functions.rules import Rule, all_valid, reasons_array
from ledgerforge.schemas import REJECTION_CODES, SILVER_COLUMNS, VALID_TRANSACTION_TYPES
from ledgerforge.session import work_root

BATCH = "batch_date"


def parse_transactions(bronze: DataFrame) -> DataFrame:
    """Keep the raw amount text; type amount as decimal(18,2) and created_date as date."""
    return bronze.withColumns(
        {
            "raw_amount": F.col("amount"),
            "amount": parse_amount(F.col("amount")),
            "created_date": parse_date(F.col("created_date")),
        }
    )


def normalize_text(df: DataFrame, columns: Sequence[str] = ("transaction_id", "transaction_type")) -> DataFrame:
    """Trim ASCII spaces from ids and types; case is kept."""
    return df.withColumns({c: F.trim(F.col(c)) for c in columns})


def transaction_id_counts(df: DataFrame, by: Sequence[str] = (BATCH,)) -> DataFrame:
    """Add transaction_id_count: rows sharing the (trimmed) id within each ``by`` group.

    The counts are pre-aggregated (map-side combine) and only ids seen more
    than once are joined back, so a hot id, such as the NULL group, is
    collapsed before any shuffle and the joined side stays small; every other
    row counts 1.  The join is null-safe, so NULL ids share one group.

    Those ids are found and stored at once.  Their size is then known when the
    join is planned: with few of them, which is usual, the rows of ``df``
    aren't shuffled for it.
    """
    keys = [*by, "transaction_id"]
    repeated = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_id_count"))
        .where(F.col("_id_count") > 1)
        .select(*[F.col(k).alias(f"_dup_{k}") for k in keys], "_id_count")
    )
    path = work_root(df.sparkSession, "repeated-ids")
    repeated.write.parquet(path)
    repeated = df.sparkSession.read.schema(repeated.schema).parquet(path)
    condition = None
    for k in keys:
        term = df[k].eqNullSafe(repeated[f"_dup_{k}"])
        condition = term if condition is None else condition & term
    joined = df.join(repeated, condition, "left")
    return joined.withColumn("transaction_id_count", F.coalesce(F.col("_id_count"), F.lit(1)).cast("bigint")).drop(
        "_id_count", *[f"_dup_{k}" for k in keys]
    )


def validity_rules() -> list[Rule]:
    """The five Silver rules, in rejection-code order."""
    return [
        Rule("is_valid_date", ~F.col("is_valid_date"), REJECTION_CODES[0]),
        Rule("is_valid_amount", ~F.col("is_valid_amount"), REJECTION_CODES[1]),
        Rule("is_valid_transaction_type", ~F.col("is_valid_transaction_type"), REJECTION_CODES[2]),
        Rule("is_unique_transaction_id", ~F.col("is_unique_transaction_id"), REJECTION_CODES[3]),
        Rule("is_valid_transaction_id", ~F.col("is_valid_transaction_id"), REJECTION_CODES[4]),
    ]


def add_validity_flags(df: DataFrame) -> DataFrame:
    """The five flags, never NULL: a check that cannot be evaluated fails."""
    tid = F.col("transaction_id")
    flags = {
        "is_valid_date": F.coalesce(F.col("created_date") <= F.col(BATCH), F.lit(False)),
        "is_valid_amount": F.coalesce(
            (F.col("amount") > 0) & amount_text_is_plain(F.col("raw_amount")), F.lit(False)
        ),
        "is_valid_transaction_type": F.coalesce(
            F.col("transaction_type").isin(*VALID_TRANSACTION_TYPES), F.lit(False)
        ),
        "is_unique_transaction_id": F.col("transaction_id_count") == 1,
        "is_valid_transaction_id": F.coalesce(tid.isNotNull() & (tid != ""), F.lit(False)),
    }
    df = df.withColumns(flags)
    rules = validity_rules()
    return df.withColumns(
        {
            "is_valid_record": all_valid([F.col(r.name) for r in rules]),
            "rejection_reasons": reasons_array(rules),
        }
    )


def silver_transform(bronze: DataFrame) -> DataFrame:
    """Type, normalize and flag every Bronze row; one output row per input row."""
    typed = normalize_text(parse_transactions(bronze))
    counted = transaction_id_counts(typed)
    return add_validity_flags(counted).select(*SILVER_COLUMNS)


def split_accepted_rejected(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted: is_valid_record true. Rejected: false or NULL. Disjoint and exhaustive."""
    accepted_flag = F.col("is_valid_record").eqNullSafe(True)
    return silver.where(accepted_flag), silver.where(~accepted_flag)


def reconcile_counts(
    input_df: DataFrame, accepted: DataFrame, rejected: DataFrame, by: Sequence[str] = (BATCH,)
) -> DataFrame:
    """Per group: input, accepted and rejected row counts and whether they balance.

    The three frames are tagged and unioned so one aggregation counts all of
    them, instead of three separate actions.
    """
    keys = list(by)
    tagged = (
        input_df.select(*keys, F.lit("input").alias("_side"))
        .unionByName(accepted.select(*keys, F.lit("accepted").alias("_side")))
        .unionByName(rejected.select(*keys, F.lit("rejected").alias("_side")))
    )
    counts = tagged.groupBy(*keys).agg(
        F.count_if(F.col("_side") == "input").alias("input_count"),
        F.count_if(F.col("_side") == "accepted").alias("accepted_count"),
        F.count_if(F.col("_side") == "rejected").alias("rejected_count"),
    )
    return counts.withColumn(
        "reconciled", F.col("input_count") == F.col("accepted_count") + F.col("rejected_count")
    )


def assert_reconciled(reconciliation: DataFrame) -> None:
    """Raise ValueError naming the groups whose counts do not balance."""
    bad = reconciliation.where(~F.col("reconciled")).collect()
    if bad:
        raise ValueError(f"count reconciliation failed: {[row.asDict() for row in bad]}")


def rejection_reason_summary(rejected: DataFrame) -> DataFrame:
    """Rejected rows per batch and reason code; a row with several codes counts under each."""
    return (
        rejected.select(BATCH, F.explode("rejection_reasons").alias("reason"))
        .groupBy(BATCH, "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def validation_report(silver: DataFrame) -> DataFrame:
    """Flags and reasons per row, ordered by transaction id (code-point order, NULLs first).

    The other columns of the order only split rows with one id, such as those without any, over several tasks.
    """
    ordered = silver.orderBy(F.col("transaction_id").asc_nulls_first(), BATCH, "account_id", "created_date", "raw_amount")
    return ordered.select(
        BATCH, "transaction_id", "is_valid_date", "is_valid_amount", "is_valid_transaction_type",
        "rejection_reasons",
    )


def duplicate_transaction_ids(bronze: DataFrame) -> DataFrame:
    """Ids seen more than once in a batch after trimming, with rows and distinct raw spellings."""
    raw = F.col("transaction_id")
    return (
        bronze.select(BATCH, raw.alias("raw_id"), F.trim(raw).alias("transaction_id"))
        .groupBy(BATCH, "transaction_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.count_distinct("raw_id") + F.max(F.col("raw_id").isNull().cast("int"))).alias("n_variants"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("n_variants", F.col("n_variants").cast("bigint"))
    )
