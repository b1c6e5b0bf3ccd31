"""DuckDB reference SQL for jobs whose result SQL states exactly.

Each constant computes one job's result over the project's tables registered
as views under their own names; tests compare the Spark job with it.  Jobs
that parse raw text (Silver and what builds on it) are not here: DuckDB's
casts differ from Spark's on odd text, so those jobs are tested against
brute-force Python versions on small hand-made rows instead.
"""

from __future__ import annotations

# Ledger analytics -------------------------------------------------------------------------

LEDGER_BY_SIGN = """
SELECT transaction_id, account_id, amount,
       CASE WHEN amount < 0 THEN 'negative' ELSE 'non_negative' END AS side
FROM posted_transactions WHERE amount IS NOT NULL
"""

LEDGER_WITH_CORRECTIONS = """
SELECT transaction_id, account_id,
       CASE transaction_id
            WHEN 'PT00000000001' THEN CAST(300.00 AS DECIMAL(18,2))
            WHEN 'PT00000000002' THEN CAST(NULL AS DECIMAL(18,2))
            WHEN 'PT99999999999' THEN CAST(1.00 AS DECIMAL(18,2))
            ELSE amount END AS amount
FROM posted_transactions
"""

LEDGER_FEES = """
SELECT transaction_id, amount, CAST(amount * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(21,4)) AS fee
FROM posted_transactions
"""

ACCOUNT_TOTALS = """
SELECT account_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount, COUNT(*) AS num_transactions
FROM posted_transactions GROUP BY account_id
"""

HIGH_VALUE_ACCOUNTS = """
SELECT account_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount, COUNT(*) AS num_transactions
FROM posted_transactions GROUP BY account_id HAVING SUM(amount) > 300
"""

POSITIVE_ACCOUNT_TOTALS = """
SELECT account_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
FROM posted_transactions WHERE amount > 0 GROUP BY account_id
"""

ORPHAN_LEDGER_ROWS = """
SELECT p.transaction_id, p.account_id, p.amount FROM posted_transactions p
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id)
"""

KNOWN_ACCOUNT_LEDGER_ROWS = """
SELECT p.transaction_id, p.account_id, p.amount FROM posted_transactions p
WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id)
"""

ACCOUNT_SUMMARY = """
WITH t AS (
  SELECT account_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount, COUNT(*) AS num_transactions,
         CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS positive_total
  FROM posted_transactions GROUP BY account_id),
m AS (SELECT account_id, list_sort(list_distinct(list(account_type))) AS types FROM accounts GROUP BY account_id)
SELECT t.account_id, t.total_amount, t.num_transactions, t.positive_total,
       COALESCE(t.total_amount > 300, false) AS is_high_value,
       m.account_id IS NOT NULL AS is_known,
       COALESCE(m.types, CAST([] AS VARCHAR[])) AS account_types
FROM t LEFT JOIN m ON t.account_id = m.account_id
"""

# Delivery manifest and Bronze ------------------------------------------------------------

_HEADER = "'TransactionId,AccountId,CreatedDate,Amount,Currency,TransactionType'"
_BOM = "chr(65279)"

HEADER_VERDICTS = f"""
SELECT file_path, batch_date,
       COALESCE(starts_with(header, {_BOM}), false) AS has_bom,
       COALESCE((CASE WHEN starts_with(header, {_BOM}) THEN substr(header, 2) ELSE header END) = {_HEADER}, false) AS header_ok,
       CASE WHEN header IS NULL THEN 'EMPTY_FILE'
            WHEN NOT COALESCE((CASE WHEN starts_with(header, {_BOM}) THEN substr(header, 2) ELSE header END) = {_HEADER}, false)
            THEN 'HEADER_MISMATCH' END AS reason
FROM landing_files
"""

_FILES = f"""
WITH f AS (
  SELECT file_path, batch_date,
         ends_with(regexp_extract(file_path, '[^/]*$'), '.csv') AS taken,
         COALESCE((CASE WHEN starts_with(header, {_BOM}) THEN substr(header, 2) ELSE header END) = {_HEADER}, false) AS header_ok
  FROM landing_files),
sel AS (
  SELECT batch_date, COUNT(*) AS n_files, COUNT(*) FILTER (WHERE taken) AS n_taken,
         COUNT(*) FILTER (WHERE taken AND NOT header_ok) AS n_bad
  FROM f GROUP BY batch_date)
"""

BATCH_FILE_SELECTION = _FILES + """
SELECT batch_date, n_files, n_taken, n_bad, n_taken > 0 AND n_bad = 0 AS loadable FROM sel
"""

_BRONZE = _FILES + """,
bronze AS (
  SELECT NULLIF(r.transaction_id, '') AS transaction_id, r.source_file, f.batch_date,
         [COALESCE(c, '') FOR c IN [r.transaction_id, r.account_id, r.created_date, r.amount, r.currency, r.transaction_type]] AS content
  FROM raw_transactions r JOIN f ON r.source_file = f.file_path
  JOIN sel ON sel.batch_date = f.batch_date
  WHERE f.taken AND sel.n_taken > 0 AND sel.n_bad = 0)
"""

BRONZE_BATCH_INVENTORY = _BRONZE + """
SELECT batch_date, COUNT(DISTINCT source_file) AS n_files, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE transaction_id IS NULL) AS n_null_ids
FROM bronze GROUP BY batch_date
"""

FILES_CONTAINED_IN_OTHERS = _BRONZE + """,
held AS (SELECT source_file, content, COUNT(*) AS n FROM bronze GROUP BY source_file, content),
files AS (
  SELECT source_file, MIN(batch_date) AS batch_date, COUNT(*) AS n_lines, COUNT(DISTINCT content) AS n_contents
  FROM bronze GROUP BY source_file),
shared AS (
  SELECT a.source_file AS file_path, b.source_file AS contained_in, COUNT(*) AS n_shared
  FROM held a JOIN held b ON a.content = b.content AND b.n >= a.n AND a.source_file <> b.source_file
  GROUP BY a.source_file, b.source_file)
SELECT s.file_path, s.contained_in, a.batch_date, b.batch_date AS other_batch_date, a.n_lines, b.n_lines AS n_other_lines
FROM shared s JOIN files a ON a.source_file = s.file_path JOIN files b ON b.source_file = s.contained_in
WHERE s.n_shared = a.n_contents
"""

DUPLICATE_IDS_PER_BATCH = _BRONZE + """
SELECT batch_date, trim(transaction_id, ' ') AS transaction_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT transaction_id) + MAX(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS n_variants
FROM bronze GROUP BY batch_date, trim(transaction_id, ' ') HAVING COUNT(*) > 1
"""

# Warehouse sources -----------------------------------------------------------------------

_SOURCE_COLUMNS = {
    "src_customers": ["first_name", "last_name", "email", "created_date"],
    "src_products": ["product_name", "category", "price", "creation_date"],
    "src_orders": ["customer_id", "order_date", "order_status"],
    "src_order_items": ["order_id", "product_id", "quantity", "unit_price"],
}


def _state(table: str, key: str, as_of: str = "(SELECT MAX(extract_date) FROM {t})") -> str:
    """Per id, the row of its latest extract on or before the bound (ties: largest values)."""
    bound = as_of.format(t=table)
    order = ", ".join(["extract_date DESC"] + [f"{c} DESC NULLS LAST" for c in _SOURCE_COLUMNS[table]])
    return (
        f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM {table} WHERE extract_date <= {bound}) WHERE rn = 1)"
    )


CUSTOMER_STATE_AS_OF_JULY_2025 = f"""
SELECT customer_id, first_name, last_name, email, created_date, extract_date AS last_extract
FROM {_state('src_customers', 'customer_id', "DATE '2025-07-01'")}
"""

SOURCE_KEY_REPEATS = """
SELECT 'src_customers' AS table_name, extract_date, customer_id AS key_value, COUNT(*) AS n_rows,
       COUNT(DISTINCT (customer_id, first_name, last_name, email, created_date, extract_date)) AS n_distinct
FROM src_customers GROUP BY extract_date, customer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'src_products', extract_date, product_id, COUNT(*),
       COUNT(DISTINCT (product_id, product_name, category, price, creation_date, extract_date))
FROM src_products GROUP BY extract_date, product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'src_orders', extract_date, order_id, COUNT(*),
       COUNT(DISTINCT (order_id, customer_id, order_date, order_status, extract_date))
FROM src_orders GROUP BY extract_date, order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'src_order_items', extract_date, order_item_id, COUNT(*),
       COUNT(DISTINCT (order_item_id, order_id, product_id, quantity, unit_price, extract_date))
FROM src_order_items GROUP BY extract_date, order_item_id HAVING COUNT(*) > 1
"""

SOURCE_MISSING_REFERENCES = f"""
WITH c AS {_state('src_customers', 'customer_id')}, o AS {_state('src_orders', 'order_id')},
     p AS {_state('src_products', 'product_id')}, i AS {_state('src_order_items', 'order_item_id')}
SELECT 'src_orders' AS child_table, o.order_id AS child_id, 'customer_id' AS column_name, o.customer_id AS missing_value
FROM o WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'src_order_items', i.order_item_id, 'order_id', i.order_id
FROM i WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'src_order_items', i.order_item_id, 'product_id', i.product_id
FROM i WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = i.product_id)
"""


def _nulls(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {table}"
        for c in columns
    )


SOURCE_NULL_COUNTS = "\nUNION ALL\n".join(
    [
        _nulls("src_customers", ["customer_id", "last_name", "created_date", "extract_date"]),
        _nulls("src_products", ["product_id", "product_name", "category", "price", "creation_date", "extract_date"]),
        _nulls("src_orders", ["order_id", "customer_id", "order_date", "order_status", "extract_date"]),
        _nulls("src_order_items", ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "extract_date"]),
    ]
)


def _too_long(table: str, key: str, column: str, limit: int, state: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, {key} AS row_id, '{column}' AS column_name, CAST(length({column}) AS INTEGER) AS length "
        f"FROM {state} WHERE length({column}) > {limit}"
    )


SOURCE_OVERLONG_VALUES = "\nUNION ALL\n".join(
    [
        _too_long("src_customers", "customer_id", "first_name", 100, _state("src_customers", "customer_id")),
        _too_long("src_customers", "customer_id", "last_name", 100, _state("src_customers", "customer_id")),
        _too_long("src_customers", "customer_id", "email", 255, _state("src_customers", "customer_id")),
        _too_long("src_products", "product_id", "product_name", 255, _state("src_products", "product_id")),
        _too_long("src_products", "product_id", "category", 100, _state("src_products", "product_id")),
        _too_long("src_orders", "order_id", "order_status", 100, _state("src_orders", "order_id")),
    ]
)

STAGED_CUSTOMERS = f"""
WITH c AS {_state('src_customers', 'customer_id')}, o AS {_state('src_orders', 'order_id')},
first AS (SELECT customer_id, MIN(order_date) AS first_order FROM o GROUP BY customer_id),
j AS (SELECT c.*, first.first_order, c.email IS NULL AS r1, COALESCE(c.created_date > first.first_order, false) AS r2
      FROM c LEFT JOIN first ON c.customer_id = first.customer_id)
SELECT customer_id, first_name, last_name, lower(trim(email, ' ')) AS email, created_date,
       NOT (r1 OR r2) AS is_valid,
       NULLIF(concat_ws('; ', CASE WHEN r1 THEN 'Email is missing' END,
                               CASE WHEN r2 THEN 'Customer creation date occurs after first order date' END), '') AS validation_message
FROM j
"""

STAGED_PRODUCTS = f"""
WITH p AS {_state('src_products', 'product_id')},
s AS (SELECT *, CASE lower(trim(category, ' ')) WHEN 'tech' THEN 'Technology' WHEN 'clothing' THEN 'Clothing'
                     WHEN 'appliance' THEN 'Appliance' END AS std_category FROM p)
SELECT product_id, product_name, category, std_category, price, creation_date, std_category IS NOT NULL AS is_valid,
       CASE WHEN std_category IS NULL THEN 'Unknown Product Category' END AS validation_message
FROM s
"""

STAGED_ORDERS = f"""
WITH c AS {_state('src_customers', 'customer_id')}, o AS {_state('src_orders', 'order_id')},
s AS (SELECT o.*, c.created_date AS customer_created,
             CASE lower(trim(o.order_status, ' ')) WHEN 'done' THEN 'Completed' WHEN 'pend' THEN 'Pending'
                  WHEN 'pending' THEN 'Pending' WHEN 'cancel' THEN 'Cancelled' END AS std_order_status
      FROM o JOIN c ON o.customer_id = c.customer_id)
SELECT order_id, customer_id, order_date, order_status, std_order_status,
       NOT (std_order_status IS NULL OR order_date < customer_created) AS is_valid,
       NULLIF(concat_ws('; ', CASE WHEN std_order_status IS NULL THEN 'Unknown Order Status' END,
                               CASE WHEN order_date < customer_created THEN 'Order date occurs before customer creation date' END), '')
         AS validation_message
FROM s
"""

STAGED_ORDER_ITEMS = f"""
WITH i AS {_state('src_order_items', 'order_item_id')}
SELECT order_item_id, order_id, product_id, quantity, unit_price, NOT (quantity <= 0 OR unit_price <= 0) AS is_valid,
       NULLIF(concat_ws('; ', CASE WHEN quantity <= 0 THEN 'Quantity must be greater than 0' END,
                               CASE WHEN unit_price <= 0 THEN 'UnitPrice must be greater than 0' END), '') AS validation_message
FROM i
"""

FIRST_ORDER_PER_CUSTOMER = f"""
WITH o AS {_state('src_orders', 'order_id')}
SELECT customer_id, MIN(order_date) AS first_order, COUNT(*) AS n_orders FROM o GROUP BY customer_id
"""

LATE_ARRIVING_ORDERS = """
WITH per_order AS (
  SELECT order_id, arg_min(order_date, (extract_date, order_date)) AS order_date, MIN(extract_date) AS first_extract, COUNT(*) AS n_rows
  FROM src_orders GROUP BY order_id),
dates AS (SELECT DISTINCT extract_date FROM src_orders),
due AS (
  SELECT p.*, (SELECT MIN(d.extract_date) FROM dates d WHERE CAST(d.extract_date AS TIMESTAMP) > p.order_date) AS due_extract
  FROM per_order p)
SELECT order_id, order_date, due_extract, first_extract, n_rows FROM due WHERE first_extract > due_extract
"""

CUSTOMER_ACCOUNT_TOTALS = """
WITH held AS (SELECT DISTINCT customer_id, account_id FROM accounts)
SELECT customer_id, COUNT(DISTINCT h.account_id) AS n_accounts, COUNT(DISTINCT p.account_id) AS n_active_accounts,
       COUNT(p.account_id) AS n_transactions, CAST(SUM(p.amount) AS DECIMAL(38,2)) AS total_amount
FROM held h LEFT JOIN posted_transactions p USING (account_id) GROUP BY customer_id
"""

REFERENCE_SQL: dict[str, str] = {
    "filter_by_sign": LEDGER_BY_SIGN,
    "amount_correction": LEDGER_WITH_CORRECTIONS,
    "fee_projection": LEDGER_FEES,
    "account_totals": ACCOUNT_TOTALS,
    "high_value_accounts": HIGH_VALUE_ACCOUNTS,
    "positive_account_totals": POSITIVE_ACCOUNT_TOTALS,
    "customer_account_totals": CUSTOMER_ACCOUNT_TOTALS,
    "orphan_transactions": ORPHAN_LEDGER_ROWS,
    "known_account_transactions": KNOWN_ACCOUNT_LEDGER_ROWS,
    "account_summary_report": ACCOUNT_SUMMARY,
    "csv_header_check": HEADER_VERDICTS,
    "batch_file_selection": BATCH_FILE_SELECTION,
    "bronze_batch_inventory": BRONZE_BATCH_INVENTORY,
    "duplicate_transaction_ids": DUPLICATE_IDS_PER_BATCH,
    "redelivered_files": FILES_CONTAINED_IN_OTHERS,
    "source_state_as_of": CUSTOMER_STATE_AS_OF_JULY_2025,
    "check_unique_key": SOURCE_KEY_REPEATS,
    "check_foreign_key": SOURCE_MISSING_REFERENCES,
    "check_not_null": SOURCE_NULL_COUNTS,
    "check_domain": SOURCE_OVERLONG_VALUES,
    "stage_customers": STAGED_CUSTOMERS,
    "stage_products": STAGED_PRODUCTS,
    "stage_orders": STAGED_ORDERS,
    "stage_order_items": STAGED_ORDER_ITEMS,
    "earliest_order_date": FIRST_ORDER_PER_CUSTOMER,
    "late_arriving_orders": LATE_ARRIVING_ORDERS,
}
