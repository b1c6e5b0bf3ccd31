"""Declared schemas, codes and lookup values shared by the jobs.

Schemas are declared, never inferred: CSV columns bind by position, so a
declared all-string schema keeps every source value exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The transaction CSV header, exactly as a delivered file must start.
TRANSACTION_HEADER = "TransactionId,AccountId,CreatedDate,Amount,Currency,TransactionType"

# Bronze keeps the six source fields as nullable strings.
RAW_FIELDS = ["transaction_id", "account_id", "created_date", "amount", "currency", "transaction_type"]
RAW_TRANSACTION_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

BRONZE_COLUMNS = RAW_FIELDS + ["source_file", "ingested_at_utc", "batch_date"]

AMOUNT_TYPE = T.DecimalType(18, 2)

# Silver rejection codes, in the order they are listed on a rejected row.
REJECTION_CODES = [
    "INVALID_DATE",
    "INVALID_AMOUNT",
    "INVALID_TRANSACTION_TYPE",
    "DUPLICATE_TRANSACTION_ID",
    "INVALID_TRANSACTION_ID",
]

# Transaction types a Silver row may carry.
VALID_TRANSACTION_TYPES = ["Deposit", "Withdrawal"]

# An amount is valid only if its untrimmed text is plain digits with at most two decimals.
AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?$"

SILVER_COLUMNS = [
    "transaction_id", "account_id", "created_date", "amount", "currency", "transaction_type",
    "source_file", "batch_date", "raw_amount", "is_valid_date", "is_valid_amount",
    "is_valid_transaction_type", "transaction_id_count", "is_unique_transaction_id",
    "is_valid_transaction_id", "is_valid_record", "rejection_reasons",
]

LEDGER_COLUMNS = ["transaction_id", "account_id", "amount"]

# Warehouse staging lookups: lower-cased, trimmed source text -> standard value.
CATEGORY_MAP = {"tech": "Technology", "clothing": "Clothing", "appliance": "Appliance"}
ORDER_STATUS_MAP = {"done": "Completed", "pend": "Pending", "pending": "Pending", "cancel": "Cancelled"}

# Staging validation messages.
MSG_EMAIL_MISSING = "Email is missing"
MSG_CUSTOMER_AFTER_FIRST_ORDER = "Customer creation date occurs after first order date"
MSG_UNKNOWN_CATEGORY = "Unknown Product Category"
MSG_UNKNOWN_STATUS = "Unknown Order Status"
MSG_ORDER_BEFORE_CUSTOMER = "Order date occurs before customer creation date"
MSG_QUANTITY = "Quantity must be greater than 0"
MSG_UNIT_PRICE = "UnitPrice must be greater than 0"

# Declared source column lengths, in characters.
SOURCE_LENGTH_LIMITS = {
    "src_customers": {"first_name": 100, "last_name": 100, "email": 255},
    "src_products": {"product_name": 255, "category": 100},
    "src_orders": {"order_status": 100},
}

# Source tables of the warehouse: key column and the columns the source declares required.
SOURCE_TABLES = {
    "src_customers": {
        "key": "customer_id",
        "columns": ["customer_id", "first_name", "last_name", "email", "created_date"],
        "required": ["customer_id", "last_name", "created_date"],
    },
    "src_products": {
        "key": "product_id",
        "columns": ["product_id", "product_name", "category", "price", "creation_date"],
        "required": ["product_id", "product_name", "category", "price", "creation_date"],
    },
    "src_orders": {
        "key": "order_id",
        "columns": ["order_id", "customer_id", "order_date", "order_status"],
        "required": ["order_id", "customer_id", "order_date", "order_status"],
    },
    "src_order_items": {
        "key": "order_item_id",
        "columns": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
        "required": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
    },
}



def _declared(columns: dict[str, T.DataType], optional: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([T.StructField(name, kind, name in optional) for name, kind in columns.items()])


_TEXT, _ID, _TIME, _DAY, _PRICE = T.StringType(), T.LongType(), T.TimestampNTZType(), T.DateType(), T.DecimalType(10, 2)

# Tables that are delivered as text, with their column types; all but the optional columns are required.
DELIVERED_TABLES = {
    "accounts": _declared({"account_id": _TEXT, "customer_id": _TEXT, "account_type": _TEXT}),
    "posted_transactions": _declared({"transaction_id": _TEXT, "account_id": _TEXT, "amount": AMOUNT_TYPE}, ("amount",)),
    "src_customers": _declared(
        {"customer_id": _ID, "first_name": _TEXT, "last_name": _TEXT, "email": _TEXT, "created_date": _TIME, "extract_date": _DAY},
        ("first_name", "email"),
    ),
    "src_products": _declared(
        {"product_id": _ID, "product_name": _TEXT, "category": _TEXT, "price": _PRICE, "creation_date": _TIME, "extract_date": _DAY}
    ),
    "src_orders": _declared(
        {"order_id": _ID, "customer_id": _ID, "order_date": _TIME, "order_status": _TEXT, "extract_date": _DAY}
    ),
    "src_order_items": _declared(
        {"order_item_id": _ID, "order_id": _ID, "product_id": _ID, "quantity": T.IntegerType(), "unit_price": _PRICE, "extract_date": _DAY}
    ),
}

# Run log statuses.
RUN_RUNNING = "Running"
RUN_SUCCESS = "Success"
RUN_FAILED = "Failed"
RUN_STATUSES = [RUN_RUNNING, RUN_SUCCESS, RUN_FAILED]
