"""Explicit schemas for every dataset the library reads and writes.

Schemas are never inferred: inference costs an extra scan and lets one bad file change a type.
"""

RECORD_FIELDS = ("transaction_id", "amount", "date", "category_id", "customer_id")

RAW_TRANSACTIONS = (
    "transaction_id string, amount double, date string, category_id bigint, customer_id string, "
    "source_file string, landed_at timestamp_ntz"
)

FEED_BY_DAY = f"{RAW_TRANSACTIONS}, transaction_date date"

RAW_LINES = (
    "source_file string, line_no bigint, line_text string, landed_at timestamp_ntz"
)

DIMENSION = "id bigint, name string, description string, created_at timestamp_ntz"

CATEGORY_LOADS = (
    "load_no bigint, row_no bigint, id bigint, name string, description string, "
    "loaded_at timestamp_ntz"
)

STATEMENT_PAGES = (
    "statement_id string, page_no bigint, fetched_at timestamp_ntz, "
    "column_metadata array<struct<name:string,type_name:string>>, "
    "records array<array<struct<long_value:bigint,string_value:string,is_null:boolean>>>"
)

CURATED_TYPES = {
    "transaction_date": "date",
    "category_id": "bigint",
    "category_name": "string",
    "total_amount": "double",
    "transaction_count": "bigint",
}
CURATED = ", ".join(f"{name} {dtype}" for name, dtype in CURATED_TYPES.items())
CURATED_COLUMNS = tuple(CURATED_TYPES)
CURATED_KEY = ("transaction_date", "category_id", "category_name")

# The warehouse key excludes the category name, which can change between loads.
WAREHOUSE_KEY = ("transaction_date", "category_id")
