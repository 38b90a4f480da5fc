"""Table names and schema definitions for the source feed and the star schema."""

LINES_TABLE = "invoice_lines"
FILES_TABLE = "invoice_files"
FACT_TABLE = "fact_transactions"
CUSTOMERS_TABLE = "dim_customers"
PRODUCTS_TABLE = "dim_products"
DATES_TABLE = "dim_dates"
CATEGORIES_TABLE = "categories"
LISTINGS_TABLE = "product_listings"
MONTHLY_METRICS_TABLE = "monthly_metrics"
TIMING_LOG_TABLE = "query_performance_log"

STAR_TABLES = (CUSTOMERS_TABLE, PRODUCTS_TABLE, DATES_TABLE, FACT_TABLE)

# Loads do not create these tables, so they are read as empty when missing.
OPTIONAL_TABLES = (CATEGORIES_TABLE, TIMING_LOG_TABLE)

# The eight raw fields of an exported invoice line, in CSV header order.
RAW_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "string",
    "unit_price": "decimal(18,4)",
    "customer_id": "string",
    "country": "string",
}
RAW_FIELDS = tuple(RAW_TYPES)
CSV_HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

TABLE_SCHEMAS = {
    LINES_TABLE: {
        "line_id": "bigint",
        "batch_id": "bigint",
        "received_at": "timestamp_ntz",
        **RAW_TYPES,
    },
    FILES_TABLE: {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
    FACT_TABLE: {
        "transaction_id": "bigint",
        "invoice_no": "string",
        "customer_id": "bigint",
        "product_id": "bigint",
        "date_id": "bigint",
        "invoice_date": "timestamp_ntz",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "total_amount": "decimal(12,2)",
        "created_at": "timestamp_ntz",
    },
    CUSTOMERS_TABLE: {
        "customer_id": "bigint",
        "country": "string",
        "first_purchase_date": "date",
        "last_purchase_date": "date",
        # Wide enough to avoid overflow. Spark upcasts narrower column types on read.
        "total_orders": "bigint",
        "lifetime_value": "decimal(38,2)",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    PRODUCTS_TABLE: {
        "product_id": "bigint",
        "stock_code": "string",
        "description": "string",
        "unit_price": "decimal(10,2)",
        "category_id": "bigint",
        "created_at": "timestamp_ntz",
    },
    DATES_TABLE: {
        "date_id": "bigint",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week": "int",
        "day_of_month": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
        "created_at": "timestamp_ntz",
    },
    CATEGORIES_TABLE: {"category_id": "bigint", "category_name": "string"},
    LISTINGS_TABLE: {
        "listing_id": "bigint",
        "stock_code": "string",
        "description": "string",
    },
    TIMING_LOG_TABLE: {
        "log_id": "bigint",
        "query_name": "string",
        "execution_time_ms": "int",
        "logged_at": "timestamp_ntz",
    },
}

SURROGATE_KEYS = {
    FACT_TABLE: "transaction_id",
    PRODUCTS_TABLE: "product_id",
    DATES_TABLE: "date_id",
    TIMING_LOG_TABLE: "log_id",
}

# Star schema column limits: maximum lengths in characters, and exclusive bounds on monetary values.
MAX_TEXT_LENGTH = 50
MAX_CALENDAR_NAME_LENGTH = 20
PRICE_BOUND = 10**8
AMOUNT_BOUND = 10**10


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
