"""Declared schemas of the raw document exports and of the warehouse tables.

Document schemas are applied when a source is scanned, so a field that a
document lacks reads as NULL and a type drift in the export fails fast instead
of silently changing the plan. Table contracts describe the warehouse tables:
their column order, their types and which columns are required.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()

TRANSACTION_DOC_SCHEMA = StructType(
    [
        StructField("_id", STRING),
        StructField("user_id", STRING),
        StructField("short_term", STRING),
        StructField("long_term", STRING),
        StructField("access_day", STRING),
        StructField("action", STRING),
        StructField("device", STRING),
        StructField("user_agent", STRING),
        StructField("source", STRING),
        StructField("ip", STRING),
        StructField("last_updated", TIMESTAMP),
        StructField("details", STRING),
    ]
)

USER_DOC_SCHEMA = StructType(
    [
        StructField("_id", STRING),
        StructField("user_id", STRING),
        StructField("email", STRING),
        StructField("gender", STRING),
        StructField("age", LONG),
        StructField("country", STRING),
        StructField("credit_card", BOOLEAN),
        StructField("membership", BOOLEAN),
        StructField("register_date", TIMESTAMP),
        StructField("last_updated", TIMESTAMP),
        StructField("first_created", STRING),
    ]
)

PRODUCT_DOC_SCHEMA = StructType(
    [
        StructField("_id", STRING),
        StructField("product_id", STRING),
        StructField("product_name", STRING),
        StructField("main", STRING),
        StructField("category", STRING),
        StructField("product_type", STRING),
        StructField("original_price", STRING),
        StructField("special_price", STRING),
        StructField("last_updated", TIMESTAMP),
    ]
)

SOURCE_CONFIG_SCHEMA = StructType(
    [
        StructField("_id", STRING),
        StructField("name", STRING),
        StructField("sources", ArrayType(STRING)),
        StructField("seq", LONG),
    ]
)

#: Timed site events; these are delivered as they are, without a cleaner.
EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LONG),
        StructField("ts", TIMESTAMP),
        StructField("user_id", LONG),
        StructField("event_type", STRING),
        StructField("value", DOUBLE),
        StructField("props", STRING),
    ]
)

# Source name -> (stored table name, document schema).
DOCUMENT_SOURCES: dict[str, tuple[str, StructType]] = {
    "user": ("user_docs", USER_DOC_SCHEMA),
    "transaction": ("transaction_docs", TRANSACTION_DOC_SCHEMA),
    "product": ("product_docs", PRODUCT_DOC_SCHEMA),
    "source_config": ("source_configs", SOURCE_CONFIG_SCHEMA),
}


@dataclass(frozen=True)
class ContractColumn:
    """One column of a table contract: name, type of cleaned rows, required or not."""
    name: str
    dtype: DataType
    required: bool = False


@dataclass(frozen=True)
class TableContract:
    """Column order, types and required columns of one warehouse table.

    ``dtype`` is the type a cleaned row carries; timestamps are stored in the
    warehouse as fixed-format text (see ``functions.timeutil.timestamp_text``).
    """

    name: str
    columns: tuple[ContractColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def schema(self) -> StructType:
        """Schema of cleaned rows (timestamps typed)."""
        return StructType([StructField(c.name, c.dtype) for c in self.columns])

    def stored_schema(self) -> StructType:
        """Schema of stored rows: timestamps become text."""
        return StructType(
            [
                StructField(c.name, STRING if isinstance(c.dtype, TimestampNTZType) else c.dtype)
                for c in self.columns
            ]
        )

    def timestamp_columns(self) -> list[str]:
        return [c.name for c in self.columns if isinstance(c.dtype, TimestampNTZType)]

    def with_required(self, extra: list[str]) -> "TableContract":
        """A stricter copy in which the ``extra`` columns are required too."""
        return TableContract(
            self.name,
            tuple(ContractColumn(c.name, c.dtype, c.required or c.name in extra) for c in self.columns),
        )


USER_CONTRACT = TableContract(
    "user",
    (
        ContractColumn("user_id", STRING, True),
        ContractColumn("email", STRING),
        ContractColumn("gender", STRING),
        ContractColumn("age", LONG, True),
        ContractColumn("country", STRING, True),
        ContractColumn("credit_card", BOOLEAN),
        ContractColumn("membership", BOOLEAN, True),
        ContractColumn("register_date", TIMESTAMP, True),
        ContractColumn("last_updated", TIMESTAMP, True),
    ),
)

# Default transaction contract: the product columns are nullable, because
# events such as searches and empty views carry no product.
TRANSACTION_CONTRACT = TableContract(
    "transaction",
    (
        ContractColumn("user_id", STRING, True),
        ContractColumn("short_term", STRING, True),
        ContractColumn("long_term", STRING, True),
        ContractColumn("access_day", STRING, True),
        ContractColumn("action", STRING),
        ContractColumn("device", STRING),
        ContractColumn("user_agent", STRING),
        ContractColumn("source", STRING),
        ContractColumn("ip", STRING),
        ContractColumn("last_updated", TIMESTAMP, True),
        ContractColumn("product_id", STRING),
        ContractColumn("product_name", STRING),
        ContractColumn("main", STRING),
        ContractColumn("category", STRING),
        ContractColumn("product_type", STRING),
        ContractColumn("original_price", DOUBLE),
        ContractColumn("special_price", DOUBLE),
        ContractColumn("quantity", LONG),
    ),
)

# The load-time contract of the warehouse: every product column is required.
STRICT_TRANSACTION_CONTRACT = TRANSACTION_CONTRACT.with_required(
    ["product_id", "product_name", "main", "category", "product_type"]
)

PRODUCT_CONTRACT = TableContract(
    "product",
    tuple(
        ContractColumn(f.name, f.dataType, f.name in ("_id",)) for f in PRODUCT_DOC_SCHEMA.fields
    ),
)

USER_COLUMNS = USER_CONTRACT.names
TRANSACTION_COLUMNS = TRANSACTION_CONTRACT.names

BATCH_COLUMN = "batch_date"
RUN_COLUMN = "run_date"

CONVERSION_STATS_SCHEMA = StructType(
    [
        StructField("country", STRING),
        StructField("total_access_cnts", LONG),
        StructField("total_purchase", LONG),
    ]
)

PRODUCT_STATS_SCHEMA = StructType(
    [
        StructField("main", STRING),
        StructField("category", STRING),
        StructField("product_type", STRING),
        StructField("access_cnts", LONG),
        StructField("access_users", LONG),
        StructField("page_views", LONG),
        StructField("pv_per_user", DOUBLE),
        StructField("stamp", STRING),
    ]
)

VIEW_STATS_SCHEMA = StructType(
    [
        StructField("stamp", STRING),
        StructField("access_cnts", LONG),
        StructField("access_users", LONG),
        StructField("page_views", LONG),
        StructField("pv_per_user", DOUBLE),
    ]
)

EVENT_COUNT_SCHEMA = StructType(
    [
        StructField("hour", TIMESTAMP),
        StructField("event_type", STRING),
        StructField("events", LONG),
        StructField("day", STRING),
    ]
)

REPORT_SCHEMAS = {
    "conversion_stats": CONVERSION_STATS_SCHEMA,
    "product_stats": PRODUCT_STATS_SCHEMA,
    "view_stats": VIEW_STATS_SCHEMA,
}
