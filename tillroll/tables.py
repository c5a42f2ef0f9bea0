"""Ledger table definitions: schemas, keys and partitioning."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``lineage`` holds metadata columns that are added on load and returned to readers only on request.
    ``partition`` is a SQL expression. The store partitions rows by its value, so that each
    partition can be read, overwritten and dropped independently.
    ``combiners`` maps each value column of an aggregate table to the function (sum, min or max) that merges it.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    lineage: dict[str, str] = field(default_factory=dict)
    partition: str | None = None
    combiners: dict[str, Callable[[str], Column]] = field(default_factory=dict)

    @property
    def stored_columns(self) -> dict[str, str]:
        return self.columns | self.lineage

    def combined(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key using ``combiners``."""
        return df.groupBy(*self.key).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.combiners.items())
        )


def to_ddl(columns: dict[str, str]) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


LINE_PRICE_TYPE = "decimal(10,4)"
CATALOGUE_PRICE_TYPE = "decimal(10,3)"
REVENUE_TYPE = "decimal(38,4)"

# Schema of a typed invoice line, in CSV field order.
LINE_COLUMNS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "unit_price": LINE_PRICE_TYPE,
    "customer_id": "string",
    "country": "string",
}
FIELDS = tuple(LINE_COLUMNS)
TYPED_FIELDS = tuple(
    name for name, data_type in LINE_COLUMNS.items() if data_type != "string"
)
RAW_LINE_COLUMNS = dict.fromkeys(FIELDS, "string")

# Invoice numbers roll over, so a number alone does not identify an invoice.
INVOICE_KEY = ("invoice_no", "customer_id", "invoice_date")
TOTAL_KEY = ("customer_id", "stock_code", "country")
ITEM_KEY = ("stock_code",)

_ID_COLUMN = {"id": "bigint"}
_BATCH_COLUMN = {"batch_id": "bigint"}
_TOTAL_COLUMNS = {
    "customer_id": "string",
    "stock_code": "string",
    "country": "string",
    "quantity_sum": "bigint",
}
_ITEM_COLUMNS = {
    "stock_code": "string",
    "description": "string",
    "unit_price": CATALOGUE_PRICE_TYPE,
    "instances": "bigint",
}

# Input tables.
INVOICE_LINES = Table("invoice_lines", _BATCH_COLUMN | RAW_LINE_COLUMNS)
DELIVERIES = Table(
    "batch_deliveries",
    {
        "delivery_id": "bigint",
        "batch_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
    },
)
UPLOADS = Table(
    "invoice_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
)
INPUT_TABLES = (INVOICE_LINES, DELIVERIES, UPLOADS)

# Accepted and rejected lines. Rows that predate the first load have no batch ID.
HISTORY = Table(
    "retail_atomic",
    _ID_COLUMN | LINE_COLUMNS,
    ("id",),
    lineage=_BATCH_COLUMN,
    partition="batch_id",
)
AUDIT = Table(
    "retail_audit",
    _ID_COLUMN | LINE_COLUMNS,
    ("id",),
    lineage=_BATCH_COLUMN
    | {"reject_reasons": "string"}
    | {f"raw_{name}": "string" for name in TYPED_FIELDS},
    partition="batch_id",
)

# Cumulative tables and their per-load staging tables. ``entries`` counts the records contributing to a total
# (loaded lines and imported balances), so that a batch rollback can tell when to delete a key.
# A null counts as one entry. ``action`` records the operation that the latest upsert applied to the row.
TOTALS = Table(
    "retail_agg",
    _TOTAL_COLUMNS,
    TOTAL_KEY,
    lineage={"entries": "bigint", "action": "string"},
)
STAGED_TOTALS = Table(
    "retail_agg_temp", _TOTAL_COLUMNS, TOTAL_KEY, lineage={"entries": "bigint"}
)
CATALOGUE = Table("stock_info", _ITEM_COLUMNS, ITEM_KEY, lineage={"action": "string"})
STAGED_ITEMS = Table("stock_temp", _ITEM_COLUMNS | {"unit_price": "double"}, ITEM_KEY)

LEDGER_TABLES = (TOTALS, STAGED_TOTALS, HISTORY, AUDIT, CATALOGUE, STAGED_ITEMS)

# Ordered log of all catalogue merges, used to rebuild the catalogue with a given batch excluded.
CATALOGUE_LOG = Table("catalogue_log", _ITEM_COLUMNS, lineage={"merge_order": "bigint"})

# Quarantine tables.
MALFORMED_RECORDS = Table(
    "malformed_records",
    {"file_name": "string", "record": "string"},
    lineage=_BATCH_COLUMN,
)
REFUSED_FILES = Table(
    "refused_files",
    dict.fromkeys(("file_name", "lacking", "repeated"), "string"),
    lineage=_BATCH_COLUMN,
)
QUARANTINED_TOTALS = Table("quarantined_totals", STAGED_TOTALS.columns)
QUARANTINED_ITEMS = Table("quarantined_items", STAGED_ITEMS.columns)
QUARANTINE_TABLES = (
    MALFORMED_RECORDS,
    REFUSED_FILES,
    QUARANTINED_TOTALS,
    QUARANTINED_ITEMS,
)

EXPORT = Table(
    "export",
    {
        "customer_id": "string",
        "stock_code": "string",
        "description": "string",
        "country": "string",
        "unit_price": CATALOGUE_PRICE_TYPE,
        "quantity_sum": "bigint",
    },
    TOTAL_KEY,
)
