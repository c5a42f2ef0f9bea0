"""Expected output schema of each query, in column order. An asterisk marks key columns."""

_EXPORT_SCHEMA = (
    "*customer_id string, *stock_code string, description string, *country string, unit_price decimal(10,3), "
    "quantity_sum bigint"
)
