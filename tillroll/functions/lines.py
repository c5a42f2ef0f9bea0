"""Predicates that classify stored invoice lines for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_sale() -> Column:
    """Return whether the line has a positive quantity, regardless of price."""
    return col("quantity") > 0


def is_purchase() -> Column:
    """Return whether the line is a sale with a positive unit price."""
    return is_sale() & (col("unit_price") > 0)


def is_credit_note() -> Column:
    """Return whether the invoice number has the cancellation prefix."""
    return col("invoice_no").startswith("C")


def is_cancellation() -> Column:
    """Return whether the line is on a credit note and has a negative quantity."""
    return is_credit_note() & (col("quantity") < 0)
