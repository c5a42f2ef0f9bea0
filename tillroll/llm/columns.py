"""Text and array column expressions shared by the corpus operators."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    from_json,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

# In Java regexes, whitespace is only the space and the control characters from tab to carriage return.
WORD_PATTERN = r"\S+"

_LARGEST_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenise the text, by default on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def document_struct() -> Column:
    """Wrap the input row in a ``document`` struct, so its column names cannot collide with an operator's."""
    return struct("*").alias("document")


def document_key() -> Column:
    """Build ``doc_key``, a non-null key shared only by rows with the same ID and text.

    It sorts by ``doc_id`` with nulls last, breaking ties by a hash of the text.
    """
    doc_id = col("doc_id").cast("long")
    fields = coalesce(doc_id, lit(_LARGEST_ID)).alias("id"), xxhash64(
        doc_id, "text"
    ).alias("hash")
    return struct(*fields).alias("doc_key")


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of type ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row rather than once per array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    exponents = sequence(log2(size(sorted_array) + 1).cast("int"), lit(0), lit(-1))
    return aggregate(exponents, lit(0), advance)
