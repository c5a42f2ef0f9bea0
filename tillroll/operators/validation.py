"""Cleaning rules and validation that splits raw lines into clean and rejected records."""

from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    shiftright,
    spark_partition_id,
    when,
)

from tillroll.functions import parsing
from tillroll.sources.splits import with_small_shuffle_partitions
from tillroll.tables import FIELDS, MALFORMED_RECORDS, TYPED_FIELDS

# The number of characters in a valid id.
ID_WIDTHS = {"invoice_no": 6, "stock_code": 5, "customer_id": 5}
# Bits per packed id, including the sign. Valid ids are plain integers, and all three fit in one bigint.
_ID_BITS = 21


@dataclass(frozen=True)
class CleaningRules:
    """Options that vary between cleaning rule sets."""

    drop_repeats: bool
    require_country: bool
    cut_fractions: bool

    @property
    def required_fields(self) -> tuple[str, ...]:
        return tuple(
            name for name in FIELDS if name != "country" or self.require_country
        )


STRICT = CleaningRules(drop_repeats=True, require_country=True, cut_fractions=False)
# Legacy rules applied by earlier loads. Use them to reproduce those results.
LENIENT = CleaningRules(drop_repeats=False, require_country=False, cut_fractions=True)
RULE_SETS = {"strict": STRICT, "lenient": LENIENT}


def raw_field(name: str) -> Column:
    """Return the column holding a field's unparsed value in a validated line."""
    return col(f"raw_{name}")


def has_required_fields(rules: CleaningRules = STRICT) -> Column:
    """Check that every required field of a validated line is non-null. The result is never null."""
    return expr(" and ".join(f"{name} is not null" for name in rules.required_fields))


def is_valid_id(name: str) -> Column:
    """Check that an id column holds a valid id in canonical form."""
    return parsing.parse_id(col(name), ID_WIDTHS[name]) == col(name)


@lru_cache(maxsize=len(RULE_SETS))
def _get_field_parsers(rules: CleaningRules, owner: SparkContext) -> dict[str, Column]:
    """Return each field's parse expression, cached per SparkContext because building them takes many JVM calls."""
    return {
        **{
            name: parsing.parse_id(raw_field(name), width, rules.cut_fractions)
            for name, width in ID_WIDTHS.items()
        },
        "description": parsing.parse_text(raw_field("description")),
        "quantity": parsing.parse_integer(raw_field("quantity"), rules.cut_fractions),
        "invoice_date": parsing.parse_invoice_date(raw_field("invoice_date")),
        "unit_price": parsing.parse_price(raw_field("unit_price")),
        "country": parsing.parse_text(raw_field("country")),
    }


def check_lines(lines: DataFrame, rules: CleaningRules = STRICT) -> DataFrame:
    """Parse and validate raw lines in a batch or streaming DataFrame.

    Each field is replaced by its typed value, or null if invalid, and its original text is kept
    as ``raw_<field>``. ``accepted`` flags valid lines, and ``reject_reasons`` lists the invalid
    fields. Other columns pass through. Malformed lines (those with a non-null ``record``) are always rejected.
    """
    is_valid = (
        has_required_fields(rules) & isnull("record")
        if "record" in lines.columns
        else has_required_fields(rules)
    )
    invalid_fields = [when(isnull(name), name) for name in rules.required_fields]
    return (
        lines.withColumnsRenamed({name: f"raw_{name}" for name in FIELDS})
        .withColumns(_get_field_parsers(rules, lines.sparkSession.sparkContext))
        # Predicate pushdown would duplicate the parse expressions. A generator blocks it, so they run once.
        .withColumn("accepted", explode(array(is_valid)))
        .withColumn(
            "reject_reasons",
            when(col("accepted"), "").otherwise(concat_ws(",", *invalid_fields)),
        )
    )


def get_valid_lines(validated_df: DataFrame, *keep: str) -> DataFrame:
    """Return accepted lines, including duplicates, with typed fields and the columns named in ``keep``."""
    return validated_df.filter("accepted").select(*keep, *FIELDS)


def get_clean_lines(
    validated_df: DataFrame, *group_cols: str, rules: CleaningRules = STRICT
) -> DataFrame:
    """Return the valid lines to load, deduplicated within ``group_cols`` if the rules require it."""
    valid_df = get_valid_lines(validated_df, *group_cols)
    if not rules.drop_repeats:
        return valid_df
    # Valid ids are plain integers, so cast them to int to reduce shuffle size.
    deduped_df = (
        with_small_shuffle_partitions(valid_df)
        .withColumns({name: col(name).cast("int") for name in ID_WIDTHS})
        .distinct()
    )
    return deduped_df.withColumns(
        {name: col(name).cast("string") for name in ID_WIDTHS}
    )


def rejected_lines(validated_df: DataFrame, *keep: str) -> DataFrame:
    """Return rejected lines with their raw values and rejection reasons."""
    return validated_df.filter("not accepted").select(
        *keep, *(raw_field(name).alias(name) for name in FIELDS), "reject_reasons"
    )


def build_line_entries(validated_df: DataFrame) -> DataFrame:
    """Convert validated lines with a ``batch_id`` into history entries if ``accepted``, else audit log entries.

    Rejected lines keep their raw text. Their amounts and date are also parsed where possible and stored
    alongside the raw values. Malformed lines additionally keep their ``file_name`` and ``record``.
    """
    accepted = col("accepted")
    string_fields = [name for name in FIELDS if name not in TYPED_FIELDS]
    malformed_cols = (
        MALFORMED_RECORDS.columns if "record" in validated_df.columns else ()
    )
    return validated_df.select(
        "batch_id",
        "accepted",
        *(
            when(accepted, col(name)).otherwise(raw_field(name)).alias(name)
            for name in string_fields
        ),
        *TYPED_FIELDS,
        *(
            when(~accepted, raw_field(name)).alias(f"raw_{name}")
            for name in TYPED_FIELDS
        ),
        "reject_reasons",
        *(when(isnotnull("record"), col(name)).alias(name) for name in malformed_cols),
    )


def pack_entries(entries: DataFrame) -> DataFrame:
    """Pack the output of ``build_line_entries`` to reduce shuffle size. ``unpack_entries`` restores it.

    An accepted line's ids are bit-packed into one bigint. Mostly constant columns come first and
    the description last, since shuffle compression benefits from runs of identical bytes.
    """
    accepted = col("accepted")
    packed_ids = lit(0).cast("bigint")
    for name in ID_WIDTHS:
        packed_ids = shiftleft(packed_ids, _ID_BITS) + (
            col(name).try_cast("int") + (1 << _ID_BITS - 1)
        )
    varying_cols = (
        "invoice_date",
        "ids",
        "quantity",
        "unit_price",
        "country",
        "description",
    )
    return (
        entries.withColumn("ids", when(accepted, packed_ids))
        .withColumns({name: when(~accepted, col(name)) for name in ID_WIDTHS})
        .select(
            *(name for name in entries.columns if name not in varying_cols),
            *varying_cols,
        )
    )


def unpack_entries(entries: DataFrame) -> DataFrame:
    """Restore the string id columns from the output of ``pack_entries``."""
    id_cols = {}
    for index, name in enumerate(reversed(ID_WIDTHS)):
        id_value = shiftright("ids", index * _ID_BITS) % (1 << _ID_BITS) - (
            1 << _ID_BITS - 1
        )
        id_cols[name] = coalesce(id_value.cast("string"), name)
    return entries.withColumns(id_cols).drop("ids")


def deduplicate_accepted_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate accepted entries and keep all rejected ones, using a single shuffle.

    Rejected duplicates are counted, then exploded back into rows. They are counted per input
    partition to avoid skew when there are many of them.
    """
    accepted = col("accepted")
    packed_df = pack_entries(
        with_small_shuffle_partitions(entries).withColumn(
            "origin", when(~accepted, spark_partition_id())
        )
    )
    counts_df = packed_df.groupBy(*packed_df.columns).agg(
        when(accepted, 1).otherwise(count("*")).cast("int").alias("copies")
    )
    return (
        unpack_entries(counts_df)
        .withColumn("accepted", explode(array_repeat(accepted, col("copies"))))
        .select(*entries.columns)
    )
