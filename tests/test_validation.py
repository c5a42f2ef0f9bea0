from itertools import product

import pytest

from tests.support import to_multiset, line, make_lines_df, get_physical_plan, tuples
from tillroll.operators import validation
from tillroll.operators.aggregates import summarise_items, aggregate_quantities
from tillroll.operators.validation import (
    LENIENT,
    STRICT,
    check_lines,
    get_clean_lines,
    rejected_lines,
    get_valid_lines,
)
from tillroll.sources.archive import read_table
from tillroll.tables import FIELDS, INVOICE_LINES


@pytest.mark.parametrize("rules", [STRICT, LENIENT])
def test_every_line_is_either_valid_or_rejected(spark, archive, rules):
    lines_df = read_table(spark, archive, INVOICE_LINES)
    checked_df = check_lines(lines_df, rules)
    assert (
        get_valid_lines(checked_df).count() + rejected_lines(checked_df).count()
        == lines_df.count()
    )


def test_reject_reasons_list_all_invalid_fields_in_order(spark):
    lines_df = make_lines_df(
        spark,
        line(),
        line(country="", invoice_no="C600001"),
        line(**dict.fromkeys(FIELDS)),
    )
    assert tuples(check_lines(lines_df), "accepted", "reject_reasons") == to_multiset(
        (True, ""), (False, "invoice_no,country"), (False, ",".join(FIELDS))
    )


def test_rule_sets_differ_on_duplicates_empty_country_and_fractional_quantity(spark):
    lines_df = make_lines_df(
        spark, line(), line(unit_price="2.550"), line(country=""), line(quantity="7.9")
    )

    def collect_clean_rows(rules):
        return tuples(
            get_clean_lines(check_lines(lines_df, rules), rules=rules),
            "quantity",
            "country",
        )

    assert collect_clean_rows(STRICT) == to_multiset((6, "Norland"))
    assert collect_clean_rows(LENIENT) == to_multiset(
        (6, "Norland"), (6, "Norland"), (6, None), (7, "Norland")
    )


def test_only_accepted_entries_are_deduplicated(spark):
    rejected_line = line(customer_id=" 10001", quantity="many")
    lines_df = make_lines_df(
        spark, *[line(), line(customer_id="10001.0"), rejected_line] * 200
    )
    entries_df = validation.deduplicate_accepted_entries(
        validation.build_line_entries(check_lines(lines_df))
    )
    assert tuples(
        entries_df, "accepted", "customer_id", "quantity", "raw_quantity"
    ) == {
        (True, "10001", 6, None): 1,
        (False, " 10001", None, "many"): 200,
    }


def test_packing_ids_into_one_integer_round_trips(spark):
    long_ids = ["-99999", "-10000", "100000", "999999", "C1"]
    short_ids = ["-9999", "+010000", "99999", "1", None]
    id_combinations = product([*long_ids, "2147483647"], short_ids, short_ids)
    lines_df = make_lines_df(
        spark,
        *(line(**dict(zip(validation.ID_WIDTHS, values))) for values in id_combinations)
    )
    entries_df = validation.build_line_entries(check_lines(lines_df))
    packed_df = validation.pack_entries(entries_df)
    assert tuples(packed_df.filter("accepted"), *validation.ID_WIDTHS) == {
        (None, None, None): 36
    }
    assert tuples(validation.unpack_entries(packed_df), *entries_df.columns) == tuples(
        entries_df
    )


def test_filtering_valid_lines_does_not_parse_twice(spark, archive):
    plan = get_physical_plan(
        get_valid_lines(check_lines(read_table(spark, archive, INVOICE_LINES)))
    )
    assert plan.count("as timestamp_ntz") == 1


def test_item_summary_uses_distinct_prices_and_max_description(spark):
    descriptions_by_price = {
        "2": "LONGER NAME",
        "2.00": "ZIP",
        "2.0": "LONGER NAME",
        "5": "LONGER NAME",
    }
    lines_df = make_lines_df(
        spark,
        *(
            line(unit_price=price, description=description)
            for price, description in descriptions_by_price.items()
        )
    )
    assert tuples(
        summarise_items(get_valid_lines(check_lines(lines_df)))
    ) == to_multiset(("20001", "ZIP", "3.500", 2))


def test_quantity_sums_avoid_int32_overflow(spark):
    lines_df = make_lines_df(
        spark,
        *(
            line(quantity="2147483647", invoice_no=invoice_no)
            for invoice_no in ("600001", "600002")
        )
    )
    assert tuples(
        aggregate_quantities(get_clean_lines(check_lines(lines_df))),
        "line_count",
        "quantity_sum",
    ) == to_multiset((2, 2**32 - 2))
