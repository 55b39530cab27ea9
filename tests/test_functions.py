"""Test column expressions against known values and Python reference implementations."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct

from marketlens.functions import json_text, measures, money, skus, text
from marketlens.functions.columns import recode
from marketlens.functions.periods import Period, add_months

RUN_DATE = date(2026, 7, 14)


def evaluate(spark, expression, values, data_type="string"):
    """Apply ``expression`` to a column of ``values`` and return the results in order."""
    array_col = array(*[lit(value).cast(data_type) for value in values])
    df = spark.range(0, 1, numPartitions=1).select(explode(array_col).alias("x"))
    return [result for (result,) in df.select(expression(col("x"))).collect()]


def test_cents_rounds_half_up_and_returns_null_on_overflow_or_nan(spark):
    amounts = [2.675, -2.675, 0.004, None, 1e16, float("nan"), float("inf")]
    expected = [
        Decimal("2.68"),
        Decimal("-2.68"),
        Decimal("0.00"),
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, money.cents, amounts, "double") == expected


def test_even_share_has_eight_decimal_places(spark):
    shares = evaluate(
        spark, lambda n: money.even_share(lit(0.01), n), [1, 3, 128], "bigint"
    )
    assert shares == [Decimal("0.01"), Decimal("0.00333333"), Decimal("0.00007813")]


def test_marketplace_currency(spark):
    marketplaces = ["UK", "US", "Canada", "Italy", None]
    expected = ["GBP", "USD", "CAD", "EUR", "UNSPECIFIED"]
    assert evaluate(spark, money.marketplace_currency, marketplaces) == expected


def test_percentages_round_half_up_and_units_half_to_even(spark):
    percentages = evaluate(
        spark, lambda n: measures.rounded_percent(lit(1), n), [16, 2000, 0], "long"
    )
    assert percentages == [Decimal("6.3"), Decimal("0.1"), None]
    assert evaluate(spark, measures.whole_units, [0.5, 1.5, 2.5, 2.6], "double") == [
        0,
        2,
        2,
        3,
    ]


@pytest.mark.parametrize(
    ("codes", "ignoring_nulls", "counting_nulls"),
    [
        (["y", "x", None], "x", "x"),
        (["z", None, None], "z", None),
        (["", "", "a", None], "", ""),
        (["\U0001f600", "\uffff"], "\uffff", "\uffff"),
        ([None], None, None),
    ],
)
def test_most_frequent_value_breaks_ties_by_smallest_value(
    spark, codes, ignoring_nulls, counting_nulls
):
    def compute_modes(x):
        return struct(
            measures.most_frequent_value(x),
            measures.most_frequent_value(x, count_nulls=True),
        )

    assert evaluate(spark, compute_modes, codes) == [(ignoring_nulls, counting_nulls)]


def test_money_total_rounds_each_amount_before_summing(spark):
    amounts = [0.1, 0.2, 2.675, 0.004, 0.004, 2e15 + 0.25, 1e16, float("nan"), None]
    expected = Decimal("2000000000000003.18")
    assert evaluate(spark, lambda x: F.sum(money.cents(x)), amounts, "double") == [
        expected
    ]
    assert evaluate(spark, money.money_total, amounts, "double") == [expected]


def test_whole_number_casts_only_integral_in_range_doubles(spark):
    doubles = [600306281530.0, 1.5, 1e30, float("nan")]
    assert evaluate(spark, measures.whole_number, doubles, "double") == [
        600306281530,
        *[None] * 3,
    ]


def test_recode_falls_back_to_default(spark):
    assert evaluate(spark, lambda x: recode(x, {"a": 1}, 0), ["a", "b", None]) == [
        1,
        0,
        0,
    ]
    assert evaluate(spark, lambda x: recode(x, {}, x), ["a"]) == ["a"]


def test_contains_ignore_case_is_accent_sensitive_and_treats_wildcards_literally(spark):
    titles = ["DÉCOR 100%", "decor 100%", "décor 1000", None]
    actual = evaluate(
        spark, lambda x: text.contains_ignore_case(x, "Décor 100%"), titles
    )
    assert actual == [True, False, False, None]


def test_detects_garbled_titles(spark):
    # The encoding errors are synthetic.
    titles = ["Caf�", "Gr?ße", "Why? Because", "2?3"]
    assert evaluate(spark, text.is_garbled, titles) == [True, True, False, False]


def test_trim_removes_unicode_whitespace(spark):
    assert evaluate(spark, text.trim_white_space, [" \t a b　\n"]) == ["a b"]


SKU_EXAMPLES = [
    ("ABC1_AML", "ABC1", "ABC1"),
    ("ABC1__AMZ", "ABC1", "ABC1"),
    ("ABC1-IDE", "ABC1-IDE", "ABC1"),
    ("ABC1-IDE-FBA", "ABC1-IDE", "ABC1-IDE-FBA"),
    ("ABC1-DE-FBA", "ABC1", "ABC1-DE-FBA"),
    ("ABC1-A-DE-FBA", "ABC1-A", "ABC1-A-DE-FBA"),
    ("ABC1-JK_AMZ", "ABC1", "ABC1-JK"),
    ("ABC1 UK", "ABC1", "ABC1 UK"),
    ("ABC1 - UK\t", "ABC1", "ABC1 - UK"),
    ("ABC1_uk", "ABC1_uk", "ABC1"),
    ("A_B___C", "A", "A_B"),
    ("ABC1+XYZ2_AMD", "ABC1+XYZ2", "ABC1+XYZ2"),
    (" amzn.gr.ABC1-x-VG", None, None),
    ("_UK", None, None),
    (None, None, None),
]


def test_base_sku_rules_match_known_examples(spark):
    listed_skus, expected_by_allowlist, expected_by_segments = map(
        list, zip(*SKU_EXAMPLES)
    )
    assert evaluate(spark, skus.base_by_allowlist, listed_skus) == expected_by_allowlist
    assert evaluate(spark, skus.base_by_segments, listed_skus) == expected_by_segments


def parse_json_or_none(document):
    try:
        return json.loads(document)
    except ValueError:
        return None


# Synthetic JSON fragments; most combinations produce invalid JSON.
JSON_FRAGMENTS = [
    '"a"',
    '"',
    "[",
    "]",
    ",",
    " ",
    "1",
    "null",
    '{"k": ',
    "}",
    '"\\u00fc"',
    "\\",
    "'",
    "\n",
]
JSON_DOCUMENTS = st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=5).map(
    "".join
) | st.builds(
    json.dumps, st.text() | st.lists(st.text(max_size=3) | st.none(), max_size=3)
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_DOCUMENTS, min_size=40, max_size=40))
def test_json_parsers_are_as_strict_as_json_loads(spark, documents):
    def parse_string_and_array(x):
        return struct(json_text.json_string(x), json_text.json_string_array(x))

    for document, (parsed_string, parsed_array) in zip(
        documents, evaluate(spark, parse_string_and_array, documents)
    ):
        value = parse_json_or_none(document)
        is_string_list = isinstance(value, list) and all(
            isinstance(v, str) for v in value
        )
        assert parsed_string == (value if isinstance(value, str) else None)
        assert parsed_array == (value if is_string_list else None)


def test_json_integer_rejects_malformed_json_and_non_integers(spark):
    # Synthetic payloads; the last one tries to close the wrapper that the parser adds around it.
    payloads = [
        '{"n": 7}',
        '{"n": "007"}',
        '{"n": 7.5}',
        '{"n": "-7"}',
        '{"n": 7',
        '{"n": 7},1]',
    ]
    strict = evaluate(spark, lambda x: json_text.json_integer(x, "n"), payloads)
    lenient = evaluate(
        spark, lambda x: json_text.json_integer(x, "n", allow_quoted=True), payloads
    )
    assert strict == [7, None, None, None, None, None]
    assert lenient == [7, 7, None, None, None, None]


def test_json_integer_allows_duplicate_keys(spark):
    # Synthetic payloads: three with duplicate keys and three malformed outside the requested field.
    payloads = ['{"n":1,"m":"a","m":"b"}', '{"n":2,"m":{"k":1,"k":2}}', '{"n":0,"n":3}']
    payloads += ['{"n":4,"m":"\\x"}', '{"n":5,"m":NaN}', '{"n":6},{"n":6}']
    actual = evaluate(spark, lambda x: json_text.json_integer(x, "n"), payloads)
    assert actual == [1, 2, 3, None, None, None]


def test_long_json_string_is_decoded_without_truncation(spark):
    body = 'line "one" 😀\n' * 100_000
    assert evaluate(spark, json_text.json_string, [json.dumps(body)]) == [body]


def test_add_months_clamps_to_month_end():
    assert add_months(date(2026, 5, 31), -3) == date(2026, 2, 28)
    assert add_months(date(2026, 1, 15), -3) == date(2025, 10, 15)


@pytest.mark.parametrize(
    ("unit", "start", "end"),
    [
        ("day", "2026-07-13", "2026-07-14"),
        ("week", "2026-07-06", "2026-07-13"),
        ("month", "2026-06-01", "2026-07-01"),
        ("quarter", "2026-04-01", "2026-07-01"),
        ("year", "2025-01-01", "2026-01-01"),
    ],
)
def test_last_completed_and_to_date_periods_are_contiguous(unit, start, end):
    start = date.fromisoformat(start)
    end = date.fromisoformat(end)
    assert Period.last_completed(unit, RUN_DATE) == Period(start, end)
    assert Period.to_date(unit, RUN_DATE) == Period(end, RUN_DATE)


def test_periods_are_half_open_and_lookbacks_have_no_upper_bound(spark):
    timestamps = [
        datetime(2026, 4, 13, 23, 59, 59, 999999),
        datetime(2026, 4, 14),
        datetime(2026, 4, 30, 23, 59, 59, 999999),
        datetime(2026, 5, 1),
    ]
    iso_timestamps = [ts.isoformat() for ts in timestamps]
    lookback = Period.lookback(RUN_DATE, months=3)
    april = Period.month_of(date(2026, 4, 9))
    assert evaluate(spark, lookback.contains, iso_timestamps, "timestamp_ntz") == [
        False,
        True,
        True,
        True,
    ]
    assert evaluate(spark, april.contains, iso_timestamps, "timestamp_ntz") == [
        True,
        True,
        True,
        False,
    ]
