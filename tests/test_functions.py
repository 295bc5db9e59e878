"""Tests for scalar functions on synthetic values, many of them intentionally malformed."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from basketry.functions import text, times
from basketry.functions.documents import basket_lines
from basketry.functions.exact import exact_divide
from basketry.models.dimensions import parse_item_versions


@pytest.fixture
def check(spark):
    def assert_cases(build_expr, cases: dict, input_type: str = "STRING") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        assert (
            dict(input_df.selectExpr("value", build_expr("value")).collect()) == cases
        )

    return assert_cases


def test_timestamps_are_parsed_strictly(check):
    valid = {
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "2023-01-23 02:43:40.5 Z": datetime(2023, 1, 23, 2, 43, 40, 500_000),
        "2024-02-29 23:59:59.000001 UTC": datetime(2024, 2, 29, 23, 59, 59, 1),
    }
    suffixes = (".", ".1234567", "Z", " ", "\n", "+01:00")
    invalid = [
        None,
        "",
        "2023-01-01",
        "2023-02-29 10:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 10:00:60",
    ]
    invalid += [
        "0000-01-01 00:00:00",
        "2023-1-1 10:00:00",
        *(f"2023-01-01 10:00:00{suffix}" for suffix in suffixes),
    ]
    check(text.read_time, valid | dict.fromkeys(invalid))


def test_integers_are_parsed_strictly(check):
    invalid = dict.fromkeys(
        [None, "", "+1", " 1", "1\n", "1.0", "1e2", "1234567890", "٣"]
    )
    check(
        text.read_whole_number, {"0": 0, "-007": -7, "999999999": 999_999_999} | invalid
    )


def test_amounts_are_rounded_to_nearest_cent(check):
    valid = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        "2.67499999999999999999": "2.67",
        "999999999.999": "1e9",
    }
    valid["1." + "4" * 60] = "1.44"
    invalid = dict.fromkeys([None, "", ".5", "1.", "1,5", "1e2", "NaN"])
    check(
        text.read_amount,
        {raw: Decimal(amount) for raw, amount in valid.items()} | invalid,
    )


def test_amounts_are_formatted_without_trailing_zeros(check):
    cases = {
        Decimal(formatted): formatted
        for formatted in ("2.5", "30", "0", "-0.05", "10000000")
    }
    check(text.plain_amount, cases, text.MONEY_TYPE)


def test_strip_trims_all_whitespace_types(check):
    check(text.strip, {"\t a  b \n": "a  b", " ": "", "": "", None: None})


def test_lower_case_handles_unicode(check):
    check(
        text.lower_case,
        {
            label: label.lower()
            for label in ("Weekly OFFER", "Fête Deal", "ÉTÉ", "Straße", "АКЦИЯ")
        },
    )


def test_sql_string_literals_round_trip(spark):
    values = ["it's", "back\\slash'", "''", ""]
    assert list(spark.sql(f"SELECT {text.to_sql_literals(values)}").first()) == values


def test_time_functions_ignore_session_timezone_dst_gap(check):
    timestamp = datetime(2023, 3, 12, 2, 30, 5, 250_000)
    check(times.hour_of, {timestamp: datetime(2023, 3, 12, 2)}, "TIMESTAMP_NTZ")
    check(times.second_digits, {timestamp: "20230312023005"}, "TIMESTAMP_NTZ")
    check(times.epoch_micros, {timestamp: 1_678_588_205_250_000}, "TIMESTAMP_NTZ")


def test_exact_divide_rounds_half_up_without_double_rounding(spark):
    randint = random.Random(0).randint
    pairs = [
        (201, 400),
        (-201, 400),
        (49_996, 10**8),
        (1, 0),
        (2**62 + 1, 3),
        (10**15 - 1, 2 * 10**18),
    ]
    pairs += [(randint(-5000, 5000), randint(-2000, 2000)) for _ in range(2000)]
    quotients_df = spark.createDataFrame(pairs, "n LONG, d LONG").selectExpr(
        "*", exact_divide("n", "d", 3)
    )
    for n, d, rounded in quotients_df.collect():
        assert rounded == (
            (Decimal(n) / d).quantize(Decimal("0.001"), ROUND_HALF_UP) if d else None
        )


def test_basket_parsing_keeps_only_valid_lines(check):
    line = '{"item_key":"a","item_count":2}'
    check(
        basket_lines,
        {
            f"[{line},{line}]": [("a", 2), ("a", 2)],
            '[\n {\n "item_count": "3",\n "item_key": "b"\n }\n]': [("b", 3)],
            '[{"item_key":"\\u00e9","item_count":-1,"note":{"item_key":"x"}}]': [
                ("é", -1)
            ],
            '[{"item_key":"a","item_count":2,"note":1,"note":2}]': [("a", 2)],
            f'[1,null,[{line}],{{"item_key":["a"],"item_count":1}},{line}]': [("a", 2)],
            '[{"item_key":"a","item_count":2.0},{"item_key":"a","item_count":1e1},{"item_count":1}]': [],
            "[]": [],
            **dict.fromkeys(
                [
                    None,
                    "",
                    line,
                    f"[{line}",
                    f"[{line},]",
                    f"[{line}] x",
                    f"[{line}],[]",
                ]
            ),
        },
    )


def test_basket_parsing_returns_null_for_malformed_json(check):
    basket = '[{"item_key":"a","item_count":2}]'
    suffixes = ('],"x":[', '],"closed":true}', ",0]", ",0", "]", ',"', '"', "}", ",[")
    check(
        basket_lines,
        dict.fromkeys(
            [*(basket + suffix for suffix in suffixes), basket.replace('"', "'")]
        ),
    )


def test_duplicate_json_keys_do_not_drop_lines(check):
    check(
        basket_lines,
        {
            '[3,{"item_key":"a","item_count":2,"n":1,"n":2}]': [("a", 2)],
            '[{"item_key":"x","item_count" :1,"item_key":"a\\":"},[{"n":{"m":1,"m":2}}],"b:"]': [
                ('a":', 1)
            ],
        },
    )


def test_edge_case_payloads_preserve_name_and_price(spark):
    def make_payload(price: str, extra_fields: str = "") -> str:
        name = '{"lang":"en","value":"0.1234567890123456789012345"}'
        return f'{{{extra_fields}"name":[7,{name}],"price_attributes":[{{"product_base_price":{price}}},null,1]}}'

    long_price = "1.9899999999999999911182158029987476766109466552734375"
    name = "0.1234567890123456789012345"
    cases = {
        make_payload(long_price): (name, Decimal("1.99")),
        make_payload(long_price, extra_fields='"n":1,"n":2,'): (name, Decimal("1.99")),
        make_payload("2.674" + "9" * 50): (name, Decimal("2.67")),
        make_payload(f"{long_price}e0"): (name, None),
        make_payload("1") + '],"x":[': (None, None),
    }
    df = spark.createDataFrame(zip(cases), "payload_json STRING")
    df = df.selectExpr(
        "*",
        "'e' AS log_item_id",
        "'a' AS item_key",
        "localtimestamp() AS time_log_created_utc",
    )
    parsed_rows = parse_item_versions(df).collect()
    assert {
        row.payload_json: (row.item_name_en, row.price_including_vat)
        for row in parsed_rows
    } == cases


def test_large_basket_is_parsed_without_truncation(check):
    elements = ",".join(f'{{"item_key":"i{n}","item_count":1}}' for n in range(20_000))
    check(
        lambda basket: f"size({basket_lines(basket)})",
        {f"[{elements}]": 20_000, f"[{elements},0]": 20_000},
    )
