"""Tests for column expressions on selected inputs."""

import csv
import io
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from catalogspark.functions import delimited, prices, text
from catalogspark.functions.elements import ATOMIC_WEIGHTS, formula_weight
from catalogspark.functions.sequence_ratio import sequence_ratio
from catalogspark.operators.pricing import PRICE_COLUMN, normalize_prices
from catalogspark.settings import Rates
from tests import brute_force
from tests.support import create_df


def evaluate(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", expression).collect())


def random_texts(tokens, count=3000):
    rng = random.Random(9)
    return {"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(count)}


def test_optimized_name_normalization_matches_reference(spark):
    def reference_clean_name(name):
        hyphenated = re.sub(
            "[\u00ad\u2011-\u2014]", "-", " ".join(name.lower().split())
        )
        return re.sub(r"[^\w ,.()/-]", "", hyphenated).title()

    names = random_texts(
        ["ab", "CD", " ", " ", "7", *"-_,.()/~*É²\n\xa0\xad\u2013\u0301"]
    )
    name_forms = F.struct(
        text.clean_name("value"), text.lower_name("value"), text.name_key("value")
    )
    for name, (clean, lower, key) in evaluate(spark, name_forms, names).items():
        assert (clean, lower) == (
            reference_clean_name(name),
            reference_clean_name(name).lower(),
        )
        assert key == (lower if lower.strip() else None)


def test_parse_amount_uses_first_matching_pattern(spark):
    def reference_amount(price):
        stripped = re.sub("[$€£¥]", "", price)
        for pattern, thousands_sep in zip(prices.AMOUNT_PATTERNS, (".", ",", "", "")):
            if match := re.search(pattern, stripped):
                return float(match[0].replace(thousands_sep, "").replace(",", "."))
        return None

    texts = random_texts(
        ["1", "23", ".456", ",789", ".", ",", " ", "€", "$", "\n", "x"]
    )
    assert evaluate(spark, prices.parse_amount("value"), texts) == {
        t: reference_amount(t) for t in texts
    }


def test_prices_round_half_up(spark):
    amounts = [Decimal(cents) / 100 for cents in range(5, 10**9, 333_330)]
    df = create_df(
        spark, "listings", [{"price_raw": f"{amount} CHF"} for amount in amounts]
    )
    actual = [
        row[PRICE_COLUMN]
        for row in normalize_prices(df, Rates()).sort("listing_id").collect()
    ]
    exact_prices = (amount * Decimal("1.013") for amount in amounts)
    assert actual == [
        float(price.quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for price in exact_prices
    ]


def test_atomic_weights_cover_all_elements():
    assert len({entry.partition("=")[0] for entry in ATOMIC_WEIGHTS.split()}) == 118


def test_prices_are_converted(spark):
    cases = [
        (
            {"price_raw": "10.00 USD/kg", "country": "US", "price_includes_vat": True},
            9.22,
        ),
        ({"price_raw": "11,90", "country": "DE", "price_includes_vat": True}, 10.0),
        ({"price_raw": "12", "price_includes_vat": True}, 10.0),
        ({"price_raw": "13.85", "currency": "CHF"}, 14.0301),
        ({"price_raw": "$2/g", "currency": "usd", "unit": ""}, 2000.0),
        ({"price_raw": "2", "unit": "ML", "density": 0.8}, 2500.0),
        ({"price_raw": "2/L", "density": 0.0}, None),
        ({"price_raw": "2/L", "density": float("nan")}, None),
        ({"price_raw": "2/L", "density": float("inf")}, None),
        ({"price_raw": "2", "unit": "drum"}, None),
        ({}, None),
    ]
    priced_df = normalize_prices(
        create_df(spark, "listings", [row for row, _ in cases]), Rates()
    )
    assert [row[PRICE_COLUMN] for row in priced_df.sort("listing_id").collect()] == [
        p for _, p in cases
    ]


def test_normalize_prices_uses_configured_rates_and_is_noop_without_price_column(spark):
    listing = {"price_raw": "220", "currency": "JPY", "price_includes_vat": True}
    df = create_df(spark, "listings", [listing])
    assert (
        normalize_prices(df, Rates({"JPY": 0.006}, {}, other_vat=0.1)).first()[
            PRICE_COLUMN
        ]
        == 1.2
    )
    no_price_df = df.drop("price_raw")
    assert normalize_prices(no_price_df, Rates()) is no_price_df


def test_sequence_ratio_matches_standard_library(spark):
    rng = random.Random(1)
    lengths = [0, 3, 9, 30, 230]
    texts = ["".join(rng.choices("abé ", k=rng.choice(lengths))) for _ in range(800)]
    pairs_df = spark.createDataFrame(list(zip(texts, texts[1:])), "a string, b string")
    for a, b, ratio in pairs_df.select("*", sequence_ratio("a", "b")).collect():
        assert ratio == brute_force.ratio(a, b)


@pytest.mark.parametrize("separator", [";", ",", "\t", "|"])
def test_delimited_parser_round_trips_csv_writer_output(spark, separator):
    rng = random.Random(separator)
    tokens = ["a", " ", '"', ";", ",", "\t", "|", "\n", "\r\n", "\\", "é"]

    def generate_field():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    records = [[generate_field() for _ in range(rng.randint(1, 4))] for _ in range(300)]
    records.append(['"' * 50_000, "x\n" * 50_000])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows([["header"], *records])
    records_col = delimited.split_data_records("value", F.lit(separator))
    parsed_col = F.transform(
        records_col, lambda record: delimited.parse_fields(record, F.lit(separator))
    )
    assert list(evaluate(spark, parsed_col, [buffer.getvalue()]).values()) == [records]
