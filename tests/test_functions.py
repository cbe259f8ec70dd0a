"""Tests for column expressions and config validation."""

import hashlib
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from clickglow import Scoring, Serving
from clickglow.functions import clock, decay, hashing, numbers, store_layout
from clickglow.functions.json_text import with_json_fields
from tests.support import as_tuples


def evaluate(spark, data_type, values, *expressions):
    """Evaluate each expression on a column ``x`` containing the given values."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    results = as_tuples(
        df.select(*(expression(col("x")) for expression in expressions))
    )
    return [row[0] for row in results] if len(expressions) == 1 else results


def test_event_weight_uses_exact_match_or_default(spark):
    event_types = ["view", "search", "cart", "purchase", "CART", " view", None]
    weights = evaluate(
        spark, "string", event_types, lambda x: decay.event_weight(x, Scoring())
    )
    assert weights == [1, 1.5, 4, 8, 1, 1, 1]
    scoring = Scoring(weights={"cart": 2}, default_weight=0.5)
    weights = evaluate(
        spark, "string", ["cart", "view"], lambda x: decay.event_weight(x, scoring)
    )
    assert weights == [2, 0.5]


def test_scores_decay_by_half_life_and_never_increase(spark):
    ages = [0, 120_000, 240_000, -10_000, 10**15]
    decayed = evaluate(
        spark, "long", ages, lambda x: decay.apply_decay(lit(1.0), x, Scoring())
    )
    assert decayed == [1, 0.5, 0.25, 1, 0]


def test_score_floor_is_inclusive(spark):
    scores = [1.0, 0.05, 0.049, 0.1, 0.0, -1.0, None]
    steps = evaluate(
        spark,
        "double",
        scores,
        lambda x: decay.count_steps_above_floor(x, 2000, Scoring()),
    )
    assert steps == [260, 1, 0, 61, 0, 0, 0]


def test_time_functions_use_utc_and_handle_pre_epoch_values(spark):
    results = evaluate(
        spark,
        "long",
        [-1, 0, 86_399_999],
        lambda x: clock.floor_to(x, 60_000),
        lambda x: clock.ceil_to(x, 60_000),
        clock.utc_date,
        clock.utc_hour,
    )
    assert results == [
        (-60_000, 0, date(1969, 12, 31), 23),
        (0, 0, date(1970, 1, 1), 0),
        (86_340_000, 86_400_000, date(1970, 1, 1), 23),
    ]


def test_portable_bucket_matches_python_md5(spark):
    keys = ["", "u1", "顧客"]
    expected = [
        int(hashlib.md5(f"{key}:ab".encode()).hexdigest()[:8], 16) % 100 for key in keys
    ]
    buckets = evaluate(
        spark, "string", keys, lambda x: hashing.portable_bucket(x, "ab", 100)
    )
    assert buckets == expected


def test_is_finite_rejects_nan_infinity_and_null(spark):
    values = [1.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, "double", values, numbers.is_finite) == [
        True,
        True,
        *[False] * 4,
    ]


def test_decimal_text_avoids_scientific_notation(spark):
    values = [
        30.0,
        0.0,
        -1.0,
        17.99,
        1e7,
        -12345678.9,
        1e21,
        0.001,
        0.0005,
        -1.25e-7,
        0.1 + 0.2,
    ]
    values += [math.nan, -math.inf]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert evaluate(spark, "double", values, numbers.decimal_text) == expected


def test_user_id_round_trips_through_store_keys(spark):
    users = ["u1", "", "a}b{", "app:1}:meta", "two\nlines"]
    results = evaluate(
        spark,
        "string",
        users,
        lambda x: store_layout.extract_user_id(store_layout.ranking_key(x)),
        lambda x: store_layout.extract_user_id(
            store_layout.meta_key(store_layout.ranking_key(x))
        ),
    )
    assert results == [(user, user) for user in users]


def test_metadata_round_trips_with_separators_and_nulls(spark):
    products = [("Pen|Ink", 4.25), (None, None), ("", -1.0), (" a\n", 25_000_000.5)]
    results = evaluate(
        spark,
        "struct<title: string, price: double>",
        products,
        lambda x: store_layout.unpack_title(store_layout.pack_meta(x.title, x.price)),
        lambda x: store_layout.unpack_price(store_layout.pack_meta(x.title, x.price)),
    )
    assert results == products


def test_json_parsing_requires_single_well_formed_object(spark):
    # Synthetic test documents, most of them deliberately malformed.
    expected = {
        ' {"a": "x"}\n': ("x",),
        "{}": (None,),
        '{"a": "x", "a": "y"}': ("y",),
        '{"a": {"b": [1, true]}}': ('{"b":[1,true]}',),
        '{"a": 1.50}': ("1.50",),
        '{"b": -0, "a": 12345678.5 }': ("12345678.5",),
        '{"a": 1e400, "b": "c"}': ("1e400",),
        '{"a": [0.10000000000000000001, {"b": -1E+2}]}': (
            '[0.10000000000000000001,{"b":-1E+2}]',
        ),
        '{"b": 1.0, "a": "<\\":1.50, 2]"}': ('<":1.50, 2]',),
        '{"a": 01.5}': None,
        '{"a": 1.}': None,
        '{"b": 1, 1.5: "x"}': None,
        '{"a": "x"} junk': None,
        '{"a": "x"}{"a": "y"}': None,
        '{"a": "x"},{"a": "y"}': None,
        '{"a": "x"}}': None,
        '{"a": "x"}]': None,
        '{"a": "x"},{"_seal": "1"}]': None,
        '{"a": "x"}],"other":[1': None,
        '{"a": "x"},{"other":[1': None,
        '],[{"a": "x"}': None,
        '{"a": "x"': None,
        '{"a": "x", "b": [1,}': None,
        "{'a': 'x'}": None,
        '{"a": NaN}': None,
        '[{"a": "x"}]': None,
        "null": None,
        "": None,
        None: None,
    }
    text_df = spark.createDataFrame([(text,) for text in expected], "text string")
    parsed_df = with_json_fields(text_df, "parsed", col("text"), ["a"])
    assert dict(as_tuples(parsed_df)) == expected


def test_json_quote_split_fast_path_matches_full_parser(spark):
    # Synthetic test values, some of them deliberately malformed.
    edge_cases = [
        "",
        "é🙂",
        "\u2028",
        "\ufeff",
        "<1.50,",
        ":1.50}",
        '\\"',
        "\\n",
        "\\u0041",
        '","b":"',
    ]
    values = [text.encode() for text in edge_cases] + [
        bytes([byte]) for byte in range(256)
    ]
    templates = [b'{"a":"%b","b":"x"}', b'{"a": "x", "b": "%b"}', b'{"b":"%b","a":"x"}']
    templates += [templates[0] + suffix for suffix in (b"\n", b"}")]
    payloads = [(template % value,) for template in templates for value in values]
    raw_df = spark.createDataFrame(payloads, "raw binary")
    text = col("raw").cast("string")
    actual = dict(as_tuples(with_json_fields(raw_df, "parsed", text, ["a", "b"])))
    # A leading space is insignificant in JSON but forces every object through the full parser.
    full_parse_df = with_json_fields(
        raw_df, "parsed", concat(lit(" "), text), ["a", "b"]
    )
    assert actual == dict(as_tuples(full_parse_df))
    assert actual['{"a":"é🙂","b":"x"}'.encode()] == ("é🙂", "x")
    assert actual[b'{"a":"\xff","b":"x"}'] is None


@pytest.mark.parametrize(
    "make",
    [
        lambda: Scoring(half_life_s=0),
        lambda: Scoring(half_life_s=math.nan),
        lambda: Scoring(weights={"view": 0.01}),
        lambda: Scoring(top_n=51),
        lambda: Serving(write_mode="sometimes"),
        lambda: Serving(flush_users=0),
    ],
)
def test_invalid_config_is_rejected(make):
    with pytest.raises(ValueError):
        make()
