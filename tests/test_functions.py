"""Test column expressions on hand-picked values, many of them deliberately malformed."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from cinelake.functions import dates, numbers, payloads, text
from cinelake.models.sentiment import tokens
from cinelake.schemas import DATE, DOUBLE, INT, LONG, TEXT, record
from cinelake.sources.inputs import create_metadata_df
from tests.support import settings

MARCH_5 = date(2024, 3, 5)

TEXT_CASES = {
    text.unranked_title: {
        "12. Night Train": "Night Train",
        "1. 2001. Again": "2001. Again",
        "1917": "1917",
        "\u2003 3.\u00a0 Two  spaces\n": "Two  spaces",
        "": "",
    },
    text.linked_title_id: {
        "/title/tt0000001/?ref_=x": "tt0000001",
        "https://films.example/title/tt2": "tt2",
        "/title//title/tt3/": None,
        "/list/4/": None,
        None: None,
    },
    text.blank_to_null: {"": None, " ": " ", None: None},
    text.poster_url: {
        "/a.jpg": "https://image.tmdb.org/t/p/w500/a.jpg",
        "": None,
        None: None,
    },
    text.words: {
        "The director's 2nd CAFÉ_映画": ["the", "director", "s", "nd", "café", "映画"],
        "": [],
    },
    numbers.trailing_count: {
        "1-50 of 1,234": 1234,
        "of 7\u00a0": 7,
        "of many": None,
        "9" * 20: None,
        "": None,
    },
    numbers.leading_count: {
        " 1,024 reviews": 1024,
        "1.2K reviews": None,
        "-3 reviews": None,
        None: None,
    },
    numbers.abbreviated_count: {
        "87": 87,
        "1.2K": 1200,
        "32.3K": 32299,
        "3M": 3_000_000,
        "1,200": None,
        "K": None,
    },
    numbers.plain_decimal: {
        "8": 8.0,
        "11": 11.0,
        "-7.5": -7.5,
        "8/10": None,
        "7d": None,
        "NaN": None,
        "8\n": None,
    },
    dates.iso_date: {
        "2024-03-05": MARCH_5,
        "2024-3-5": None,
        "2023-02-29": None,
        "0000-01-01": None,
        "": None,
    },
    dates.modern_page_date: {
        "Mar 5, 2024": MARCH_5,
        "Mar 05, 2024": MARCH_5,
        "Feb 30, 2024": None,
        "No date": None,
    },
    dates.legacy_page_date: {
        "5 March 2024": MARCH_5,
        "5 Mar 2024": None,
        "3 days ago": None,
    },
    payloads.is_json_object: {
        "{}": True,
        **dict.fromkeys(['{"id": 1, "seal": false}', '{"seal": {"a": []}}'], True),
        '{"id": 1},{"seal": true}] junk': False,
        ' {"a": [1, {"b": null}], "a": "twice"}\n': True,
        **dict.fromkeys(
            [
                '{"a": 1',
                '{"a": 1}}',
                '{"a": 1}]',
                "{},{}",
                "{} x",
                '{"a": 1,}',
                "{'a': 1}",
            ],
            False,
        ),
        **dict.fromkeys(
            [
                '{"a": NaN}',
                '{"a": "line\nbreak"}',
                '{"a": 01}',
                "[{}]",
                "null",
                "7",
                "",
                None,
            ],
            False,
        ),
    },
    tokens: {
        "It isn't very GOOD, but fun": ["it", "is", "_good", "but", "fun"],
        "never felt really cheap. A knot held": ["_cheap", "a", "knot", "held"],
        "": [],
    },
}


def evaluate(spark, function, values, data_type=TEXT) -> dict:
    df = create_metadata_df(spark, zip(values), record(value=data_type))
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_functions(spark, function, ansi):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    ):
        assert evaluate(spark, function, TEXT_CASES[function]) == TEXT_CASES[function]


def test_helpful_votes(spark):
    cases = {
        "12 out of 15 found this helpful.": [12, 3],
        "900 out of 1,200 found this helpful.": [0, 0],
        "1,200 out of 900 found this helpful": [200, 700],
        None: [0, 0],
    }
    assert (
        evaluate(
            spark, lambda value: F.array(*numbers.parse_helpful_votes(value)), cases
        )
        == cases
    )


def test_unknown_gender_codes_pass_through(spark):
    cases = {
        0: "Not set / not specified",
        1: "Female",
        2: "Male",
        3: "Non-binary",
        4: "4",
        -1: "-1",
        None: None,
    }
    assert evaluate(spark, text.gender_name, cases, INT) == cases


def test_page_counts_are_exact_for_large_totals(spark):
    cases = {-5: 0, 0: 0, 1: 1, 50: 1, 51: 2, 50 * 2**55 + 1: 2**55 + 1, None: None}
    assert (
        evaluate(spark, lambda n_items: numbers.page_count(n_items, 50), cases, LONG)
        == cases
    )


def test_weeks_run_saturday_to_friday_before_and_after_anchor_date(spark):
    cases = {
        date(2024, 11, 29): date(2024, 11, 29),
        date(2024, 11, 30): date(2024, 12, 6),
        date(1969, 12, 27): date(1970, 1, 2),
    }
    assert evaluate(spark, dates.week_end, cases, DATE) == cases


def test_find_words_matches_whole_words_only(spark):
    def count_matches(value):
        return F.size(text.find_words(text.lower_letters(value), ["cast", "plot"]))

    cases = {
        "Cast, cast;CAST's plot": 4,
        "forecast castle écast İcast 𝒵cast cast𝒵": 0,
        "🎬cast2cast": 2,
        "": 0,
        None: 0,
    }
    assert evaluate(spark, count_matches, cases) == cases


def test_digest_avoids_concatenation_collisions(spark):
    texts = [None, "", ":", "1", "-1", "1:1", "0:"]
    values = [
        (a, b, x, y)
        for a in texts
        for b in texts
        for x in (None, 1.0)
        for y in (None, 1.0)
    ]
    df = create_metadata_df(
        spark, values * 2, record(a=TEXT, b=TEXT, x=DOUBLE, y=DOUBLE)
    )
    assert df.select(text.digest(df, *df.columns)).distinct().count() == len(values)
