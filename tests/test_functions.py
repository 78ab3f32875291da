"""Test the timestamp, string and pagination column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.made_up import make_df
from tunemill.functions import text, times
from tunemill.operators import pages

CASES = {
    "time_text": (
        lambda millis: times.time_text(times.from_epoch_millis(millis)),
        "bigint",
        {
            -1500: "1969-12-31 23:59:58",
            -1: "1969-12-31 23:59:59",
            0: "",
            999: "",
            None: "",
            1000: "1970-01-01 00:00:01",
            1_710_037_800_999: "2024-03-10 02:30:00",
            -62_135_596_800_000: "0001-01-01 00:00:00",
            253_402_300_799_999: "9999-12-31 23:59:59",
        },
    ),
    "date_text": (
        lambda millis: times.date_text(times.from_epoch_millis(millis)),
        "bigint",
        {-1: "1969-12-31", 0: ""},
    ),
    "month_text": (
        times.month_text,
        "timestamp_ntz",
        {datetime(2024, 3, 1): "2024-03", None: None},
    ),
    "from_time_text": (
        times.from_time_text,
        "string",
        {
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            "": None,
            "2024-03-10": None,
            "2024-13-01 00:00:00": None,
        },
    ),
    "strip_space": (
        text.strip_space,
        "string",
        {"\ta \n": "a", "　a　b\xa0": "a　b", " \n": "", None: None},
    ),
    "padded_integer": (
        text.padded_integer,
        "string",
        {
            " 12\n": 12,
            "+5": 5,
            "-0": 0,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
            "12.0": None,
            "１２": None,
            "": None,
        },
    ),
    "join_ids": (
        lambda ids: text.join_ids(F.from_json(ids, "array<bigint>")),
        "string",
        {"[1, null, 1]": "1;None;1", "[null]": "None", "[]": ""},
    ),
    "gender_label": (
        text.gender_label,
        "int",
        {1: "male", 2: "female", 0: "", None: ""},
    ),
    "pages_needed": (
        pages.pages_needed,
        "bigint",
        {-5: 1, 0: 1, 20: 1, 21: 2, 2**63 - 1: 2**63 // 20 + 1, None: None},
    ),
    "request_uri": (
        lambda song_id: pages.request_uri(
            "https://music.example/comments/{song_id}", song_id
        ),
        "bigint",
        {2**40: f"https://music.example/comments/{2**40}", None: None},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, name):
    expression, input_type, expected = CASES[name]
    input_df = make_df(spark, f"given {input_type}", [(value,) for value in expected])
    assert (
        dict(input_df.select("given", expression(F.col("given"))).collect()) == expected
    )
