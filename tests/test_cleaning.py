"""Tests for parsing and extracting raw lines. The malformed values are synthetic."""

import logging
import random
import sys
from datetime import date
from decimal import Decimal

import pytest
import regex
from pyspark.sql.functions import col, lit

from tallyloom.errors import SourceError
from tallyloom.functions.parsing import parse_amount, parse_date, parse_type
from tallyloom.functions.text import WHITE_SPACE, clean_text, is_blank, payee
from tallyloom.operators.cleaning import validate_lines, normalize_column_names
from tallyloom.operators.quality import profile_nulls
from tallyloom.plans.extract import extract_lines
from tallyloom.schemas import Table
from tests import brute_force
from tests.support import make_df, lines, collect_sorted_tuples

TEXTS = Table("texts", {"description": "string"})


def apply(spark, function, texts):
    df = make_df(spark, TEXTS, [{"description": text} for text in texts])
    return dict(df.select("description", function(col("description"))).collect())


def test_parse_date(spark):
    expected = {
        "2024-01-05": date(2024, 1, 5),
        "2024-1-5": date(2024, 1, 5),
        "\xa02024-02-29\n": date(2024, 2, 29),
        "0001-1-1": date(1, 1, 1),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-13-01",
                "0000-01-01",
                "24-01-05",
                "2024-01",
                "20240105",
            ]
        ),
        **dict.fromkeys(
            ["05/01/2024", "2024-01-05 10:00", "2024-01-05T", "२०२४-01-05", "", None]
        ),
    }
    assert apply(spark, parse_date, expected) == expected


def test_parse_amount(spark):
    valid = {
        "+45": "45",
        ".5": "0.5",
        "7.": "7",
        "1e3": "1000",
        "1.005": "1.01",
        "-1.005": "-1.01",
    }
    valid |= {
        "9999999999.994": "9999999999.99",
        "0e999": "0",
        "1e-999999999": "0",
        "5e-3": "0.01",
    }
    valid |= {
        "0." + "0" * 60 + "1": "0",
        "0" * 60 + "12": "12",
        "\t-2\N{EM SPACE}": "-2",
    }
    invalid = [
        "1,250",
        "NaN",
        "15d",
        "inf",
        "9999999999.995",
        "1e10",
        "1e999999999999",
        "१२",
        ".",
        "-",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert apply(spark, parse_amount, expected) == expected


def test_parse_type(spark):
    expected = {
        "debit": "debit",
        " CREDIT\n": "credit",
        "de bit": None,
        "dr": None,
        None: None,
    }
    assert apply(spark, parse_type, expected) == expected


@pytest.mark.parametrize(
    ("function", "plain", "pieces"),
    [
        (parse_amount, brute_force.parse_amount, [*"0159.e-+ ,", "99999", "005"]),
        (
            parse_date,
            brute_force.parse_date,
            ["2024-", "1900-", "2-", "02-", "29", "3", "0", " "],
        ),
        (
            clean_text,
            brute_force.clean,
            [*WHITE_SPACE[::3], *"a!~é\x1f\N{ZERO WIDTH SPACE}"],
        ),
        (
            is_blank,
            lambda text: brute_force.clean(text) is None,
            [*WHITE_SPACE, *"aé\x00"],
        ),
        (lambda _: payee(), brute_force.payee, [*WHITE_SPACE[::4], *"#aBÉ", "Shop"]),
    ],
)
def test_matches_python_reference_on_random_text(spark, function, plain, pieces):
    rng = random.Random(3)
    texts = {"".join(rng.choices(pieces, k=rng.randrange(6))) for _ in range(4000)}
    assert apply(spark, function, texts) == {text: plain(text) for text in texts}


def test_white_space_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert list(WHITE_SPACE) == regex.findall(r"\p{White_Space}", all_chars)


def test_column_names_ignore_padding_and_case(spark):
    raw_df = lines(spark, {}).withColumnsRenamed({"date": " Date\t", "type": "TYPE"})
    assert collect_sorted_tuples(validate_lines(raw_df), "date", "type", "is_good") == [
        (date(2024, 1, 15), "debit", True)
    ]


def test_errors_list_missing_and_colliding_columns(spark):
    with pytest.raises(SourceError, match="lacks required columns: amount, type"):
        extract_lines(lines(spark, {}).drop("type", "amount"))
    with pytest.raises(SourceError, match="colliding columns: amount"):
        normalize_column_names(lines(spark, {}).withColumn(" Amount", lit("1")))


def test_every_line_is_extracted_or_quarantined_with_raw_values(spark):
    result = extract_lines(
        lines(
            spark,
            {},
            {"date": " soon ", "type": None},
            {"amount": None, "type": "Credit"},
            {},
            {"date": ""},
        )
    )
    assert collect_sorted_tuples(result.ledger, "line_id") == [(1,), (3,), (4,)]
    assert collect_sorted_tuples(result.quarantine, "line_id", "date", "reasons") == [
        (2, " soon ", ["bad_date", "bad_type"]),
        (5, "", ["null_date"]),
    ]
    assert result.faulty_count == 2
    assert list(result.type_counts.items()) == [("debit", 2), ("credit", 1)]


def test_missing_values_warn_without_failing(spark, caplog):
    raw_df = lines(
        spark,
        {"category": " ", "type": ""},
        {"category": "NA", "amount": "x"},
        {"amount": None},
    )
    raw_df = raw_df.withColumn("cheque.no", lit(None).cast("string"))
    with caplog.at_level(logging.WARNING):
        null_counts = extract_lines(raw_df).null_counts
    assert null_counts == {"cheque.no": 3, "category": 1, "amount": 1, "type": 1}
    assert null_counts == dict(collect_sorted_tuples(profile_nulls(raw_df)))
    assert "Missing values" in caplog.text
