"""Tests for parsing and recovering uploaded files. All files, valid or malformed, are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pyarrow.parquet as pq
import pytest

from tallyloom.operators.integrity import count_invalid_rows
from tallyloom.operators.star import Star
from tallyloom.operators.uploads import (
    ACCEPTED,
    REJECTION_REASONS,
    validate_records,
    parse_file_records,
    validate_files,
)
from tallyloom.plans.extract import extract_files
from tallyloom.plans.recovery import recover_files
from tallyloom.schemas import (
    FACTS,
    LEDGER_FIELDS,
    LEDGER_FILES,
    RECOVERED_RECORDS,
    RECOVERY_REPORT,
)
from tests.brute_force import find_valid_parses, validate_file
from tests.odd_tables import generate_edge_case_files
from tests.support import assert_same_rows, make_df, collect_sorted_tuples

HEADER = "date,description,category,amount,type\n"


def make_ledger_files_df(spark, contents):
    rows = [
        {"file_id": n, "account_id": 9, "content": text}
        for n, text in enumerate(contents)
    ]
    return make_df(spark, LEDGER_FILES, rows)


@pytest.fixture(params=["delivered", "damaged"])
def contents(request, data_root):
    if request.param == "damaged":
        return generate_edge_case_files(random.Random(5), 3000)
    return pq.read_table(data_root / "sf0.1" / "ledger_files.parquet")[
        "content"
    ].to_pylist()


def test_file_parsing_matches_reference_parser(spark, contents):
    reference_results = [validate_file(content) for content in contents]
    assert {validation[0] for validation, _ in reference_results} == {
        ACCEPTED,
        *REJECTION_REASONS,
    }
    files_df = make_ledger_files_df(spark, contents)
    expected_validations = [
        (file_id, *validation)
        for file_id, (validation, _) in enumerate(reference_results)
    ]
    assert (
        collect_sorted_tuples(
            validate_files(validate_records(parse_file_records(files_df)))
        )
        == expected_validations
    )

    result = extract_files(files_df)
    assert collect_sorted_tuples(result.refused) == [
        row for row in expected_validations if row[1] != ACCEPTED
    ]
    assert collect_sorted_tuples(result.ledger) == [
        (file_id, record_no, 9, *record)
        for file_id, (_, records) in enumerate(reference_results)
        for record_no, record in enumerate(records, 1)
    ]


def test_long_fields_and_files_are_not_truncated(spark):
    description = 'a "b",\n' * 100_000 + "end"
    long_field_csv = (
        HEADER + '2024-01-01,"' + description.replace('"', '""') + '",Food,1,debit'
    )
    many_records_csv = HEADER + "2024-01-01,Shop,Food,1,debit\n" * 30_000
    ledger_df = extract_files(
        make_ledger_files_df(spark, [long_field_csv, many_records_csv])
    ).ledger
    assert collect_sorted_tuples(
        ledger_df.groupBy("file_id", "description").count()
    ) == [
        (0, description, 1),
        (1, "Shop", 30_000),
    ]


def test_recovery_is_lossless_and_idempotent_across_formats(spark, warehouse):
    amounts = [
        Decimal(text) for text in ("-1234567.50", "45000.00", "-0.99", "-1250.00")
    ]
    records = [
        (
            date(2026, 3, 11) + timedelta(days=n),
            "Shop; a, b",
            "Food",
            amount,
            "credit" if amount > 0 else "debit",
        )
        for n, amount in enumerate(amounts)
    ]
    date_formats = ["%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y", "%m-%d-%Y", "%Y/%m/%d"]
    amount_formatters = [
        str,
        lambda a: f"{a:,}",
        lambda a: f"{a:,}".translate(str.maketrans(",.", ".,")),
        lambda a: f"(₹{-a:,})" if a < 0 else f"Rs {a}",
    ]
    type_label_maps = [
        {"credit": "Credit", "debit": "debit"},
        {"credit": "CR", "debit": " withdrawal"},
        {"credit": "", "debit": ""},
    ]
    contents = [
        "\r\n".join(
            [sep.join(LEDGER_FIELDS)]
            + [
                sep.join(
                    [
                        f"{day:{date_fmt}}",
                        f'"{desc}"',
                        category,
                        f'"{format_amount(amount)}"',
                        labels[entry_type],
                    ]
                )
                for day, desc, category, amount, entry_type in records
            ]
        )
        for sep, date_fmt, format_amount, labels in product(
            ",;\t|", date_formats, amount_formatters, type_label_maps
        )
    ]
    files_df = make_ledger_files_df(spark, contents)
    expected = [
        (file_id, *record) for file_id in range(len(contents)) for record in records
    ]
    for _ in range(2):
        snapshot = recover_files(warehouse, {"uploads": files_df})
        assert (
            collect_sorted_tuples(
                snapshot.read(RECOVERED_RECORDS), "file_id", *LEDGER_FIELDS
            )
            == expected
        )
        facts_df = snapshot.read(FACTS).select(
            "transaction_id", "date_id", "amount", "transaction_type"
        )
        assert collect_sorted_tuples(facts_df) == [
            (n, r[1], abs(r[4]), r[5]) for n, r in enumerate(expected, 1)
        ]
    assert count_invalid_rows(Star.read(snapshot)).filter("bad_rows > 0").isEmpty()


def test_recovers_only_files_with_one_valid_parse(spark, data_root, warehouse):
    paths = {
        name: data_root / "sf0.1" / f"{name}_files.parquet"
        for name in ("foreign", "ledger")
    }
    expected = []
    for source, path in paths.items():
        for file in pq.read_table(path).sort_by("file_id").to_pylist():
            if validate_file(file["content"])[0][0] != ACCEPTED:
                parses = find_valid_parses(file["content"])
                records = parses.pop() if len(parses) == 1 else []
                expected += [
                    (source, file["file_id"], n, *r) for n, r in enumerate(records, 1)
                ]
    sources = {source: spark.read.parquet(str(path)) for source, path in paths.items()}
    recovered_df = recover_files(warehouse, sources).read(RECOVERED_RECORDS)
    assert len(expected) > 10_000
    assert_same_rows(
        collect_sorted_tuples(recovered_df, *RECOVERED_RECORDS.key, *LEDGER_FIELDS),
        expected,
    )


def test_recovery_rejects_ambiguous_or_invalid_files(spark, warehouse):
    expected_outcomes = {
        HEADER + "07/03/2025,Shop,Food,-1,debit": "ambiguous_date",
        HEADER + "03/03/2025,Shop,Food,-1,debit": "recovered",
        HEADER + "pending,Shop,Food,-1,debit": "unreadable_date",
        HEADER + '2025-03-07,Shop,Food,"1,250",debit': "ambiguous_amount",
        HEADER + '2025-03-07,Shop,Food,"1,25,000",debit': "recovered",
        HEADER + "2025-03-07,Shop,Food,NaN,debit": "unreadable_amount",
        HEADER + "2025-03-07,Shop,Food,5,transfer": "unreadable_type",
        HEADER
        + "".join(
            f"01/{m}/2026,Flat,Rent,-9,dr\n" for m in (9, 10, 11)
        ): "ambiguous_date",
        HEADER
        + "13/01/2026,Shop,Food,-1,d\n01/13/2026,Shop,Food,-1,d": "unreadable_date",
        HEADER + "13/01/26,Shop,Food,-1,debit": "unreadable_date",
        HEADER + "2025-03-07,Shop,Food,-$200,debit": "unreadable_amount",
        HEADER + "2025-03-07,Shop,Food,Rs.200,debit": "unreadable_amount",
        HEADER
        + "2025-03-07,Shop,Food,-5,dr\n2025-03-08,Shop,Food,500,declined": "unreadable_type",
        HEADER
        + "2025-03-07,Shop,Food,-5,debit\n2025-03-08,Shop,Food,300,deb": "unreadable_type",
        HEADER + "2025-03-07,Shop,Food,0,": "unreadable_type",
        HEADER + '2025-03-07,"cut off': "malformed",
        "date|description|category|amount||\n2025-03-07|a,b,c,d,e,f,g||-5||": "recovered",
        "type;"
        + HEADER.replace(",", ";")
        + "c;2025-03-07;Shop;Food;5;d": "duplicate_columns",
        "date,type\n2025-03-07,debit": "missing_columns",
        None: "empty",
    }
    files_df = make_ledger_files_df(
        spark, [*expected_outcomes, HEADER + "2025-03-07,Shop,Food,-5,debit"]
    )
    report_df = recover_files(warehouse, {"uploads": files_df}).read(RECOVERY_REPORT)
    assert collect_sorted_tuples(report_df, "file_id", "outcome") == list(
        enumerate(expected_outcomes.values())
    )
