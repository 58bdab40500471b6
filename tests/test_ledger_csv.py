"""Tests for the ledger CSV reader. All files, including malformed ones, are synthetic."""

import random

import pytest

from tallyloom.errors import SourceError
from tallyloom.schemas import EXTRAS_COLUMN, LEDGER_FIELDS, LINE_IDS
from tallyloom.sources.exports import current_export, export_csv
from tallyloom.sources.ledger_csv import read_ledger_csv, scan_ledger_csv, source_errors
from tests.support import lines, session_with_settings, collect_sorted_tuples

HEADER = "date,description,category,amount,type\n"


def write_files(directory, **files):
    for name, text in files.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return directory


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    source = write_files(
        tmp_path,
        a=HEADER
        + '2024-01-02,"a ""b"", c\nd",Food,-1,debit\n\n2024-01-01,NA,,2,credit\n',
        b="\N{ZERO WIDTH NO-BREAK SPACE} Type ,AMOUNT,memo.1,Date,category,description\r\n"
        "debit,3,x,2024-01-03,Rent,back\\\r\n",
        c="",
        d=HEADER,
    )
    ledger_df = read_ledger_csv(spark, source, account_id=5)
    assert ledger_df.columns == [*LINE_IDS, *LEDGER_FIELDS, EXTRAS_COLUMN]
    assert collect_sorted_tuples(ledger_df) == [
        (1, 1, 5, "2024-01-02", 'a "b", c\nd', "Food", "-1", "debit", {}),
        (2, 1, 5, "2024-01-01", "NA", None, "2", "credit", {}),
        (3, 2, 5, "2024-01-03", "back\\", "Rent", "3", "debit", {"memo.1": "x"}),
    ]


def test_file_parsing_is_independent_of_other_files(spark, tmp_path):
    edge_case_csv = (
        HEADER.strip() + ',,\r\n1,"A\r\nB",3,4,5,,x\n   \r\n1,2,3,4,5,,\r\n1,2,3,4,"",,'
    )
    expected = [
        (1, "1", "A\r\nB", "3", "4", "5", {"unnamed: 5": None, "unnamed: 6": "x"}),
        (2, "1", "2", "3", "4", "5", {"unnamed: 5": None, "unnamed: 6": None}),
        (3, "1", "2", "3", "4", None, {"unnamed: 5": None, "unnamed: 6": None}),
    ]
    for other_files in ({}, {"b": HEADER + '1,"a\nb",3,4,5\n' * 50}):
        ledger_df = read_ledger_csv(
            spark, write_files(tmp_path, a=edge_case_csv, **other_files)
        )
        assert (
            collect_sorted_tuples(
                ledger_df.filter("upload_id = 1"),
                "line_id",
                *LEDGER_FIELDS,
                EXTRAS_COLUMN,
            )
            == expected
        )


def test_extra_columns_can_differ_per_file(spark, tmp_path):
    files = {f"{n:04}": f"extra{n},{HEADER}{n},1,2,3,4,5" for n in range(1, 1002)}
    ledger_df = read_ledger_csv(spark, write_files(tmp_path, **files))
    assert collect_sorted_tuples(ledger_df, "line_id", EXTRAS_COLUMN) == [
        (n, {f"extra{n}": str(n)}) for n in range(1, 1002)
    ]


def test_scan_rejects_only_malformed_files(spark, tmp_path):
    valid_csv = HEADER + "1,2,3,4,5\n"
    scan = scan_ledger_csv(
        spark, write_files(tmp_path, a=valid_csv + "1,2", b=valid_csv, c='"cut off')
    )
    assert collect_sorted_tuples(scan.lines, "line_id", "upload_id") == [(1, 2)]
    assert [
        (path[-5:], error[:8])
        for path, error in collect_sorted_tuples(scan.damaged_files)
    ] == [
        ("a.csv", "a record"),
        ("c.csv", "broken q"),
    ]


def test_splitting_large_files_preserves_line_order(spark, tmp_path):
    def make_csv(numbers, category):
        return HEADER + "".join(
            f"2024-01-01,{n},{category},-1,debit\n" for n in numbers
        )

    splittable = make_csv(range(1, 4001), '"a,b"')
    multiline = make_csv(range(4001, 5001), '"a\nb"')
    small_split_session = session_with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": 7000}
    )
    ledger_df = read_ledger_csv(
        small_split_session, write_files(tmp_path, a=splittable, b=multiline)
    )
    assert collect_sorted_tuples(ledger_df, "line_id", "description") == [
        (n, str(n)) for n in range(1, 5001)
    ]
    assert len(ledger_df.inputFiles()) > len(splittable) / 7000


@pytest.mark.parametrize("ending", ["\n", "\r\n\r\n"])
def test_large_file_with_quoted_newlines_is_read_across_splits(spark, tmp_path, ending):
    rng = random.Random(9)
    embedded_record = "\n2024-01-01,a,b,c,d,e\n"
    tokens = ["a", ",", '"', "\n", "\n", "\r\n", " ", "2024-01-02", embedded_record]
    records = [
        tuple(
            "".join(rng.choices(tokens, k=rng.choice([1, 1, 2, 5])))
            for _ in LEDGER_FIELDS
        )
        for _ in range(2000)
    ]
    records += [
        ("1", 'six" nails', "line\n" * 3000, embedded_record * 900, "3"),
        tuple("12345"),
    ]

    def quote_field(value):
        needs_quotes = value.startswith('"') or any(char in value for char in ",\n")
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    header = '\N{ZERO WIDTH NO-BREAK SPACE}"date",description,category,amount,type'
    text = ending.join(
        [header, *[",".join(map(quote_field, record)) for record in records]]
    )
    source = write_files(tmp_path, a=text, b=HEADER + 'a,b,"c\n",d,e')
    small_split_session = session_with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": 5000}
    )
    rows = collect_sorted_tuples(read_ledger_csv(small_split_session, source))
    assert [row[3:-1] for row in rows] == [*records, ("a", "b", "c\n", "d", "e")]
    assert len({row[0] for row in rows}) == len(rows)


def test_export_round_trips_and_replaces_previous_export(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("a,\"\\\n\t #é'", k=rng.randint(1, 6))) for _ in range(3000)
    ]
    overrides = [{"description": text, "type": text} for text in texts]
    expected_df = lines(spark, *overrides).drop("received_at")
    export_csv(lines(spark, {}), str(tmp_path))
    export_csv(expected_df, str(tmp_path))
    assert collect_sorted_tuples(
        read_ledger_csv(spark, tmp_path).drop(EXTRAS_COLUMN)
    ) == collect_sorted_tuples(expected_df)
    assert list(map(str, tmp_path.glob("export-*"))) == [
        current_export(spark, str(tmp_path))
    ]


@pytest.mark.parametrize(
    ("second_file", "complaint"),
    [
        ("date,description,category\n", "b.csv lacks required columns: amount, type"),
        (
            "2024-01-01,Shop,Food,-1,debit\n" + HEADER,
            "b.csv lacks required columns: amount, category",
        ),
        (HEADER.strip() + ", Amount\n", "b.csv has colliding columns: amount"),
        ("line_id," + HEADER, "a.csv lacks required columns: line_id"),
        (
            HEADER + "2024-01-01,Shop,Food,-1,debit,stray\n",
            "b.csv has a record with more or fewer",
        ),
        (HEADER + "2024-01-01,Shop,Food,-1\n", "b.csv has a record with more or fewer"),
        (HEADER + '2024-01-01,"cut off', "b.csv has broken quoting"),
        (HEADER + '2024-01-01,"Shop"s,Food,-1,debit\n', "b.csv has broken quoting"),
        (
            HEADER + '2024-01-01,,,-1,"debit\n2024-01-02,,,-1,debit\n',
            "b.csv has broken quoting",
        ),
    ],
)
def test_invalid_file_error_includes_file_name(spark, tmp_path, second_file, complaint):
    source = write_files(
        tmp_path, a=HEADER + "2024-01-01,Shop,Food,-1,debit\n", b=second_file
    )
    with pytest.raises(SourceError, match=complaint), source_errors():
        read_ledger_csv(spark, source).count()


def test_unclosed_quote_raises_instead_of_merging_records(spark, tmp_path):
    source = write_files(
        tmp_path, a=HEADER + '2024-01-01,,,-1,"debit\n2024-01-02,,,-1,"a\nb"\n'
    )
    with pytest.raises(SourceError, match="a.csv has broken quoting"):
        read_ledger_csv(spark, source).collect()


def test_rejects_non_numeric_line_id(spark, tmp_path):
    source = write_files(
        tmp_path, a=f"line_id,{HEADER}first,2024-01-01,Shop,Food,-1,debit\n"
    )
    with pytest.raises(SourceError, match="no valid line_id"), source_errors():
        read_ledger_csv(spark, source).collect()


def test_missing_or_empty_source_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="Source not found: .*nowhere"):
        read_ledger_csv(spark, tmp_path / "nowhere")
    with pytest.raises(SourceError, match="No CSV header found"):
        read_ledger_csv(spark, tmp_path)
