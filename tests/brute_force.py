"""Brute-force Python reference implementations for testing Spark logic that SQL can't express."""

import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import regex

from tallyloom.schemas import LEDGER_FIELDS


def clean(text: str | None) -> str | None:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text or "") or None


def parse_date(text: str | None) -> date | None:
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", clean(text) or "")
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def parse_amount(text: str | None) -> Decimal | None:
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", clean(text) or ""
    ):
        return None
    value = Decimal(clean(text))
    in_range = value.copy_abs() < Decimal("9999999999.995")
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None


def payee(description: str | None) -> str | None:
    return clean(
        regex.sub(r"\p{White_Space}+", " ", (description or "").split("#")[0].lower())
    )


def read_csv(text: str, delimiter: str = ",") -> list[list[str]] | None:
    """Parse CSV records character by character. Return None if the quoting is malformed."""
    records = []
    record = []
    field = ""
    state = "start"
    for char in [
        *re.findall(
            r"\r\n|.", text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), re.S
        ),
        "\n",
    ]:
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == '"' and state != "plain":
            field = field + char * (state == "closed")
            state = "quoted"
        elif char == delimiter:
            record = [*record, field]
            field = ""
            state = "start"
        elif char in ("\n", "\r\n"):
            if record or state != "start":
                records.append([*record, field])
            record, field, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            field, state = field + char, "plain"
    return None if state == "quoted" else records


def validate_file(content: str | None) -> tuple[tuple, list[tuple]]:
    """Return a file's (status, missing columns, row count) and, if it is valid, its records."""
    records = read_csv(content or "")
    if records == []:
        return ("empty", None, None), []
    if records is None or any(len(record) != len(records[0]) for record in records):
        return ("malformed", None, None), []
    columns = [(clean(name) or "").lower() for name in records[0]]
    if missing := sorted(set(LEDGER_FIELDS) - set(columns)):
        return ("missing_columns", ",".join(missing), None), []
    if len(set(columns)) < len(columns):
        return ("duplicate_columns", None, None), []
    rows = [dict(zip(columns, map(clean, record))) for record in records[1:]]
    checks = {
        "bad_date": lambda row: row["date"] and parse_date(row["date"]) is None,
        "bad_amount": lambda row: row["amount"] and parse_amount(row["amount"]) is None,
        "bad_type": lambda row: (row["type"] or "").lower() not in ("credit", "debit"),
        "null_date": lambda row: row["date"] is None,
    }
    for status, is_invalid in checks.items():
        if any(map(is_invalid, rows)):
            return (status, None, len(rows)), []
    return ("ok", None, len(rows)), [
        (
            parse_date(r["date"]),
            r["description"],
            r["category"],
            parse_amount(r["amount"]),
            r["type"].lower(),
        )
        for r in rows
    ]


def find_valid_parses(content: str | None) -> set[tuple]:
    """Return the distinct valid parses across all delimiters, date orders and decimal separators."""
    parses = set()
    for delimiter in ",;\t|":
        header, *records = read_csv(content or "", delimiter) or [[]]
        columns = [(clean(name) or "").lower() for name in header]
        field_counts = [columns.count(name) for name in LEDGER_FIELDS]
        if (
            field_counts[:4] != [1] * 4
            or field_counts[4] > 1
            or set(map(len, records)) != {len(columns)}
        ):
            continue
        rows = [dict(zip(columns, map(clean, record))) for record in records]
        for day_first, decimal_sep in product([True, False], ".,"):
            parses.add(
                tuple(
                    _parse_localized_record(row, day_first, decimal_sep) for row in rows
                )
            )
    return {parsed_rows for parsed_rows in parses if None not in parsed_rows}


def _parse_localized_record(
    row: dict, day_first: bool, decimal_sep: str
) -> tuple | None:
    parts = max(((row["date"] or "").split(date_sep) for date_sep in "-/."), key=len)
    if len(parts) == 3 and len(parts[0]) != 4:
        parts = parts[::-1] if day_first else [parts[2], *parts[:2]]
    txn_date = parse_date("-".join(parts)) if len(parts) == 3 else None
    amount = (
        _parse_localized_amount(row["amount"], decimal_sep) if row["amount"] else None
    )
    type_aliases = dict.fromkeys(["credit", "cr", "c", "deposit"], "credit")
    type_aliases |= dict.fromkeys(["debit", "dr", "d", "withdrawal"], "debit")
    type_aliases[""] = ("credit" if amount > 0 else "debit") if amount else None
    txn_type = type_aliases.get((row.get("type") or "").lower())
    is_valid = txn_date and txn_type and (amount is not None or not row["amount"])
    return (
        (txn_date, row["description"], row["category"], amount, txn_type)
        if is_valid
        else None
    )


def _parse_localized_amount(text: str, decimal_sep: str) -> Decimal | None:
    text = (
        f"-{text[1:-1]}"
        if text[0] + text[-1] == "()"
        else re.sub("^\N{MINUS SIGN}", "-", text)
    )
    sign, digits = re.fullmatch(r"([+-]?)(?:(?:₹|Rs|INR) ?)?(.*)", text, re.S).groups()
    group_sep = "," if decimal_sep == "." else "."
    first_group, *groups = re.match(rf"[0-9{group_sep}]*", digits)[0].split(group_sep)
    if groups:
        sizes = [len(part) for part in groups]
        if (
            not re.fullmatch("[1-9][0-9]{0,2}", first_group)
            or sizes[-1] != 3
            or set(sizes) - {2, 3}
        ):
            return None
    digits = digits.replace(group_sep, "", len(groups))
    return (
        None
        if group_sep in digits
        else parse_amount(sign + digits.replace(decimal_sep, "."))
    )


def payee_clusters(descriptions: list[str | None]) -> list[tuple]:
    """Cluster payees by edit distance, comparing all pairs."""
    counts = Counter(filter(None, map(payee, descriptions)))
    cluster_by_payee = {name: {name} for name in counts}
    for left in counts:
        for right in counts:
            if min(len(left), len(right)) >= 8 and _is_one_edit_apart(left, right):
                merged = cluster_by_payee[left] | cluster_by_payee[right]
                cluster_by_payee |= dict.fromkeys(merged, merged)
    return sorted(
        (
            name,
            counts[name],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for name, cluster in cluster_by_payee.items()
    )


def _is_one_edit_apart(shorter: str, longer: str) -> bool:
    if len(longer) - len(shorter) not in (0, 1):
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )
