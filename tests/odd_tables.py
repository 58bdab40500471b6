"""Small edge-case input tables. All names, amounts and data errors are synthetic.

The tables satisfy only the constraints guaranteed for the inputs. The data is skewed, with a third
of the rows belonging to one account, upload, batch or edited fact. Many rows are duplicates, IDs
are negative or very large, and different category IDs share a name.
"""

import random
from datetime import date, datetime, timedelta

from tallyloom import schemas
from tallyloom.operators.categories import DEFAULT_CATEGORIES
from tallyloom.schemas import Table
from tests.support import STORED_FACTS

LINES_WITH_NOTE = Table(
    schemas.LEDGER_LINES.name, {**schemas.LEDGER_LINES.columns, "note": "string"}
)

_ACCOUNTS = [7, 7, 7, 0, -1, 2, 3, 2**40, 2**62]
_CATEGORIES = [
    (1, "Food", "expense"),
    (2, "Income", "income"),
    (3, "Kid's Things", "expense"),
    (5, "Food", "expense"),
    (6, "All", "expense"),
    (7, "Side Gig", "income"),
    (8, "Side Gig", "expense"),
    (9, "\N{BALLOON} Fun", "expense"),
    (2**33, "Ｆｏｏｄ", "expense"),
]
_DESCRIPTIONS = [
    "Corner Shop",
    "Corner Shop #12 milk",
    " CORNER\xa0 shop\t#9",
    "Corner Shap",
    "Cornr Shap",
    'Mill "Lane", Ltd\nsecond line \\',
    "Café Épice",
    "#only a number",
    "",
    None,
    "long " * 300,
]
_AMOUNTS = [
    "10",
    "10",
    "10",
    "10.01",
    "2.50",
    "3.50",
    "0",
    "12",
    "49999.99",
    "9999999999.99",
    None,
]


def generate_edge_case_tables() -> dict[Table, list[dict]]:
    rng = random.Random(11)
    stored_facts = _generate_facts(rng)
    days = sorted({fact["date_id"] for fact in stored_facts})
    dim_category = [dict(zip(schemas.DIM_CATEGORY.columns, row)) for row in _CATEGORIES]
    stored_ids = [fact["transaction_id"] for fact in stored_facts]
    return {
        LINES_WITH_NOTE: _generate_lines(rng),
        schemas.LEDGER_FILES: [
            {
                "file_id": file_id,
                "account_id": 7,
                "file_name": "a.csv",
                "received_at": "2026-01-01",
                "content": content,
            }
            for file_id, content in enumerate(generate_edge_case_files(rng, 60))
        ],
        schemas.FOREIGN_FILES: [
            {
                "file_id": 0,
                "account_id": 8,
                "file_name": "a.csv",
                "received_at": "2027-01-01",
                "content": "date;description;category;amount\n31.12.2026;Shop;Food;-1,5",
            }
        ],
        schemas.CATEGORY_MASTER: [
            {"category": name, "category_name": name, "category_type": category_type}
            for name, category_type in DEFAULT_CATEGORIES.items()
        ],
        STORED_FACTS: stored_facts,
        schemas.DIM_CATEGORY: dim_category,
        schemas.DIM_DATE: [_make_date_row(day) for day in days if day.day != 13],
        schemas.STAGED_FACTS: _generate_staged_facts(rng, stored_ids, days[:6]),
        schemas.STAGED_CATEGORIES: [
            *dim_category,
            dim_category[1],
            {},
            {"category_id": 4, "category_name": ""},
        ],
        schemas.STAGED_DATES: [
            *map(_make_date_row, days[:4]),
            _make_date_row(days[0]),
            {},
            {},
        ],
        schemas.FACT_EDITS: _generate_edits(rng, stored_ids),
        schemas.REPORT_REQUESTS: _generate_requests(rng),
    }


def generate_edge_case_files(rng: random.Random, num_files: int) -> list[str | None]:
    """Generate the contents of CSV files, about half of which are deliberately malformed."""
    header = ["date", " Description", '"category"', "AMOUNT", "type\t", "extra"]
    column_values = [
        ["2026-1-5"] * 8 + ['" 2026-02-28 "', "", "2026-02-30"],
        ["Shop", '"a, ""b""\r\n\nc"', 'six" nails', "back\\", '""', "", "a\rb", '""""'],
        ["Food", " NA ", ""],
        ["-1.005"] * 8 + ["", '"1e2"', '"1,250"'],
        ["debit"] * 8 + ["CREDIT ", '"debit"', ""],
        ["", "x"],
    ]
    files: list[str | None] = [
        None,
        "",
        "\N{ZERO WIDTH NO-BREAK SPACE}\r\n\n",
        " ",
        '"',
        ",,",
    ]
    files.append(
        "date;description;category;amount;type\n2026-01-05;Shop;Food;-1,50;debit\n"
    )
    while len(files) < num_files:
        columns = rng.sample(range(6), 6)[: rng.choice([6] * 8 + [5])]
        columns += [3] * (rng.random() < 0.05)
        records = [[header[c] for c in columns]]
        records += [
            [rng.choice(column_values[c]) for c in columns]
            for _ in range(rng.randrange(4))
        ]
        line_ending = rng.choice(["\n", "\r\n", "\n\n"])
        text = line_ending.join(map(",".join, records)) + rng.choice(["", line_ending])
        if rng.random() < 0.3:
            offset = rng.randrange(len(text))
            inserted_text = rng.choice(['"', ",", "\n", ""])
            num_deleted = rng.choice([0, 1, 999])
            text = text[:offset] + inserted_text + text[offset + num_deleted :]
        files.append(rng.choice(["", "", "\n", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + text)
    return files


def _generate_lines(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(400):
        upload_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 2**40, -6])
        row = {
            "line_id": (index - 50) ** 3 * 1000 + index,
            "upload_id": upload_id,
            "account_id": rng.choice(_ACCOUNTS),
            "received_at": datetime(2025, 12, 20)
            + timedelta(hours=12 * rng.randrange(60)),
            "date": rng.choice(
                [
                    "2025-3-7",
                    "2025-03-07\n",
                    "2025-12-31",
                    "2024-2-29",
                    "2026-04-01",
                    "1925-01-01",
                    "9999-12-31",
                    "1000-01-01",
                ]
            ),
            "description": rng.choice(_DESCRIPTIONS),
            "category": rng.choice(
                [
                    "Food",
                    " Food\t",
                    "food",
                    "Fod",
                    "Income",
                    "Side Gig",
                    "NA",
                    "Other",
                    "Rént",
                    "\N{BALLOON}",
                    "Ｆ",
                    " ",
                    None,
                ]
            ),
            "amount": rng.choice(
                [
                    "-10",
                    "-10.00",
                    "+45",
                    ".5",
                    "7.",
                    "1e3",
                    "-1.005",
                    "0.004",
                    " ",
                    None,
                    "-9999999999.994",
                ]
            ),
            "type": rng.choice(["debit", "debit", " DEBIT\xa0", "credit", "Credit"]),
            "note": rng.choice([None, " ", "null"]),
        }
        if index % 3 == 0:
            row |= {
                "account_id": 7,
                "date": "2025-03-07",
                "description": None,
                "category": "Food",
                "amount": None,
                "type": "debit",
            }
        if upload_id in (4, 5) and rng.random() < 0.4:
            invalid_values = {
                "date": [None, " ", "2025-02-30", "2025-01-05 10:00"],
                "amount": ["1,250", "NaN", "15d", "9999999999.995"],
                "type": [None, "", "transfer"],
            }
            row |= {
                name: rng.choice(invalid_values[name])
                for name in rng.sample(list(invalid_values), rng.randint(1, 3))
            }
        rows.append(row)
    rng.shuffle(rows)
    return rows


def _generate_fact_values(rng: random.Random) -> dict:
    return {
        "date_id": date(2023, 2, 1)
        + timedelta(days=rng.choice([rng.randrange(700), rng.randrange(60)])),
        "category_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 2**33, None]),
        "description": rng.choice(_DESCRIPTIONS),
        "amount": rng.choice(_AMOUNTS[:-2] * 8 + _AMOUNTS[-2:] + [None] * 5),
        "transaction_type": rng.choice(["debit", "debit", "debit", "credit"]),
        "account_id": rng.choice(_ACCOUNTS),
    }


def _generate_facts(rng: random.Random) -> list[dict]:
    rows = [_generate_fact_values(rng) for _ in range(500)]
    defaults = {
        "category_id": 1,
        "description": "Corner Shop",
        "amount": 10,
        "transaction_type": "debit",
    }
    rows += [{**defaults, "account_id": 7, "date_id": date(2023, 3, 15)}] * 250
    rows += [
        {
            **defaults,
            "account_id": 4,
            "date_id": date(2022, 8, 31) + timedelta(days=30 * n + n // 2),
        }
        for n in range(7)
    ]
    rows += [
        {**defaults, "account_id": 5, "date_id": date(2021, 5, 1), "amount": None}
    ] * 2
    rows += [
        {**defaults, "account_id": 6, "date_id": date(2024, 2, 10), "amount": amount}
        for amount in [*range(1, 25), 90, 400, 5000]
    ]
    rng.shuffle(rows)
    return [
        {**row, "transaction_id": (index - 5) * 3**20} for index, row in enumerate(rows)
    ]


def _generate_staged_facts(
    rng: random.Random, stored_ids: list[int], days: list[date]
) -> list[dict]:
    rows = [
        {
            **_generate_fact_values(rng),
            "transaction_id": transaction_id,
            "date_id": rng.choice([*days, None]),
            "batch_id": rng.choice([1] * 6 + [*range(2, 14)]),
        }
        for transaction_id in range(1, 120)
    ]
    invalid_ids = [None, None, stored_ids[3], *[500] * 30]
    rows += [
        {**rows[0], "transaction_id": invalid_id, "batch_id": rng.randrange(10, 20)}
        for invalid_id in invalid_ids
    ]
    return [*rows, rows[-1]]


def _generate_edits(rng: random.Random, stored_ids: list[int]) -> list[dict]:
    rows = [
        {
            **_generate_fact_values(rng),
            "edit_id": edit_id,
            "transaction_id": rng.choice(
                [stored_ids[0]] * 20 + stored_ids[:34] + [*range(1, 7)]
            ),
            "edited_at": datetime(2025, 1, rng.randint(1, 4)),
            "is_delete": rng.random() < 0.3,
        }
        for edit_id in range(120)
    ]
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def _generate_requests(rng: random.Random) -> list[dict]:
    days = [
        None,
        None,
        "2021-05-01",
        "2023-03-01",
        "2023-03-15",
        "2023-03-16",
        "2023-03-31",
        "2024-02-10",
        "2030-01-01",
    ]
    category_filters = [
        None,
        [],
        [None],
        ["Food", "Food", None, " Income"],
        ["Income", "Side Gig"],
        ["All"],
    ]
    rows = [
        {
            "account_id": rng.choice([*_ACCOUNTS, None, None, 5, 99]),
            "start_date": rng.choice(days[:-1]),
            "end_date": rng.choice(days),
            "categories": rng.choice(category_filters),
            "list_category": rng.choice(
                ["All", "All", None, "Food", "Side Gig", "Yachts"]
            ),
            "direction": rng.choice(["All", None, "Income", "Expenses", "income"]),
        }
        for _ in range(120)
    ]
    return [
        {**row, "request_id": request_id}
        for request_id, row in enumerate(rows + [{"account_id": 7}] * 60)
    ]


def _make_date_row(day: date) -> dict:
    names = {"month_name": f"{day:%B}", "weekday": f"{day:%A}"}
    return {
        "date_id": day,
        "year": day.year,
        "month": day.month,
        "quarter": (day.month + 2) // 3,
        "day": day.day,
        **names,
    }
