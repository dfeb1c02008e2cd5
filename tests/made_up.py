"""Synthetic test data. All people, addresses, card numbers and corrupted values here are fictitious."""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardsift.sources.csv_files import CARD_FILES, HOLDER_FILES, TXN_FILES, Layout
from cardsift.sources.tables import CARDS, CSV_LINES, HOLDERS, SCORES, TXNS, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
}
HOT_USER_ID = 2**62 + 1


def make_payment(txn_id: int, **overrides) -> dict:
    return {
        "txn_id": txn_id,
        "user_id": 0,
        "card_id": 0,
        "txn_year": 2019,
        "txn_month": 3,
        "txn_day": 9,
        "txn_time": "12:00",
        "amount": "$10.00",
        "channel": "Chip Transaction",
        "merchant_name": "Test Shop",
        "merchant_city": "Testville",
        "merchant_state": "CA",
        "merchant_zip": "90001.0",
        "mcc": 5411,
        "errors": None,
        "is_fraud": "No",
    } | overrides


def make_card(user_id: int = 0, card_id: int = 0, **overrides) -> dict:
    return {
        "user_id": user_id,
        "card_id": card_id,
        "card_brand": "Testcard",
        "card_type": "Debit",
        "card_number": "TEST-0",
        "cvv": "007",
        "expires": "02/2020",
        "opened": "1/2015",
        "chip_enabled": "YES",
        "cards_issued": 1,
        "credit_limit": "$1,000",
        "pin_year": 2016,
        "on_dark_web": "No",
    } | overrides


def make_holder(user_id: int = 0, **overrides) -> dict:
    return {
        "user_id": user_id,
        "person": "Test Person",
        "address": "1 Test Street",
        "apartment": None,
        "gender": "Female",
        "home_city": "Testville",
        "home_state": "CA",
        "current_age": 40,
        "retirement_age": 66,
        "area_income": "$20,000",
        "yearly_income": "$40,000",
        "total_debt": "$9,000",
        "fico": 700,
        "num_cards": 2,
    } | overrides


def score(
    case_id: int,
    value: float | None,
    label: int | None,
    model: str = "model",
    **overrides,
) -> dict:
    row = {
        "case_id": case_id,
        "model": model,
        "txn_year": 2019,
        "txn_month": 1,
        "label": label,
        "score": value,
    }
    return row | overrides


def as_arrow(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def to_dataframe(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(as_arrow(table, rows))


def append_table_file(base_dir: Path | str, table: Table, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(table.path(base_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        as_arrow(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_tables(
    base_dir: Path, txns=(), cards=(), holders=(), lines=(), scores=()
) -> str:
    for table, rows in (
        (TXNS, txns),
        (CARDS, cards),
        (HOLDERS, holders),
        (CSV_LINES, lines),
        (SCORES, scores),
    ):
        append_table_file(base_dir, table, list(rows))
    return str(base_dir)


def to_csv_lines(
    layout: Layout, rows: list[dict], columns: list[str] | None = None
) -> list[str]:
    """Serialize rows to CSV lines, starting with the header."""
    columns, buffer = columns or list(layout.headers), io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow([layout.headers[name] for name in columns])
    writer.writerows([[row[name] for name in columns] for row in rows])
    return buffer.getvalue().splitlines()


def make_csv_line_rows(files: dict[tuple[int, str], list[str]]) -> list[dict]:
    """Build ``csv_lines`` rows from files keyed by (delivery, kind), in reverse order with non-contiguous IDs."""
    lines = [
        (delivery_id, kind, text)
        for (delivery_id, kind), file_lines in files.items()
        for text in file_lines
    ]
    columns = ("line_id", "delivery_id", "file_kind", "line_text")
    return [
        dict(zip(columns, (2**40 + 3 * index, *line)))
        for index, line in enumerate(lines)
    ][::-1]


def make_edge_case_payments(count: int = 600, seed: int = 1) -> list[dict]:
    """Generate unordered, skewed payments: one holder has half of them, mostly on the same card and minute."""
    choice, rows = random.Random(seed).choice, []
    amounts = [
        "$10.95",
        "$-0.03",
        "-$9.99",
        "$800.00",
        "$800.01",
        "$0",
        " $1,200.5 ",
        "50",
        "$9999999999.99",
        "$3.33",
    ]
    invalid_amounts = [
        None,
        "",
        "pending",
        "($1.00)",
        "$1.234",
        "$12345678901",
        "$١٢",
        "$5\n",
    ]
    times = ["0:00", "05:59", "9:05", "10:00", "18:59", "22:00"]
    for index in range(count):
        overrides = {
            "user_id": choice(
                [
                    HOT_USER_ID,
                    HOT_USER_ID,
                    HOT_USER_ID,
                    HOT_USER_ID + 1,
                    -1,
                    choice(range(12)),
                ]
            ),
            "card_id": choice([0, 0, 1, 2, 2**40]),
            "txn_year": choice(
                [2015, 2016, 2016, 2017, 2017, 2017, 2018, 2018, 2019] * 4 + [19]
            ),
            "txn_month": choice([1, 2, 10, 12] * 10 + [13]),
            "txn_day": choice([1, 2, 28] * 5 + [29, 31]),
            "txn_time": choice(times * 9 + ["24:00", "9:5", "9:05\n", None]),
            "amount": choice(amounts * 10 + invalid_amounts),
            "channel": choice(
                ["Swipe Transaction", "Chip Transaction"] * 9
                + ["Online Transaction", "online", "", None]
            ),
            "merchant_name": choice(["Shop", 'Shop "A", Ltd', "商店", ""]),
            "merchant_city": choice(
                ["Testville", "testville", "ONLINE", "Online", " ONLINE", "", None]
            ),
            "merchant_state": choice(
                ["CA", "CA", "NY", "ca", "PR", "DC", "Italy", "日本", " CA", "", None]
            ),
            "merchant_zip": choice(
                ["06515.0", "90001", "0.0", "000", "12.5", "ZZ9", "9" * 30, None]
            ),
            "mcc": choice([5411, 5812, choice(range(30))]),
            "errors": choice(
                [None] * 6
                + [
                    "",
                    "No Error",
                    "Bad PIN,Bad CVV",
                    "bad pin",
                    "Technical Glitch",
                    " ",
                ]
            ),
            "is_fraud": choice(["No"] * 6 + ["Yes", "Yes", "yes", None]),
        }
        if overrides["user_id"] == HOT_USER_ID and index % 3:
            overrides |= {
                "card_id": 1,
                "txn_year": 2017,
                "txn_month": 2,
                "txn_day": 28,
                "txn_time": "10:00",
            }
        rows.append(make_payment(2**60 + 7 * index, **overrides))
    return rows


def make_edge_case_cards(seed: int = 2) -> list[dict]:
    choice = random.Random(seed).choice
    months = [
        "02/2016",
        "2/2017",
        "12/2018",
        "1/2030",
        "13/2021",
        "2021-04",
        "01/1899",
        "00/2020",
        "",
        None,
    ]
    rows = [
        make_card(
            user_id,
            card_id,
            card_brand=choice(
                ["Testcard", "testcard", "Évorra", "Zed", "Ａ", "\U0001f4b3", "", None]
            ),
            card_type=choice(["Debit", "Credit", None]),
            expires=choice(months),
            opened=choice(months),
            chip_enabled=choice(["YES", "yes", " YES", "NO", None]),
            cards_issued=choice([1, 2, None]),
            credit_limit=choice(
                ["$1,000", "$1000", "$0", "$-10", "$0.01", "no limit", None]
            ),
            pin_year=choice([2010, 2025, None]),
            on_dark_web=choice(["Yes", " Yes ", "yes", "Yes\t", None]),
        )
        for user_id in (HOT_USER_ID, *range(10), 99)
        for card_id in range(3)
    ]
    return rows + rows[:5] + rows[1:2] * 20


def make_edge_case_holders(seed: int = 3) -> list[dict]:
    choice = random.Random(seed).choice
    amounts = [
        "$40,000",
        "$80000",
        "$80,000.01",
        "$1200",
        "$0",
        "$-500",
        "$48k",
        "$",
        None,
    ]
    return [
        make_holder(
            user_id,
            apartment=choice([None, "", "  ", "\t", "12"]),
            gender=choice(["Female", "Male", "male", "", None]),
            home_city=choice(["Testville", "Elsewhere", "", None]),
            home_state=choice(["CA", "NY", "", None]),
            current_age=choice([30, 66, 80, None]),
            area_income=choice(amounts),
            yearly_income=choice(amounts),
            total_debt=choice(amounts),
            fico=choice([0, 579, 580, 649, 650, 739, 799, 850, 851, None]),
            num_cards=choice([4, 5, None]),
        )
        for user_id in (HOT_USER_ID, *range(2, 12), 98)
    ]


def make_edge_case_csv_lines() -> list[dict]:
    txns = [
        row | {"user_id": row["user_id"] % 5} for row in make_edge_case_payments(200)
    ]
    cards = make_edge_case_cards()
    holders = make_edge_case_holders()
    malformed_lines = ["", "1,2", '1,"open', "," * 40, 'a"b,1', '""', " "]
    txn_lines = to_csv_lines(TXN_FILES, txns)
    holder_lines = to_csv_lines(HOLDER_FILES, holders)
    return make_csv_line_rows(
        {
            (0, "txns"): ["", *txn_lines[:50], *malformed_lines, *txn_lines[50:]],
            (0, "cards"): [
                *to_csv_lines(CARD_FILES, cards + make_edge_case_cards(seed=9)),
                *malformed_lines,
            ],
            (0, "holders"): [
                *holder_lines[:2],
                *malformed_lines[:3],
                *holder_lines[2:],
            ],
            (2**35, "txns"): to_csv_lines(
                TXN_FILES, txns[:80], sorted(TXN_FILES.headers)[1:] + ["amount"]
            ),
            (2**35, "holders"): to_csv_lines(
                HOLDER_FILES, holders[::-1], ["fico", "home_state", "fico", "gender"]
            ),
            (7, "cards"): ['User,"CARD INDEX', "1,2"],
            (7, "holders"): ['"Person",,Note'],
            (7, "notes"): ["Person", "Nobody"],
        }
    )


def make_edge_case_scores(num_cases: int = 240, seed: int = 4) -> list[dict]:
    rng, rows = random.Random(seed), []
    for case_id in range(2**40, 2**40 + num_cases):
        label = rng.choice([0] * 14 + [1] * 4 + [None, 2])
        signal = rng.random() ** (1 if label == 1 else 4)
        period = dict(
            zip(
                ("txn_year", "txn_month"),
                rng.choice([(2018, 12), (2019, 1), (2019, 1), (2020, 1)]),
            )
        )
        scores_by_model = {
            "baseline": float(rng.random() < 0.2),
            "smooth": signal,
            "Smooth": signal**3,
            "coarse": round(signal * rng.random(), 1),
            "broken": rng.choice(
                [None, float("nan"), -0.1, 1.5, 0.0, 1.0, 5e-324, rng.random()]
            ),
        }
        rows += [
            score(case_id, value, label, model, **period)
            for model, value in scores_by_model.items()
        ]
    no_fraud_rows = [
        score(case_id, case_id / 10, 0, "no_frauds") for case_id in range(5)
    ]
    return rows + rows[:40] + no_fraud_rows


def write_edge_case_tables(base_dir: Path) -> str:
    tables = (
        make_edge_case_payments(),
        make_edge_case_cards(),
        make_edge_case_holders(),
        make_edge_case_csv_lines(),
        make_edge_case_scores(),
    )
    return write_tables(base_dir, *tables)
