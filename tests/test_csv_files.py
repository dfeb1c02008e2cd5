"""Tests for ingesting CSV deliveries. All records, including the malformed ones, are synthetic."""

import random
from pathlib import Path

from cardsift.cli import main
from cardsift.sources.csv_files import CARD_FILES, HOLDER_FILES, TXN_FILES
from cardsift.sources.model_table import MODEL_TABLE
from tests.comparison import assert_same_rows
from tests.made_up import (
    as_arrow,
    make_card,
    to_csv_lines,
    make_holder,
    make_payment,
    write_tables,
)


def write_file(path: Path, lines: list[str], line_ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def test_import_csv_files_creates_input_tables(spark, tmp_path):
    datasets = [
        (
            TXN_FILES,
            [
                make_payment(txn_id, user_id=txn_id % 2, amount="$1,204.00")
                for txn_id in range(5)
            ],
        ),
        (CARD_FILES, [make_card(0), make_card(1)]),
        (HOLDER_FILES, [make_holder(0), make_holder(1, fico=None)]),
    ]
    paths = []
    for layout, rows in datasets:
        header, *records = to_csv_lines(layout, rows)
        paths.append(
            write_file(
                tmp_path / f"my {layout.kind}.csv", ["\ufeff" + header, *records]
            )
        )

    main(["import_csv_files", *paths, str(tmp_path / "tables")])

    for layout, rows in datasets:
        assert_same_rows(
            layout.table.read(spark, tmp_path / "tables"), as_arrow(layout.table, rows)
        )
