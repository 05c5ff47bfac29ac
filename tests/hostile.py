"""Generate a fuzzed copy of the sample tables, with synthetic corruption to stress every query.

IDs span the full 64-bit range, a third of the routes and lines duplicate a single row, nullable
columns are often null, strings include edge cases, and each table is a folder of several files.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import TABLE_NAMES

_NON_NULL_COLUMNS = {
    "file_name",
    "line_no",
    "raw_line",
    "route_id",
    "reviewed_at",
    "anomaly_count",
    "run_timestamp",
}
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "ß",
    "ſıa",
    "\\N",
    "NULL",
    'a"b',
    "a,b",
    "a\nb",
    "\tAB",
    "😀",
    "ｚ",
    "é",
]
_EDGE_CASE_NUMBERS = ['" 7 "', "-3", "1e1", ".5", "7.", "\t7", "٧"]
_EDGE_CASE_FIELDS = [*_EDGE_CASE_NUMBERS, '"', '""', '"\\"', " ", '"a,""b"', "\r"]


def write_fuzzed_copy(source: str, target: Path) -> None:
    rng = random.Random(1)
    for name in TABLE_NAMES:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = table.to_pylist()
        template_row = dict(rows[3])
        for row in rows:
            _corrupt_row(row, template_row, rng)
        rng.shuffle(rows)
        folder = target / f"{name}.parquet"
        folder.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                folder / f"{part}.parquet",
            )


def _corrupt_row(row: dict, template_row: dict, rng: random.Random) -> None:
    _, *value_columns = row
    if "run_id" not in row and rng.random() < 1 / 3:
        row.update({column: template_row[column] for column in value_columns})
    for column in value_columns:
        if column in _NON_NULL_COLUMNS or rng.random() > 0.08:
            continue
        is_text = isinstance(row[column], str)
        row[column] = rng.choice(
            [None, rng.choice(_EDGE_CASE_TEXTS) if is_text else None]
        )
    if "raw_line" in row and rng.random() < 0.2:
        fields = row["raw_line"].split(",")
        fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_FIELDS)
        row["raw_line"] = ",".join(fields)
    for column, value in row.items():
        if column.endswith("_id") and isinstance(value, int):
            row[column] = {3: value - 2**63, 5: 2**62 + value}.get(value % 7, value)
