"""Small test tables covering edge cases. All added rows, addresses and malformed strings are synthetic."""

import shutil
from datetime import datetime
from itertools import product
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowprep.schema import FEATURES, TABLE_SCHEMAS

EDGE_CASE_LABELS = [
    *(None, "", " ", "nan", "NaN", "null", "#first"),
    *(
        "\u3000BENIGN\u2003",
        "BENIGN\n",
        "\x85BENIGN",
        "\u200bBENIGN",
        "bEnIgN",
        "BEN\u0130GN",
        "ben\u0131gn",
    ),
    *(
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "return\r",
        "both\r\nends",
        "back\\slash",
        "it's",
        "\\",
    ),
    # The first sorts before the second by code point, but after it in UTF-16.
    *("\uff5e", "\U0001f600"),
]

NUMBER_FIELDS = [
    "7",
    " 12 ",
    "-3.5",
    "+.5",
    "5.",
    "1e5",
    "1E-2",
    "-0.0",
    "1e-999",
    "80.0",
    "99999999999",
]
INFINITE_FIELDS = ["inf", "-inf", "Infinity", "+Infinity", " -Infinity ", "1e999"]
TEXT_FIELDS = [
    "abc",
    "1.0d",
    "1f",
    "0x10",
    "1_000",
    "1 2",
    "\t1",
    ".",
    "-",
    "e5",
    "1e",
    " ",
    "nan",
    "INF",
    "\u0663",
]
MISSING_FIELDS = ["", "NaN"]

FEATURE_HEADERS = [
    name.removesuffix("_1").replace("_", " ").title() for name in FEATURES
]


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy a directory's tables as three Parquet files each, appending edge-case rows to the data tables."""
    edge_case_builders = {
        "flows": _make_edge_case_flows,
        "live_flows": _make_edge_case_live_flows,
        "capture_lines": _make_edge_case_capture_lines,
        "binary_scores": _make_edge_case_binary_scores,
        "class_scores": _make_edge_case_class_scores,
    }
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        rows = (
            rows + edge_case_builders[name](rows)
            if name in edge_case_builders
            else rows[::-1]
        )
        write_parts(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet", 3
        )


def write_empty_tables(source: Path, target: Path) -> None:
    """Copy a directory's saved model tables, and write the other tables with their schema but no rows."""
    for name in TABLE_SCHEMAS:
        file_name = f"{name}.parquet"
        if name.startswith("saved_"):
            shutil.copyfile(source / file_name, target / file_name)
        else:
            pq.write_table(
                pq.read_table(source / file_name).slice(0, 0), target / file_name
            )


def write_parts(table: pa.Table, output_dir: Path, n_parts: int) -> None:
    """Distribute a table's rows round-robin across ``n_parts`` Parquet files."""
    output_dir.mkdir(parents=True)
    for part in range(n_parts):
        pq.write_table(
            table.take(list(range(part, len(table), n_parts))),
            output_dir / f"part-{part}.parquet",
        )


def _filter_complete_rows(rows: list[dict]) -> list[dict]:
    return [
        row
        for row in rows
        if all(
            value == value and value not in (None, inf, -inf) for value in row.values()
        )
    ]


def _make_edge_case_flows(rows: list[dict]) -> list[dict]:
    complete = _filter_complete_rows(rows)
    added = [
        {**row, "label": label}
        for row, label in zip(complete, EDGE_CASE_LABELS * 2, strict=False)
    ]
    added += [{**complete[0], "byte_rate": value} for value in (None, nan, inf, -inf)]
    added += [
        {**complete[0], "byte_rate": nan, "idle_min": None},
        dict.fromkeys(complete[0]),
    ]
    added += [{**complete[1], "idle_std": zero} for zero in (0.0, -0.0)]
    added += [
        {**complete[1], "flow_id": None},
        {**complete[1], "protocol": None},
        {**complete[1], "source_ip": "192.0.2.1"},
    ]
    added += [next(row for row in complete if row["label"] == "BENIGN")] * (
        len(rows) // 2
    )
    return [{**row, "row_id": -index} for index, row in enumerate(added)]


def _make_edge_case_live_flows(rows: list[dict]) -> list[dict]:
    complete = _filter_complete_rows(rows)
    overrides = [
        *(
            {"started_at": None},
            {"source_ip": None},
            {"source_ip": ""},
            {"protocol": None},
            {"gap_mean": nan},
        ),
        {"started_at": datetime(1969, 12, 31, 23, 30)},
        {"started_at": datetime(2031, 3, 30, 2, 0)},
    ]
    added = [{**row, **override} for override in overrides for row in complete[:25]]
    added = [{**row, "event_id": -index} for index, row in enumerate(added)]
    return added + added[::3] + [complete[0]] * 100


def _make_edge_case_capture_lines(_: list[dict]) -> list[dict]:
    ones = ",".join(["1"] * (len(FEATURES) - 1))
    fields = NUMBER_FIELDS + INFINITE_FIELDS + TEXT_FIELDS + MISSING_FIELDS
    header = ",".join(FEATURE_HEADERS)
    files = {
        "numbers.csv": [
            f"Source Port,{header},Label",
            *(f"{field},{field},{ones},Zoo" for field in fields),
        ],
        "50% a+b.csv": [
            f"\u00a0Label\t,{header}",
            *(
                f"{label},2,{ones}"
                for label in (
                    "",
                    "NaN",
                    " ",
                    " NaN",
                    "\u2003BENIGN",
                    "benign",
                    '"a',
                    "caf\u00e9",
                )
            ),
            *("", ",,,", "BENIGN,1,2", f"BENIGN,3,{ones},surplus,fields"),
        ],
        "late latin.csv": [
            f"{header},Label",
            f"4,{ones},caf\u00e9",
            f"4,{ones},Web ".encode() + b"\x96 Probe\xa0",
        ],
        "repeats.csv": ["Idle Min, Idle Min ,Idle Min,Label", "1,2,3,BENIGN"],
        "notes.txt": ["Label", "BENIGN"],
    }
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "raw_line": line if isinstance(line, bytes) else line.encode(),
        }
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_edge_case_binary_scores(rows: list[dict]) -> list[dict]:
    scores = [None, nan, inf, -inf, 0.0, -0.0, -2.5, 7.0, 5e-324]
    added = [
        ("tree", actual, 2, score) for score in scores for actual in (None, 0, 1, 2)
    ]
    added += [
        ("attacks only", 1, 1, 0.5),
        ("benign only", 0, 0, 0.5),
        ("unjudged", None, 1, 0.5),
    ]
    added += [
        ("unscored", 1, 1, None),
        ("backwards", 0, 1, 0.9),
        ("backwards", 1, 0, 0.1),
    ]
    added += [("straight", index % 2, 1, index // 2 / 100) for index in range(200)]
    columns = ("model", "actual", "predicted", "score")
    return [
        {"sample_id": rows[0]["sample_id"], **dict(zip(columns, row, strict=True))}
        for row in added
    ]


def _make_edge_case_class_scores(rows: list[dict]) -> list[dict]:
    probability_vectors = [None, [], [0.5], [nan, None, inf, -0.0, 0.0], [1 / 17] * 17]
    added = list(product(["forest"], (None, 3, 99), (-1, 3), probability_vectors))
    added += [("unjudged", None, 0, [1.0]), ("one class", 0, 0, [1.0, 0.0])]
    columns = ("model", "actual", "predicted", "probabilities")
    added = [
        {"sample_id": -index, **dict(zip(columns, row, strict=True))}
        for index, row in enumerate(added)
    ]
    return added + rows[:1] * 60
