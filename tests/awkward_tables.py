"""Small input tables in which nearly every row is an edge case.

All data is synthetic, and much of it is intentionally malformed. Values are sampled from
short lists, so that duplicates, ties and hot keys are common.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from musterbook.schemas import BRIEF_COLUMNS, JOB_COLUMNS, RAW_COLUMNS

_TIMESTAMP_TYPE = pa.timestamp("us")


def _schema(*names, **types):
    return pa.schema([(name, types.get(name, pa.string())) for name in names])


SCHEMAS = {
    "roster_raw": _schema(
        "row_seq",
        *RAW_COLUMNS,
        "exported_at",
        row_seq=pa.int64(),
        exported_at=_TIMESTAMP_TYPE,
    ),
    "roster_files": _schema(
        "file_id",
        "file_name",
        "received_at",
        "csv_text",
        file_id=pa.int64(),
        received_at=_TIMESTAMP_TYPE,
    ),
    "roster_brief": _schema(*BRIEF_COLUMNS),
    "roster_stored": _schema(
        *RAW_COLUMNS,
        "created_at",
        "updated_at",
        employee_id=pa.int64(),
        hire_date=pa.date32(),
        salary=pa.decimal128(10, 2),
        manager_id=pa.int64(),
        birth_date=pa.date32(),
        created_at=_TIMESTAMP_TYPE,
        updated_at=_TIMESTAMP_TYPE,
    ),
    "roster_changes": _schema(
        *(
            "change_id",
            "employee_id",
            "change_kind",
            "changed_at",
            "logged_at",
            *JOB_COLUMNS,
        ),
        change_id=pa.int64(),
        employee_id=pa.int64(),
        changed_at=_TIMESTAMP_TYPE,
        logged_at=_TIMESTAMP_TYPE,
        manager_id=pa.int64(),
    ),
    "reject_log": _schema(
        "raw_employee_id",
        "rejection_reason",
        "raw_data",
        "rejected_at",
        rejected_at=_TIMESTAMP_TYPE,
    ),
    "pair_labels": pa.schema(
        [(name, pa.int64()) for name in ("pair_id", "left_seq", "right_seq")]
        + [("same_person", pa.bool_())]
    ),
}

_BLANKS = [None, "", " ", "  "]
_EDGE_CASE_IDS = [
    "0",
    "-0",
    "01",
    "+1",
    " 2 ",
    "\t3\n",
    "-4",
    "5.0",
    "1e1",
    "X9",
    "+",
    "１",
]
_EDGE_CASE_IDS += [
    "2147483647",
    "2147483648",
    "-2147483648",
    "0000000000006",
    "7\x01",
    "1 1",
]
_EDGE_CASE_NAMES = [
    "mary-JANE",
    "o'NEIL",
    "de  la cruz",
    "\tTAB",
    "ann\xa0MARIE",
    "ÉLOÏSE",
]
_EDGE_CASE_NAMES += ["ЖАННА", "ケコ", "ßeta _ßeta", "Ǆuro", "İlke", "ﬁona", "ნინო"]
_EDGE_CASE_NAMES += [
    "x" * 50,
    "y" * 51,
    "\N{DESERET CAPITAL LETTER LONG I}nn",
    'a"b\\c',
    "line\nbreak",
]
_EDGE_CASE_DATES = [
    "2026-03-24",
    "2026-03-25",
    "2020-02-30",
    "2020-02-29",
    "2020-1-5",
    " 2020-01-05",
]
_EDGE_CASE_DATES += [
    "2020-01-05\n",
    "2020-01-05 00:00:00",
    "20200105",
    "n/a",
    "0000-01-01",
    "0001-01-01",
]
_EDGE_CASE_DATES += [
    "1582-10-10",
    "1926-04-11",
    "1926-04-12",
    "9999-12-31",
    "2000-03-24",
    "+2020-01-05",
]
_EDGE_CASE_SALARIES = [
    "49999.99",
    "49999.995",
    "50000",
    "80000",
    "80000.004",
    "80000.01",
    "NULL",
    "1.2.3",
]
_EDGE_CASE_SALARIES += [
    "-500",
    "75k",
    "Rs. 500",
    "1.005",
    ".",
    "5.",
    "0",
    "99999999.994",
    "99999999.995",
]
_EDGE_CASE_SALARIES += [
    "9" * 50,
    "0" * 50 + "1",
    "0." + "9" * 50,
    "\N{FULLWIDTH DIGIT FIVE}0",
    "60 000",
]
_EDGE_CASE_EMAILS = [
    "nobody",
    "a@host",
    " a@firm.example",
    "a@firm.example\n",
    "a@b@firm.example",
]
_EDGE_CASE_EMAILS += [
    "é@firm.example",
    "a@firm.x",
    "a" * 95 + "@firm.example",
    "A+b_%@F-1.EXAMPLE",
]
_EDGE_CASE_TEXTS = [
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "NULL",
    "#",
    "z" * 101,
]

# Maps each raw column to (typical values, edge-case values).
_VALUES_BY_COLUMN = {
    "employee_id": (
        [str(number) for number in range(1, 900)] + ["13"] * 400,
        _EDGE_CASE_IDS,
    ),
    "first_name": (["ann", "Anna", "ANNE", " nan ", "bo"], _EDGE_CASE_NAMES),
    "last_name": (["lind", "LINDT", "Lund", "ito", "Ilnd"], _EDGE_CASE_NAMES),
    "email": (
        [f"p{n}@firm.example" for n in range(300)] + ["DESK@firm.example"] * 99,
        _EDGE_CASE_EMAILS,
    ),
    "hire_date": (["2020-01-15", "2011-11-30", "2025-12-31"], _EDGE_CASE_DATES),
    "job_title": (["Fitter", "Clerk", "fitter"], _EDGE_CASE_TEXTS),
    "department": (["Treasury", "Treasury ", "Études", "a/b=c%20"], _EDGE_CASE_TEXTS),
    "salary": (
        ["$75,000", "75000", "41,250.50", "90000", "$60000"],
        _EDGE_CASE_SALARIES,
    ),
    "manager_id": ([str(number) for number in range(1, 1000, 20)], _EDGE_CASE_IDS),
    "address": (["1 Mill Lane", "2 Mill Lane, Flat 8"], _EDGE_CASE_TEXTS),
    "city": (["Orsk Ferry", "Siwyke"], _EDGE_CASE_TEXTS),
    "state": (["XN", "BD"], ["Texas", "xn"]),
    "zip_code": (["00501", "62260", "501"], ["62260-12345"]),
    "birth_date": (["1990-05-15", "1961-12-01", "2021-01-01"], _EDGE_CASE_DATES),
    "status": (
        ["Active", "active", " ACTIVE ", "Inactive", "on leave"],
        ["actve", "s" * 21],
    ),
}

# Falls in the DST gap: clocks in the test time zone skip from 02:00 to 03:00 on this date.
_DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)


def _generate_record(rng):
    def sample_value(typical_values, edge_cases):
        return rng.choice(
            rng.choices([typical_values, edge_cases, _BLANKS], [80, 16, 4])[0]
        )

    return {name: sample_value(*_VALUES_BY_COLUMN[name]) for name in RAW_COLUMNS}


def _generate_timestamp(rng):
    day_offset = rng.choice([-400, -70, -8, -7, 0, 0, 0])
    time_offset = timedelta(
        minutes=15 * rng.randint(-12, 12), microseconds=rng.choice([0, 0, 0, 1])
    )
    return _DST_GAP_TIMESTAMP + timedelta(days=day_offset) + time_offset


def _maybe_null(rng, value):
    return value if rng.random() < 0.9 else None


def _generate_raw_rows(rng):
    row_seqs = rng.sample(range(-(2**40), 2**40), 900)
    records = [_generate_record(rng) for _ in range(800)]
    records += rng.choices(records, k=100)
    return [
        {
            "row_seq": row_seq,
            **record,
            "exported_at": _maybe_null(rng, _generate_timestamp(rng)),
        }
        for row_seq, record in zip(row_seqs, records)
    ]


def _generate_csv_text(rng):
    header = rng.choice(
        [
            *[list(RAW_COLUMNS)] * 4,
            rng.sample(RAW_COLUMNS, len(RAW_COLUMNS)),
            ["badge", *RAW_COLUMNS, "badge", "", 'a,"b"'],
            [*RAW_COLUMNS, "email"],
            list(RAW_COLUMNS[:-1]),
            [*RAW_COLUMNS[:-1], "Status"],
            list(BRIEF_COLUMNS),
        ]
    )
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "", "\N{BYTE ORDER MARK}", line_end]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerow(header)
    for _ in range(rng.choice([0, 1, 8, 30])):
        record = _generate_record(rng)
        fields = [record.get(name, "other") for name in header]
        writer.writerow(
            rng.choice([fields] * 8 + [fields[:5], [*fields, "surplus"], [], [""]])
        )
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def _generate_file_rows(rng):
    texts = [_generate_csv_text(rng) for _ in range(50)] + [
        None,
        None,
        "",
        "",
        "\n\r\n",
        " ",
    ]
    texts += rng.choices(texts, k=12)
    return [
        {
            "file_id": file_id,
            "file_name": "a.csv",
            "received_at": _generate_timestamp(rng),
            "csv_text": text,
        }
        for file_id, text in zip(rng.sample(range(-99, 999), len(texts)), texts)
    ]


def _stored(rng):
    ids = [*range(-3, 400), 2**40, 2**62]
    managers = {
        employee_id: _maybe_null(rng, rng.choice([13, rng.choice(ids), 9999]))
        for employee_id in ids
    }
    managers.update(
        {employee_id: employee_id + 1 for employee_id in range(100, 180)} | {180: None}
    )
    managers.update(
        {employee_id: employee_id + 1 for employee_id in range(200, 290)} | {290: 215}
    )
    managers.update({300: 300, 301: 302, 302: 301, 303: 301, 13: None})
    salaries = [
        "0",
        "-0.01",
        "-500",
        "49999.99",
        "50000",
        "75000",
        "80000",
        "80000.01",
        "99999999.99",
    ]
    dates = [date(1900, 1, 1), date(2006, 3, 24), date(2024, 1, 1), date(2024, 3, 31)]
    dates += [date(2024, 4, 1), date(2020, 1, 15), date(2026, 3, 25), date(2101, 8, 27)]
    return [
        {
            **_generate_record(rng),
            "employee_id": employee_id,
            "first_name": rng.choice(["Ann", "", *_EDGE_CASE_NAMES]),
            "last_name": rng.choice(["Lind", " ", *_EDGE_CASE_NAMES]),
            "email": rng.choice(
                [f"p{employee_id}@firm.example", f" P{employee_id}@FIRM.example", ""]
            ),
            "hire_date": rng.choice(dates),
            "salary": _maybe_null(
                rng, Decimal(rng.choice([*salaries, *map(str, range(61_001, 61_030))]))
            ),
            "manager_id": managers[employee_id],
            "birth_date": _maybe_null(rng, rng.choice(dates)),
            "status": _maybe_null(
                rng, rng.choice(["Active", "Inactive", "Terminated", "active"])
            ),
            "created_at": _maybe_null(rng, _generate_timestamp(rng)),
            "updated_at": _maybe_null(rng, _generate_timestamp(rng)),
        }
        for employee_id in rng.sample(ids, len(ids))
    ]


def _generate_change_rows(rng):
    def generate_event(change_id):
        changed_at = _generate_timestamp(rng)
        return {
            **_generate_record(rng),
            "change_id": change_id,
            "employee_id": rng.choice(
                [13, rng.randint(350, 450), rng.randint(390, 410)]
            ),
            "change_kind": rng.choice(["upsert"] * 6 + ["delete", "DELETE"]),
            "changed_at": changed_at,
            "logged_at": changed_at
            + timedelta(seconds=rng.choice([-5, 5, 3600, 3601])),
            "manager_id": _maybe_null(rng, 13),
            **rng.choice([{}, {}, dict.fromkeys(JOB_COLUMNS), _FIXED_JOB_FIELDS]),
        }

    events = [
        generate_event(change_id) for change_id in rng.sample(range(-500, 5000), 700)
    ]
    return events + rng.choices(events, k=60) + events[:1] * 300


_FIXED_JOB_FIELDS = {
    "job_title": "Clerk",
    "department": None,
    "salary": "75,000",
    "status": "active",
}


def _generate_reject_rows(rng):
    def generate_entry():
        record = {
            **_generate_record(rng),
            "_email_valid": False,
            "badge": {"colour": ["teal"]},
        }
        payload = {
            name: value for name, value in record.items() if value or rng.random() < 0.5
        }
        text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
        malformed = [
            None,
            "",
            "null",
            "{}",
            text[:-1],
            text[:60],
            f"{text} x",
            f"[{text}]",
            text * 2,
        ]
        return {
            "raw_employee_id": record["employee_id"],
            "raw_data": rng.choice([text] * 25 + [f" {text}\n", *malformed]),
        }

    entries = [generate_entry() for _ in range(200)]
    reasons = [None, "", "Invalid email", "Future hire_date"]
    rows = [
        {
            **entry,
            "rejection_reason": rng.choice(reasons),
            "rejected_at": _maybe_null(rng, _generate_timestamp(rng)),
        }
        for entry in rng.choices(entries, k=600)
    ]
    return rows + rows[:50]


def generate_tables(seed=1):
    rng = random.Random(seed)
    raw_rows = _generate_raw_rows(rng)
    row_seqs = (
        [row["row_seq"] for row in raw_rows]
        + [raw_rows[0]["row_seq"]] * 400
        + [2**50] * 50
    )
    brief_rows = [_generate_record(rng) for _ in range(400)]
    return {
        "roster_raw": raw_rows,
        "roster_files": _generate_file_rows(rng),
        "roster_brief": brief_rows + brief_rows[:20],
        "roster_stored": _stored(rng),
        "roster_changes": _generate_change_rows(rng),
        "reject_log": _generate_reject_rows(rng),
        "pair_labels": [
            {
                "pair_id": pair_id,
                "left_seq": rng.choice(row_seqs),
                "right_seq": rng.choice(row_seqs),
                "same_person": rng.choice([True, False, None]),
            }
            for pair_id in range(-20, 100)
        ],
    }


def write(output_dir, **rows):
    """Write every input table to ``output_dir`` as Parquet, empty unless its rows are given."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_shuffled(output_dir, table_name, rows, files=5):
    """Write one table as a directory of Parquet part files, with its rows in random order."""
    shuffled = random.Random(0).sample(rows, len(rows))
    (output_dir / f"{table_name}.parquet").mkdir()
    for part_index in range(files):
        part = pa.Table.from_pylist(shuffled[part_index::files], SCHEMAS[table_name])
        pq.write_table(
            part, output_dir / f"{table_name}.parquet" / f"part-{part_index}.parquet"
        )
    return str(output_dir)


def write_multi_file_tables(output_dir, files, **tables):
    for name, rows in tables.items():
        write_shuffled(output_dir, name, rows, files)
    return str(output_dir)
