"""Test data for a small school, covering data quality issues and key skew.

All names, phones, notes and service replies are synthetic, and much of the text is intentionally
malformed.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone

from earlybell.drafting.protocol import ITEM_FIELDS
from earlybell.sources.tables import (
    EXPORT_COLUMNS,
    EXPORT_FILE_NAMES,
    METRICS,
    NOTES,
    ROSTER,
)

GUEST = "S000"
BLANKS = [None, "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{EM SPACE}\n", "NULL", "-"]
CAMPUSES = ["C000000"] * 6 + [
    "A/B",
    "A_B",
    "a_b",
    "../up",
    "فرع 1",
    " C1 ",
    "x=1%2F",
    "🎉",
    "L" * 300,
    "#1",
]
NAMES = [
    "Amira Haddad",
    "amira hadad ",
    "AMIRA HADDAD",
    "Émile",
    "émil",
    "Sam_1",
    "Al",
    "B",
    "  ",
    None,
    "n/a",
    'Jo "JJ", Jr\\',
    "two\r\nlines",
    "lone\rreturn",
    "</script><!--",
    "ليلى حسن",
    "ليلي حسن",
    "Mir🎉",
    "Mir",
]
PHONES = ["0500000001"] * 4 + ["050-000-0001", "0000000000", "0123", "ask", None]
DATES = [
    None,
    "",
    "NA",
    " ",
    "2026-9-3",
    " 2026-09-03",
    "2026-09-03\n",
    "2026-09-03 00:00:00",
    "2026-02-30",
    "2026",
    "03/09/2026",
    "1677-09-21",
    "1677-09-22",
    "2262-04-11",
    "2262-04-12",
    "0000-00-00",
    "2026-08-31",
    "2026-09-15",
]
NUMBERS = [
    None,
    "",
    "NaN",
    " ",
    "30d",
    "1,200",
    "0x1F",
    "2_0",
    "٤٥",
    " 12 ",
    "\t7\n",
    "+5",
    ".5",
    "5.",
    "1e2",
    "-3",
    ".",
    "3.5",
    "91",
    "1e",
    "Null",
]
TEXTS = [
    None,
    "",
    "null",
    " ",
    "Missed the bus. Came late!",
    "يفكر في ترك الدورة",
    'said "no",\nthen left 🎉',
    "123",
    "Fees are overdue. Talks about quitting.",
    "long " * 3000,
]


def generate_edge_case_tables(seed=0, size=120):
    rng = random.Random(seed)
    exports = _generate_exports(rng, size)
    student_ids = sorted({record["student_id"] for record in exports[ROSTER]} - {None})
    return {
        **exports,
        "campus_uploads": _generate_uploads(rng),
        "model_calls": _generate_calls(rng, student_ids),
        "student_outcomes": [
            (
                student_id,
                *rng.choices([None, 20, 59, 60, 95], k=2),
                *rng.choices([None, True, False], k=2),
            )
            for student_id in [*rng.sample(student_ids, size - 10), "stranger"]
        ],
        "message_templates": [
            (
                "CRITICAL",
                "{student_id} {{risk_score}} {attendance_rate:.0%} {other} 100% $1 \\ {student_id}",
                "",
            ),
            (
                "HIGH",
                None,
                '"{avg_practice_questions:.1f}",\n{days_since_last_note:.0f} {trend_direction} شكرا ',
            ),
            ("LOW", "never used", "never used"),
        ],
        "scoring_profiles": [
            ("even", 0.25, 0.25, 0.25, 0.25, 40, 60),
            ("trend only", 0.0, 0.0, 1.0, 0.0, 26, 101),
            ("too heavy", 0.5, 0.5, 0.1, 0.0, 50, 75),
            ("negative", 1.0, 0.1, -0.1, 0.0, 50, 75),
            ("not a number", float("nan"), 0.5, 0.5, 0.0, 50, 75),
            ("unordered", 0.25, 0.25, 0.25, 0.25, 25, 75),
            ("unfinished", 0.5, 0.5, 0.0, 0.0, 50, None),
        ],
    }


def _generate_exports(rng, size):
    def maybe_replace(probability, replacements, default):
        return rng.choice(replacements) if rng.random() < probability else default

    student_ids = [f"S{index:03d}" for index in range(size)]
    # Literal IDs that collide with placeholders generated for the roster, the metrics and possibly the notes.
    student_ids += [
        "UNKNOWN_001",
        *(f"UNKNOWN_{index:03d}" for index in range(45, size + 10, 12)),
        "s001",
        "S002 ",
    ]

    def random_student_id():
        student_id = maybe_replace(
            0.33, [GUEST], rng.choice(student_ids[: -size // 10])
        )
        return maybe_replace(
            0.06,
            [*BLANKS, student_id.lower(), f" {student_id}", "stranger"],
            student_id,
        )

    def random_date():
        return maybe_replace(0.15, DATES, f"2026-09-{rng.randint(1, 14):02d}")

    def random_phone():
        return maybe_replace(0.5, PHONES, f"0511111{rng.randrange(size):03d}")

    def random_number(max_value):
        return maybe_replace(
            0.2, NUMBERS, str(maybe_replace(0.4, [0], rng.randint(1, max_value)))
        )

    roster = [
        (
            student_id,
            rng.choice(NAMES),
            maybe_replace(0.1, BLANKS, rng.choice(CAMPUSES)),
            random_phone(),
        )
        + (
            rng.choice(["a@x.example", " A@X.example", "b@x.example", " ", None]),
            rng.choice(["11", " 12", "NA"]),
        )
        + (rng.choice(["80", "high", None]), rng.choice(["Fast", "fast ", "ALL", ""]))
        for student_id in [
            *student_ids,
            *BLANKS,
            *rng.choices(student_ids, k=size // 2),
            *["S007"] * (size // 2),
        ]
    ]
    metrics = [
        (random_student_id(), random_date(), random_number(90), random_number(40))
        for _ in range(size * 27)
    ]
    metrics += [
        ("S003", f"2026-{month}-{day}", "0", "0")
        for month in (9, 10, 11)
        for day in range(1, 32)
    ]
    notes = [
        (
            maybe_replace(0.2, BLANKS, f"N{rng.randrange(size)}"),
            random_student_id(),
            "a@x.example",
            random_date(),
            rng.choice(TEXTS),
        )
        for _ in range(size * 2)
    ]
    exports = {ROSTER: roster, METRICS: metrics, NOTES: notes}
    return {
        table: _assign_line_numbers(rng, table, rows) for table, rows in exports.items()
    }


def _assign_line_numbers(rng, table, rows):
    """Assign sparse, possibly negative line numbers that are independent of row order."""
    line_numbers = rng.sample(range(-(10**6), 10**7), len(rows))
    return [
        {"line_no": line_no, **dict(zip(EXPORT_COLUMNS[table], row))}
        for line_no, row in zip(line_numbers, rows)
    ]


def _generate_calls(rng, student_ids):
    def generate_reply(requested_ids):
        texts = [
            "One. Two!",
            "At 2.5 a day... Why?! ",
            "",
            " . ",
            "Your RISK SCORE\tis </b> high",
            "word " * 100,
        ]
        items = [
            dict(zip(ITEM_FIELDS, [student_id, *rng.choices(texts, k=2)]))
            for student_id in rng.choices(
                [*filter(None, requested_ids), "stranger", GUEST], k=len(requested_ids)
            )
        ]
        valid_reply = json.dumps(
            [
                {"type": "text", "text": "Here"},
                {"type": "tool_use", "input": {"students": items}},
            ]
        )
        invalid_lists = [
            [],
            None,
            "[]",
            [None],
            [3],
            [*items, {"student_id": GUEST, "facilitator_summary": "No message."}],
        ]
        malformed_replies = [
            None,
            "",
            "[]",
            "null",
            valid_reply[:-2],
            f"{valid_reply} x",
            f"{valid_reply}]",
            valid_reply.replace('"', "'"),
            f'[{{"type": "tool_use", "input": {{}}}}, {valid_reply[1:]}',
            f"[7, null, {valid_reply[1:]}",
            json.dumps({"type": "tool_use", "input": {"students": items}}),
            *(
                json.dumps([{"type": "tool_use", "input": {"students": value}}])
                for value in invalid_lists
            ),
        ]
        return valid_reply if rng.random() < 0.5 else rng.choice(malformed_replies)

    calls = []
    for batch_no in range(200):
        requested_ids = rng.choices(
            [*student_ids[: len(student_ids) * 3 // 4], None], k=rng.randint(0, 4)
        )
        start = datetime(2026, 8, 31, 20, tzinfo=timezone.utc) + timedelta(
            minutes=10 * rng.randrange(200)
        )
        for attempt in rng.choice([[1], [1, 2], [1, 2], [1, 2, 3], [2]]):
            delay = timedelta(
                seconds=0 if attempt == 1 else rng.choice([-1, 0, 30, 600, 600.000001])
            )
            error = rng.choice([None] * 5 + ["timeout", "rate_limit", "connection", ""])
            stop_reason = rng.choice(["tool_use"] * 4 + ["max_tokens", None])
            tokens = rng.choice([None, 700, 900])
            call = (
                batch_no,
                attempt,
                start + delay,
                "C000000",
                requested_ids,
                error,
                stop_reason,
                tokens,
                300,
                generate_reply(requested_ids),
            )
            calls += [call] * rng.choice([1, 1, 2])
    calls += [calls[0]] * 200
    return rng.sample(calls, len(calls))


def _generate_uploads(rng):
    def generate_csv(table, records):
        columns = rng.sample(
            EXPORT_COLUMNS[table], len(EXPORT_COLUMNS[table]) - (rng.random() < 0.2)
        )
        header = [
            "date" if name.endswith("_date") and rng.random() < 0.5 else name
            for name in columns
        ]
        lines = [
            [*header, "extra", header[0]],
            *([*(row[name] for name in columns), "x", "y"] for row in records),
        ]
        lines[1:] = [
            line[: rng.randrange(3)] if rng.random() < 0.05 else line
            for line in lines[1:]
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerows(lines)
        return rng.choice(["", "\N{BYTE ORDER MARK}", "\n"]) + buffer.getvalue()

    file_overrides = [
        {},
        {},
        {"readme.txt": "a\n1,2,3"},
        {EXPORT_FILE_NAMES[NOTES]: None, "Facilitator_Notes.csv": "a"},
        {EXPORT_FILE_NAMES[METRICS]: "student_id,date\n1,2,\n"},
        {EXPORT_FILE_NAMES[ROSTER]: "student_id\r\n\r\n"},
        {EXPORT_FILE_NAMES[ROSTER]: ""},
        {
            EXPORT_FILE_NAMES[METRICS]: "\N{BYTE ORDER MARK}",
            EXPORT_FILE_NAMES[NOTES]: "student_id,note_text",
        },
    ]
    files, received_at = [], datetime(2026, 9, 14, tzinfo=timezone.utc)
    for upload_id, overrides in enumerate(file_overrides):
        valid_files = {
            EXPORT_FILE_NAMES[table]: generate_csv(table, records)
            for table, records in _generate_exports(rng, 10).items()
        }
        files += [
            (upload_id, name, received_at, text)
            for name, text in (valid_files | overrides).items()
            if text is not None
        ]
    return [(index, *file) for index, file in enumerate(files)]
