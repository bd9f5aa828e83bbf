"""A small synthetic dataset with a high rate of edge cases.

Low-cardinality phone numbers, amounts and times make ties, duplicates and exact boundary values common. Later
duplicates of an event can differ from the first in any column. All phone numbers and malformed lines are synthetic.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from airtally.periods import Period
from airtally.sources import catalog
from airtally.sources.feeds import FEEDS, SNAPSHOT_LAYOUT
from tests.support import write_input

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
MSISDNS = [
    *["555"] * 8,
    *"123456789",
    "01",
    " 1",
    "1 ",
    "+1",
    "",
    None,
    "9" * 300,
    "Ａ",
    "\U0001f600",
]
MARKETS = [1, 1, 1, 1, 2, 10, 0, None]
AMOUNTS = [
    *map(
        Decimal,
        ["0.10", "0.20", "0.30", "5", "5", "5", "12.35", "0", "-5", "987654321.99"],
    ),
    None,
]
SEGMENTS = [
    "MASS",
    "MASS",
    "mass",
    "MASS ",
    'PLAN "ORO", 2',
    "BÁSICO",
    "Ａ",
    "\U0001f600",
    None,
]
LABELS = [
    "DATA",
    "DATA",
    " data ",
    "VOICE",
    "VoiceData",
    "VOICESMSDATA",
    "música",
    "MÚSICA",
    "DATA\t",
    "",
    " ",
    None,
]
DAYS = Period(date(2023, 11, 1), date(2024, 5, 25)).days()
BUSY_DAYS = [
    date(2024, 1, 21),
    date(2024, 1, 22),
    date(2024, 3, 3),
    date(2024, 3, 9),
    date(2024, 3, 10),
]
BUSY_DAYS += [
    date(2024, 3, 13),
    date(2024, 3, 17),
    date(2024, 4, 14),
    date(2024, 4, 15),
    date(2024, 5, 19),
]
# 02:30 on 2024-03-10 falls in the daylight saving time gap in much of North America.
TIMES = [
    *map(
        time.fromisoformat,
        "00:00 02:20 02:30 02:40 02:50:00.000001 02:59:59.5 03:00 23:50".split(),
    )
]
MALFORMED_FIELDS = [
    "N/A",
    "1e3",
    "+1",
    " 1",
    "1.234",
    "1.",
    '"1,0"',
    "2024-02-30",
    "2024-5-1",
    "yes",
    "9" * 30,
    "٣",
    '""',
]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability):
        return self.random.random() < probability

    def day(self):
        if self.chance(0.04):
            return self.pick([None, date(1970, 1, 1), date(2099, 12, 31)])
        return self.pick(BUSY_DAYS if self.chance(0.5) else DAYS)

    def values(self, day):
        timestamp = datetime.combine(day or DAYS[0], self.pick(TIMES))
        return {
            "lnofbsn_id": self.pick(MARKETS),
            "msisdn": self.pick(MSISDNS),
            "day_key": day,
            "event_ts": None if self.chance(0.03) else timestamp,
            "segment": self.pick(SEGMENTS),
            "is_active": self.pick([True, True, False, None]),
            **dict.fromkeys(
                ["amount", "balance", "monto", "pack_monto"], self.pick(AMOUNTS)
            ),
            **dict.fromkeys(["reason", "pack_type"], self.pick(LABELS)),
            **dict.fromkeys(
                ["cantidad", "pack_cantidad"], self.pick([1, 1, 2, 3, 0, -1, None])
            ),
        }

    def events(self, spec, count):
        rows = []
        for event_id in self.random.sample(range(-20, 2 * count), count):
            day = self.day()
            load_date = min(max(day or DAYS[0], DAYS[0]), DAYS[-1]) + timedelta(
                self.pick([-1, 1, 1, 1, 2, 3, 8, 60])
            )
            for _ in range(self.pick([1, 1, 1, 2, 3])):
                row = self.values(day) | {"event_id": event_id, "load_date": load_date}
                rows += [tuple(row[name] for name in spec.columns)] * self.pick(
                    [1, 1, 1, 3]
                )
                day = self.day()
                load_date = load_date + timedelta(self.pick([1, 40]))
        self.random.shuffle(rows)
        return rows

    def snapshots(self, count):
        days = [
            *Period(DAYS[0], DAYS[-1]).sundays(),
            *Period(date(2024, 4, 8), date(2024, 4, 15)).days(),
            DAYS[-1],
        ]
        rows = [
            self.values(None) | {"snapshot_date": self.pick(days)} for _ in range(count)
        ]
        rows.append(
            rows[0] | {"lnofbsn_id": 77, "msisdn": "1", "snapshot_date": DAYS[-1]}
        )
        return [
            tuple(row[name] for name in catalog.SNAPSHOTS.columns)
            for row in rows
            if row["msisdn"] != "9"
        ]

    def staged(self, spec, count):
        rows = []
        for _ in range(count):
            day = self.day()
            row = self.values(day) | {
                "domingo": self.day(),
                "dia": self.pick([0, 3, 8, None]),
            }
            if day and self.chance(0.85):
                row |= {
                    "domingo": day + timedelta(7 - day.isoweekday()),
                    "dia": day.isoweekday(),
                }
            rows += [tuple(row[name] for name in spec.columns)] * self.pick(
                [1, 1, 1, 2]
            )
        return rows

    def file_lines(self, header, count):
        lines = [header]
        for _ in range(count):
            row = self.values(self.day()) | {
                "event_id": self.pick([None, *range(-5, 40)])
            }
            fields = [self.field(row[name]) for name in header.split(",")]
            if self.chance(0.25):
                fields[self.random.randrange(len(fields))] = self.pick(MALFORMED_FIELDS)
            line = ",".join(self.pick([*[fields] * 12, fields[:-1], [*fields, ""]]))
            lines += self.pick(
                [
                    *[[line]] * 12,
                    [line, line],
                    [""],
                    [" "],
                    [header],
                    ["ERROR " + "#" * 9000],
                ]
            )
        return lines

    def field(self, value):
        if isinstance(value, datetime):
            value = value.replace(microsecond=0)
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or self.chance(0.1)
            else text
        )


def write_edge_case_data(output_dir, seed=7):
    """Write all input tables to `output_dir`."""
    generator = _EdgeCaseGenerator(seed)
    for spec in catalog.EVENT_TABLES:
        write_input(
            output_dir,
            spec,
            generator.events(spec, 700 if spec is catalog.TOPUPS else 300),
        )
    write_input(output_dir, catalog.SNAPSHOTS, generator.snapshots(700))
    for spec in (catalog.RECHARGE_STAGE, catalog.PACK_STAGE):
        write_input(output_dir, spec, generator.staged(spec, 700))

    file_names = [
        f"prepaid_{day}.csv"
        for day in (
            "20240101",
            "20240521",
            "20240522",
            "20240523",
            "20240230",
            "2024052",
        )
    ]
    file_names += [
        "prepaid_20240522.csv.tmp",
        "PREPAID_20240524.csv",
        "old_prepaid_20240520.csv",
        "../prepaid_20240519.csv",
    ]
    lines = [
        (name, line)
        for name in file_names
        for line in generator.file_lines(SNAPSHOT_LAYOUT.header, 60)
    ]
    lines.append(("prepaid_20240525.csv", SNAPSHOT_LAYOUT.header))
    write_input(
        output_dir,
        catalog.SNAPSHOT_LINES,
        [(line_id, *line) for line_id, line in enumerate(lines)],
    )

    lines = [(date(2024, 5, 28), "notes.csv", "not a feed")]
    for feed_index, feed in enumerate(FEEDS):
        lines_by_day = {
            day: generator.file_lines(feed.layout.header, 40)
            for day in (20, 21, 23, 26)
        }
        lines_by_day |= {
            22: [feed.layout.header],
            24 + feed_index % 2: lines_by_day[23],
        }
        lines += [
            (date(2024, 5, day), feed.file_name, line)
            for day, day_lines in lines_by_day.items()
            for line in day_lines
        ]
    write_input(
        output_dir,
        catalog.FEED_LINES,
        [(line_id, *line) for line_id, line in enumerate(lines)],
    )

    end_dates = map(
        date.fromisoformat,
        "2023-11-12 2024-03-03 2024-03-21 2024-04-07 2024-04-14 2031-01-05".split(),
    )
    write_input(
        output_dir,
        catalog.CALENDAR,
        [(end - timedelta(6), end, None, "VA") for end in end_dates],
    )
    tokens = [
        ("ABTMEN", key)
        for key in (
            "20240331",
            "20240331",
            "20241301",
            "2025011",
            " 20250101",
            "n/a",
            None,
        )
    ]
    tokens += [
        ("abtmen", "20250101"),
        ("ABTSEM", "20240407"),
        ("ABTSEM ", "20240303"),
        ("ABTSEM", "20240414 "),
    ]
    write_input(output_dir, catalog.TOKENS, tokens)
    write_input(output_dir, catalog.DAILY_SNAPSHOTS, generator.snapshots(700))
