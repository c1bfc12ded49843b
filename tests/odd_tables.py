"""A small edge-case dataset covering all tables.

All names, addresses, numbers and texts are synthetic, and many are deliberately malformed. The rows
satisfy only the invariants of the real tables: ids and timestamps are never null, and rows with
the same id are exact duplicates. Keys are skewed: one rider, vehicle, station and city each account
for about a third of the rows or more.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyframe.sources.tables import SCHEMAS, schema_of
from tests.support import INF, NAN

CITIES = ["Aston", "Aston", "Aston", "aston", "Élmo", "Ярск", "", "unknown", None]
KINDS = ["scooter", "scooter", "bike", "ebike", "cargo", "tandem", "", None]
TARIFFS = ["free", "plus", "", "unknown", None]
PAY_METHODS = ["card", "CARD", " Card ", "карта", "НАЛИЧНЫЕ", "pass", "n/a", " N/A"]
PAY_METHODS += ["", "\tx", None]
CODES = [None, None, None, "", "other", "a", "A", "a ", *"bcdefghijklm"]
VOUCHERS = [None, "a", "a", "b", "z", ""]
NAMES = [
    " anna-maria  o'neil\t",
    "ИВАН\u00a0пЕТРОВ",
    "rene\u0301e x2y",
    "\r\n",
    "",
    "ⅷ th",
    None,
]
EMAILS = [" A@Mail.Example\u00a0", "a@b@c.test", "@x.test", "a@", "я@Почта.test\n"]
EMAILS += ["none", " ", None]
BIRTH_DATES = [
    " 29.02.2000 ",
    "29.02.1900",
    "7.3.1990",
    "01.01.0000",
    "01.01.0001",
    "10.10.1582",
]
BIRTH_DATES += ["", None]
HEIGHTS = ["170", " +1.7e2 ", ".5", "5."]
HEIGHTS += [".", "1,75", "NaN", "1e999", "1d", "١٧", "17\n", " ", None]
PASS_NUMBERS = [
    "0000-0000 0018",
    "000000000019",
    "1234567890123",
    "12",
    "١٢٣٤٥٦٧٨٩٠١٢",
    " - ",
    "x",
    None,
]
BODIES = [
    "Re: BRAKE failed, case # 4 #0123 or #7?",
    " re: ТОРМОЗА\u00a0плохие ?\n",
    'He said "no", twice;\r\nC:\\new\\ \t🙂',
    "\r",
    '"',
    "NULL",
    "\\N",
    "",
    "word " * 3000 + "brake 12",
    None,
]
TOPICS = [None, [], [None], ["price", "Price", "", None, "ЦЕНА"], ["b", "a", "b"]]
SCORES = [
    None,
    [],
    [None, (None, 3)],
    [("comfort", 2), ("x", 5), ("comfort", None)],
    [("comfort", 4)],
]
KIOSK_FIELDS = [
    ["01.02.2024 10:05"] * 12
    + ['"10.03.2024 02:30"'] * 8
    + ["30.02.2024 10:00", "1.2.2024 1:05", ""],
    ["S1", "S2", '"S3"', "S1 ", "nowhere", ""],
    ["14", "007", '"3"', ""] * 4 + ["1234567", "-1", "١"],
    ["102,00", "-0,50", '"99999999,99"', ""] * 4 + ["1.50", "1,5", "123456789,00"],
    ["", '""', " ok ", '"a;b"', '"say ""hi"""', "a\\"] * 3
    + ['a"b', '"open', '"a"b', "a;b"],
]
PAYLOADS = [
    '{"device": {"os": "é\\n", "app": {"version": "4.2", "build": 4}}, "flags": ["a", null]}',
    '{"geo":{"lat":1,"lon":-2.5e1},"latency_ms":95,"trace":[{"x":"]"}]}',
    '{"device":null}',
    '{"latency_ms":"95"}',
    '{"device":{"os":"cut',
    "",
    None,
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        schema = to_arrow_schema(schema_of(name))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice, randint = rng.choice, rng.randint

    def random_timestamp() -> datetime:
        """Sample around a DST transition, mostly on a coarse grid for ties and exact intervals."""
        offset = timedelta(
            days=choice([-80, -7, 0, 0, 0, 7, 14, 22, 120]), minutes=30 * randint(0, 7)
        )
        jitter = timedelta(microseconds=choice([0, 0, 0, 1, -1, randint(0, 10**11)]))
        return datetime(2024, 3, 10) + offset + jitter

    def random_double(low: float, high: float) -> float | None:
        if rng.random() < 0.3:
            return choice([None, None, NAN, NAN, INF, -INF, 0.0, -0.0, high * 7])
        return round(rng.uniform(low, high), 1)

    def skewed_key(max_key: int) -> int | None:
        return choice([1] * 4 + [None] + [randint(2, max_key) for _ in range(6)])

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    def make_ride(row_id: int) -> tuple:
        started_at = random_timestamp()
        delay = timedelta(
            hours=choice([-1, 0, 1, 24, 500]), microseconds=choice([0, 1, 700_000])
        )
        duration_s = choice(
            [None, 0, -90, 300, 3600, 50_000, *(randint(1, 2000) for _ in range(12))]
        )
        fare = choice(
            [
                None,
                Decimal(0),
                Decimal("-7.25"),
                *(Decimal(randint(1, 9000)) / 100,) * 4,
            ]
        )
        keys = (
            2**60 + row_id,
            skewed_key(30),
            skewed_key(12),
            skewed_key(9),
            skewed_key(9),
        )
        categories = (choice(CITIES), choice(KINDS), choice(PAY_METHODS), choice(CODES))
        measures = (
            duration_s,
            random_double(-1, 9),
            random_double(0, 40),
            fare,
            choice([None, 0, 6, *range(1, 6)]),
        )
        return (*keys, *categories, started_at, started_at + delay, *measures)

    def make_reading(row_id: int) -> tuple:
        sensor_values = (
            random_double(0, 100),
            random_double(30, 42),
            random_double(-5, 15),
            random_double(0, 900),
        )
        return (
            2**60 + row_id,
            skewed_key(10) or 99,
            random_timestamp(),
            *sensor_values,
            choice(["locked", "", None]),
        )

    def make_rider(row_id: int) -> tuple:
        contact = (
            choice(NAMES),
            choice(EMAILS),
            choice(["+9 (99) 12-3", "n/a", "١", None]),
        )
        free_text = (choice(BIRTH_DATES), choice(HEIGHTS), choice(PASS_NUMBERS))
        account = (
            choice(CITIES),
            choice(TARIFFS),
            random_double(-5, 50),
            choice([date(2022, 1, 1), None]),
        )
        return (row_id, *contact, *free_text, *account)

    def make_kiosk_line() -> str:
        fields = [choice([f"K{randint(1, 60)}"] * 9 + [""]), *map(choice, KIOSK_FIELDS)]
        edge_case_lines = [
            "",
            " ",
            "ticket;started;station;minutes;fare;remark",
            ";".join(fields[:5]),
        ]
        return choice([";".join(fields)] * 20 + edge_case_lines)

    def make_event(row_id: int) -> tuple:
        event_name = choice(
            ["open", "map", "scan", "unlock", "finish"] * 3 + ["Open", "help", None]
        )
        return (row_id, skewed_key(4), random_timestamp(), event_name, choice(PAYLOADS))

    def make_review(row_id: int) -> tuple:
        ids = (row_id, choice([None, 2**60 + randint(0, 30)]))
        lang = choice(["en", "ru", "", "NULL", "a/b", "01", None])
        return (
            *ids,
            random_timestamp(),
            lang,
            choice(BODIES),
            choice(TOPICS),
            choice(SCORES),
        )

    def make_poll_answer() -> tuple:
        question = choice(
            ["purpose", "frequency", "helmet", "recommend", "wish", "Wish"]
        )
        return (
            randint(1, 50),
            question,
            choice(["yes", "no", "", None]),
            random_timestamp(),
        )

    def make_weather_report(row_id: int) -> tuple:
        keys = (row_id, choice(CITIES) or "Dryville", random_timestamp().date())
        return (*keys, random_double(-5, 25), random_double(0, 2), random_double(0, 9))

    def make_rider_update(row_id: int) -> tuple:
        return (
            row_id,
            skewed_key(70) or 99,
            random_timestamp(),
            choice(CITIES),
            choice(TARIFFS),
            random_double(-5, 50),
        )

    def make_station(row_id: int) -> tuple:
        district = choice(["Port", "unknown", "", None])
        return (
            row_id,
            f"S{row_id}",
            "Square",
            choice(CITIES) or "",
            district,
            None,
            NAN,
            None,
        )

    return {
        "rides": with_duplicates([make_ride(i) for i in range(500)]),
        "telemetry": [make_reading(i) for i in range(400)],
        "riders": [make_rider(i) for i in range(1, 90) if i % 7],
        "rider_updates": with_duplicates([make_rider_update(i) for i in range(80)]),
        "reviews": [make_review(i) for i in range(70)],
        "poll_answers": with_duplicates([make_poll_answer() for _ in range(120)]),
        "export_lines": [(i, f"{i // 50}.csv", make_kiosk_line()) for i in range(300)],
        "app_log": with_duplicates([make_event(i) for i in range(500)]),
        "stations": [make_station(i) for i in (1, 2, 3, 4, 5, 6, 20)],
        "weather": [make_weather_report(i) for i in range(90)],
        "promos": [
            (i, code, "spring", choice(CITIES), 5) for i, code in enumerate(VOUCHERS)
        ],
        "orders": [
            (
                i,
                skewed_key(12),
                "F",
                random_double(1, 900),
                choice([random_timestamp(), None]),
                "",
            )
            for i in range(150)
        ],
        "lineitem": [(randint(100, 200), *[None] * 10) for _ in range(80)],
        "customer": [
            (i, "Firm", skewed_key(4), random_double(-9, 9), choice(TARIFFS))
            for i in range(1, 11)
        ],
        "supplier": [
            (i, None, skewed_key(4), random_double(-9, 9)) for i in range(1, 6)
        ],
        "nation": [(i, f"NATION_{i}", 0) for i in range(1, 4)],
    }
