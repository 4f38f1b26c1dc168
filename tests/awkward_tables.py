"""Small edge-case datasets for every table, covering ties, boundary timestamps, nulls, empty strings and duplicates.

All values are synthetic, including the emails, passwords and malformed messages.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchtrail.sources import schemas
from tests.support import parse_timestamp

USERS = ["shared"] * 8 + ["", " ", "U1", "ü:2", *(f"u{number}" for number in range(12))]
ERASED_USERS = [
    "u1",
    "u1",
    "u3",
    "u7",
    "ü:2",
    " ",
    "",
    None,
    "unknown",
    'u2", "searchType',
]
TITLES = [
    "alpha",
    "alphas",
    "beta",
    "Beta",
    "gamma ray",
    "a",
    "ab",
    'o\'neil, "jr"',
    "ночь 🌙",
    "ｚ",
]
TITLES += ["long " * 80 + "end"]
EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "null",
    "NaN",
    " Alpha\t",
    "ALPHA",
    "gamma \v\n ray",
    "gamma\xa0ray",
    "a\r\nb",
    "x\\",
    "#1",
]
TYPOS = [
    "alpah",
    "alpa",
    "lpha",
    "bet",
    "b",
    "ba",
    "ночь 🌚",
    "🌙",
    "long " * 40 + "lung " + "long " * 39 + "end",
]
KEYWORDS = TITLES * 3 + EDGE_CASE_TEXT + TYPOS
TYPES = ["movie", "tv", "person"] * 4 + [None, "", "TV", "box set"]
CATEGORIES = ["Drama", "Comedy", "Horror", "unknown", "", None]
LOCATIONS = ["Aby", "Bo, Cé", "Dun", "dun", "", None]
MONTHS = ["2024-09", "2024-10", "2024-12", "2025-01"]
# Export and batch cutoffs, month and year boundaries, and Sydney's daylight saving time gap.
BASE_TIMES = [
    *(
        "2024-09-01 00:00",
        "2024-09-02 05:30",
        "2024-09-30 23:30",
        "2024-10-01 02:30",
        "2024-10-06 02:00",
    ),
    *(
        "2024-10-07 11:30",
        "2024-11-01 02:30",
        "2024-11-30 23:30",
        "2024-12-01 02:30",
        "2024-12-20 17:30",
    ),
    "2024-12-31 23:30",
]
MICROSECOND = timedelta(microseconds=1)
OFFSETS = [
    timedelta(minutes=minutes) + MICROSECOND * micros
    for minutes in (0, 1, 5, 30, 60)
    for micros in (-1, 0, 0, 1)
]
LAGS = [
    *OFFSETS,
    timedelta(hours=-7),
    timedelta(hours=24),
    timedelta(days=2),
    timedelta(days=35),
]


def write_tables(data_dir: str, tables: dict[str, list[tuple]]) -> None:
    for name, schema in schemas.TABLE_SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), f"{data_dir}/{name}.parquet"
        )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    events = _random_events(rng)
    documents = [_random_document(rng, f"d{number}", events) for number in range(150)]
    return {
        "search_log": events,
        "lake_rows": [
            _random_lake_row(rng, event) for event in rng.choices(events, k=500)
        ],
        "search_history": documents,
        "search_changes": rng.choices(
            [_random_change(rng, number, events) for number in range(300)], k=350
        ),
        "topic_messages": [
            (offset, _random_time(rng), _random_payload(rng, rng.choice(events)))
            for offset in range(200)
        ],
        "search_responses": [_random_response(rng, number) for number in range(400)],
        "delete_requests": [
            (n, _random_time(rng), rng.choice(USERS), rng.choice([None, 0, 1, 9]))
            for n in range(60)
        ],
        "accounts": [
            _random_account(rng, userid, documents)
            for userid in sorted(set(USERS) - {"u3"})
        ],
        "signups": [
            _random_signup(rng, seq) for seq in rng.sample(range(-50, 500), 150)
        ],
        **_random_lookup_tables(rng),
        "erasure_requests": [
            (number, _random_time(rng), userid)
            for number, userid in enumerate(ERASED_USERS)
        ],
    }


def _random_time(rng: random.Random) -> datetime:
    return parse_timestamp(rng.choice(BASE_TIMES)) + rng.choice(OFFSETS)


def _random_events(rng: random.Random) -> list[tuple]:
    searches = [
        (rng.choice(USERS), _random_time(rng), rng.choice(KEYWORDS), rng.choice(TYPES))
        for _ in range(500)
    ]
    for userid, interval_seconds in (("u1", 2), ("u2", 3), ("u4", 3.2)):
        start = parse_timestamp("2024-09-30 23:59:30")
        searches += [
            (
                userid,
                start + timedelta(seconds=interval_seconds * n),
                f"burst {n}",
                "tv",
            )
            for n in range(24)
        ]
    events_by_key = {
        (userid, created_at, created_at + rng.choice(LAGS)): rest
        for userid, created_at, *rest in searches + rng.choices(searches, k=80)
    }
    return [(*key, *rest) for key, rest in events_by_key.items()]


def _random_time_string(rng: random.Random, timestamp: datetime) -> str | None:
    valid = [
        str(timestamp),
        f"{timestamp.isoformat()}Z",
        f"{timestamp - timedelta(hours=3, minutes=30)}-03:30",
    ]
    invalid = [
        None,
        "",
        "NaT",
        "2024-09-31 10:00:00",
        "2024-09-01",
        f" {timestamp}",
        f"{timestamp}\n",
        "2024-09-01 24:00:00",
    ]
    return rng.choice(valid * 12 + invalid)


def _random_lake_row(rng: random.Random, event: tuple) -> tuple:
    userid, created_at, ingested_at, keyword, searchtype = event
    fields = (
        userid,
        _random_time_string(rng, created_at),
        _random_time_string(rng, ingested_at),
        keyword,
        searchtype,
    )
    fields = rng.choice(
        [fields] * 20
        + [(None,) * 5, (None, *fields[1:]), (*fields[:3], searchtype, keyword)]
    )
    return (
        *fields,
        f"{ingested_at:%Y-%m}",
        f"{ingested_at:%Y%m%d}{rng.choice(['', '', '_full_load'])}.csv",
    )


def _random_document(
    rng: random.Random, document_id: str, events: list[tuple]
) -> tuple:
    userid, created_at, _, keyword, searchtype = rng.choice(events)
    content_id = rng.randrange(3)
    title = rng.choice(["Title", "Title", " ", ""])
    fields = [userid, content_id, "/p.jpg", title, searchtype, keyword, created_at]
    return (document_id, *(None if rng.random() < 0.08 else field for field in fields))


def _random_change(rng: random.Random, change_id: int, events: list[tuple]) -> tuple:
    document_id = None if rng.random() < 0.05 else f"d{rng.randrange(100, 200)}"
    document = _random_document(rng, document_id, events)
    committed_at = (document[-1] or _random_time(rng)).replace(microsecond=0)
    operation = rng.choice(
        ["insert", "insert", "update", "replace", "delete", "INSERT", "drop"]
    )
    return (
        change_id,
        committed_at,
        operation,
        document_id,
        rng.choice([document] * 6 + [None, None, (None,) * 8]),
    )


def _random_payload(rng: random.Random, event: tuple) -> bytes | None:
    userid, created_at, _, keyword, searchtype = event
    message = {
        "userId": userid,
        "searchType": searchtype,
        "keyword": keyword,
        "createdAt": _random_time_string(rng, created_at),
    }
    field = rng.choice(list(message))
    wrong_type = {**message, field: rng.choice([None, 7, True, ["x"], {"a": 1}])}
    wrong_case = {
        name.upper() if name == field else name: value
        for name, value in message.items()
    }
    value = rng.choice(
        [message] * 6
        + [wrong_type, wrong_type, wrong_case, {**message, "extra": message}, [message]]
    )
    payload = json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    ).encode()
    return rng.choice(
        [payload] * 30
        + [
            None,
            b"",
            b" ",
            b"null",
            b"7",
            payload[:-1],
            payload + b"]",
            payload * 2,
            b"\xff" + payload,
        ]
    )


def _random_response(rng: random.Random, request_id: int) -> tuple:
    def random_hit() -> tuple | None:
        fields = (
            rng.choice([value, value, value, "", None])
            for value in ("Title", "Name", "/poster", "/profile")
        )
        return None if rng.random() < 0.1 else (rng.choice([None, 0, 1, 2, 3]), *fields)

    results = (
        None if rng.random() < 0.1 else [random_hit() for _ in range(rng.randrange(4))]
    )
    searchtype = rng.choice(TYPES) or ""
    query = rng.choice(KEYWORDS) or ""
    return (
        request_id,
        _random_time(rng),
        rng.choice(USERS[:10]),
        searchtype,
        query,
        results,
    )


def _random_account(rng: random.Random, userid: str, documents: list[tuple]) -> tuple:
    entries = [
        None,
        (0, None, " ", "tv", " ", None),
        *(document[2:] for document in rng.choices(documents, k=4)),
    ]
    username = rng.choice([None, "", "n1", "N1", "Ünal", "ünal"])
    email = rng.choice([None, "", "e1@x.test", "E1@x.test"])
    return (
        userid,
        username,
        email,
        "made-up-hash",
        None,
        entries if userid == "" else rng.choice([None, [], entries]),
    )


def _random_signup(rng: random.Random, seq: int) -> tuple:
    invalid_emails = [
        None,
        "",
        "a@b",
        "a@b.",
        "a@.b",
        "a@b.c\n",
        "a\u00a0@b.c",
        "a@b@c.d",
        "\ufeffa@b.c",
        "n1",
    ]
    email = rng.choice(
        [f"e{number}@x.test" for number in range(70)]
        + ["a@..b", "a@b.."]
        + invalid_emails
    )
    password = rng.choice(
        ["made-up-secret"] * 12 + [None, "", "12345", "🌙🌙🌙", "🌙🌙a"]
    )
    return (
        seq,
        email,
        password,
        rng.choice(
            [None, "", *["wanted"] * 20, *(f"n{number}" for number in range(90))]
        ),
    )


def _random_lookup_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_rows(pool_size: int, *column_choices: list) -> list[tuple]:
        return rng.choices(
            [
                tuple(map(rng.choice, (*column_choices, MONTHS)))
                for _ in range(pool_size)
            ],
            k=pool_size * 2,
        )

    timezones = [
        "A (UTC+8)",
        "B (UTC-3:30)",
        "C (UTC-0:45)",
        "D (UTC+12)",
        "(UTC+1) E",
        "local",
        "",
        None,
    ]
    plans = ["Starter", "Ultra", "Ultra", "", None]
    ages = [None, -3, 0, 1, 29, 30, 119, 120]
    users = [*sorted(set(USERS) - {"u5"}), "idle", None]
    return {
        "keyword_map": random_rows(70, TITLES * 3 + [None, "", "ALPHA"], CATEGORIES),
        "region_map": random_rows(
            30, LOCATIONS, ["North", "South", "", None], timezones
        ),
        "user_map": random_rows(
            90,
            users,
            ["Ann", "", None],
            ages,
            ["F", "M", "", None],
            LOCATIONS,
            plans,
            [date(2023, 1, 31), None],
        ),
    }
