"""Small test tables covering edge cases. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_PAIR_FIELDS = {"user_id": _TEXT, "business_id": _TEXT}
_LINE_FIELDS = {"line_id": _LONG, "file_name": _TEXT, "line": _TEXT}
SCHEMAS = {
    "reviews": {
        "review_id": _TEXT,
        **_PAIR_FIELDS,
        "stars": pa.float64(),
        "useful": _LONG,
        "text": _TEXT,
        "reviewed_at": _INSTANT,
        "received_at": _INSTANT,
    },
    "businesses": {"business_id": _TEXT, "name": _TEXT, "city": _TEXT, "state": _TEXT},
    "interactions": _PAIR_FIELDS,
    "ratings": {"rating_id": _LONG, **_PAIR_FIELDS, "stars": pa.float64()},
    "score_requests": {"request_id": _LONG, **_PAIR_FIELDS},
    "watched_sets": {"set_id": _LONG, "business_ids": pa.list_(_TEXT)},
    "pair_requests": {"pair_id": _LONG, "kind": _TEXT, "id_1": _TEXT, "id_2": _TEXT},
    **{
        f"{name}_lines": _LINE_FIELDS
        for name in ("review", "business", "interaction", "rating", "request")
    },
}

# IDs that differ only in case, whitespace or Unicode normalization, or that sort differently as
# numbers or in UTF-16. They are used for both users and businesses.
EDGE_CASE_IDS = [
    "",
    "a",
    "A",
    "a ",
    "10",
    "2",
    "é",
    "é",
    "～",
    "\U0001f600",
    "it's",
    '"q"',
]
USERS = [*EDGE_CASE_IDS, *[f"u{i}" for i in range(28)]]
BUSINESSES = [*EDGE_CASE_IDS, *[f"b{i}" for i in range(16)]]
STARS = [1.0, 2.0, 3.0, 4.0, 5.0] * 5 + [
    4.5,
    0.0,
    10.0,
    None,
    float("nan"),
    float("inf"),
]


def _generate_pairs(rng: random.Random) -> list[tuple]:
    repeated_users = [user for user in USERS for _ in range(rng.randint(1, 14))]
    pairs = [(user, rng.choice(BUSINESSES)) for user in repeated_users]
    pairs += [(user, "hot") for user in USERS]
    pairs += [("hot", business) for business in BUSINESSES]
    pairs += [("hot", f"unvisited{i}") for i in range(8)]
    pairs += [
        (f"ring{user}", f"target{business}")
        for user in range(4)
        for business in range(9)
    ]
    pairs += [
        (f"bot{user}", f"target{business}")
        for user in range(13)
        for business in range(5)
    ]
    pairs += [
        (user, f"twin{business}")
        for business in range(8)
        for user in ("hot", "u1", f"only{business}")
    ]
    pairs += [
        (f"walker{business + offset}", f"row{business}")
        for business in range(9)
        for offset in range(3)
    ]
    pairs += [(None, "b1"), ("u1", None), (None, None)]
    pairs += rng.sample(pairs, 30)
    rng.shuffle(pairs)
    return pairs


def _stars(rng: random.Random, user: str | None, business: str | None) -> float | None:
    is_bot = user is not None and user.startswith("bot")
    return 1.0 + int(business[-1]) if is_bot else rng.choice(STARS)


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(2**33 + 3 * i, *row) for i, row in enumerate(rows)]


def _files(
    rng: random.Random, lines: list[str], headers: tuple[str, ...] = ()
) -> list[tuple]:
    lines = rng.sample(lines, len(lines))
    lines_by_file = [lines[::2], lines[1::2]]
    for file_lines, header in zip(lines_by_file, headers):
        file_lines.insert(0, header)
        file_lines.insert(len(file_lines) // 2, header)
    rows = [
        (f"file{i}", line)
        for i, file_lines in enumerate(lines_by_file)
        for line in file_lines
    ]
    return rng.sample(_add_row_ids(rows), len(rows))


def _generate_csv_lines(
    rng: random.Random, rows: list[tuple], header: str
) -> list[tuple]:
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]
    lines += ["", "u1", "u1;b1;4", "u2,b2, 4 ,more,fields"]
    lines += ['u3,b3,"4"', "u4,b4,+.45e1", "u5,b5,1e999"]
    return _files(rng, lines, (header, header.upper()))


def _generate_json_lines(
    rng: random.Random, rows: list[tuple], table_name: str
) -> list[tuple]:
    records = [dict(zip(SCHEMAS[table_name], row)) for row in rows]
    lines = [
        json.dumps(record, default=str, ensure_ascii=rng.random() < 0.5)
        for record in records
    ]
    lines = [line.replace("NaN", '"n/a"').replace("Infinity", '"4"') for line in lines]
    return _files(
        rng, [*lines, "", "null", "[]", "{}", lines[0][:-5], f"  {lines[1]} "]
    )


def generate_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    cutoff = datetime(2024, 10, 1, tzinfo=timezone.utc)
    timestamps = [
        cutoff + timedelta(days=days) for days in (-400, -31, -30, -1e-9, 0, 40)
    ]
    reviews = [
        (
            f"r{rng.randrange(400)}",
            *pair,
            _stars(rng, *pair),
            rng.choice([None, -1, 0, 1, 2**40]),
            rng.choice([None, "", "fine", 'café\n"olé"', "\U0001f600" * 12]),
            rng.choice([None, *timestamps]),
            rng.choice(timestamps),
        )
        for pair in _generate_pairs(rng)
    ]
    listed_business_ids = [
        *BUSINESSES[2:],
        *BUSINESSES[5:20],
        "hot",
        "hot",
        "never",
        None,
    ]
    states = ["AZ"] * 6 + ["az", "", None]
    businesses = [
        (business_id, "Shop", None, rng.choice(states))
        for business_id in listed_business_ids
    ]
    businesses += [(f"target{i}", "Shop", "Town", "") for i in range(9)]
    ratings = [(*pair, _stars(rng, *pair)) for pair in _generate_pairs(rng)]
    user_ids = [*USERS, "hot", "bot1", "bot2", "ring0", "only1", "stranger", None]
    business_ids = [
        *BUSINESSES,
        "hot",
        "target1",
        "target7",
        "twin1",
        "twin2",
        "unvisited1",
        "new",
        None,
    ]
    requests = [(rng.choice(user_ids), rng.choice(business_ids)) for _ in range(200)]
    requests += [rating[:2] for rating in ratings[:150]] + requests[:10]
    watched_sets = [
        None,
        [],
        [None],
        ["hot"],
        ["hot"],
        ["hot", "hot", None],
        BUSINESSES,
    ]
    watched_sets += [rng.choices(business_ids, k=rng.randint(1, 3)) for _ in range(60)]
    pair_requests = [
        (kind, rng.choice(ids[-9:]), rng.choice(ids))
        for kind, ids in (
            ("user", user_ids),
            ("business", business_ids),
            ("User", user_ids),
        )
        for _ in range(150)
    ]
    return {
        "reviews": reviews,
        "businesses": businesses,
        "interactions": _generate_pairs(rng),
        "ratings": rng.sample(_add_row_ids(ratings), len(ratings)),
        "score_requests": _add_row_ids(requests),
        "watched_sets": _add_row_ids([(members,) for members in watched_sets]),
        "pair_requests": _add_row_ids(pair_requests),
        "review_lines": _generate_json_lines(rng, reviews, "reviews"),
        "business_lines": _generate_json_lines(rng, businesses, "businesses"),
        "interaction_lines": _generate_csv_lines(
            rng, _generate_pairs(rng), "user_id,business_id"
        ),
        "rating_lines": _generate_csv_lines(
            rng, ratings, "user_id, business_id, stars"
        ),
        "request_lines": _generate_csv_lines(rng, requests, "user_id, business_id"),
    }


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)
