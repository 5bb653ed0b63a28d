"""A small synthetic test dataset of edge cases that the table schemas allow.

It covers nulls, duplicates, a hot user, a hot movie, a heavily duplicated row, 64-bit boundary ids,
bad timestamps, visually identical genres and deliberately malformed lines.
"""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

USERS = [-(2**63), -1, 0, 2**63 - 1, *range(10, 50)]
MOVIES = [-(2**63), -7, 0, 2**63 - 1, *range(100, 126)]
GENRES = [None, "", "Drama", "drama", "Drama ", "A|B", "B|A", "Café", "Café"]
TITLES = [None, "", ' "Quoted" ', "Tab\tand \\ slash", "映画 🎞", "Long " * 500]
TIMES = [
    None,
    0,
    -43201,
    -43200,
    2**31 + 5,
    1613563199,
    1613563200,
    1541300400,
    1483228800,
]

RATING_LINES = [
    "",
    "   ",
    "user::movie::stars::time",
    "1,100,4,1600000000",
    "1::100::4",
    "1::100::4::1600000000::",
    "1:::100::4::1600000000",
    "::100::4::1600000000",
    "+1::100::4::1600000000",
    "\t1::100::4::1600000000",
    "1234567890123456789::100::4::1600000000",
    "123456789012345678::100::4::1600000000",
    "1::１００::4::1600000000",
    "1::100::NaN::1600000000",
    "1::100::3.7::1600000000",
    "1::100::0::1600000000",
    "1::100::5.5::1600000000",
    "1::100::45::1600000000",
    "1::100::4.::1600000000",
    "1::100::.5::1600000000",
    "1::100::4e0::1600000000",
    "1::100::4.50000000000000000000001::1600000000",
    "1::100::4::1600000000000",
    "1::100::4::1600000000.5",
    "1::100::4::1600000000 ",
    "1::100::4::",
    " 007 :: 0100 :: 00.500 :: -0 ",
    "1::100::5.00::-999999999",
]
MOVIE_LINES = [
    "",
    "101",
    "102::Short",
    "103::A:::B",
    "104::A::B::C",
    ' 105 ::"Quoted" \\ \t::Drama ',
    "x::Bad::Drama",
    "::No id::Drama",
    "100::Twice::Drama",
    "100::Twice::Drama",
    "100::Again::Café",
]


def write_edge_case_tables(folder: Path) -> None:
    """Write every job input table to the folder as Parquet."""
    rng = random.Random(7)
    history = [_random_rating(rng) for _ in range(700)]
    history += [(10, 100, 4.0, 1600000000)] * 250 + history[:30]
    rng.shuffle(history)
    lines = [
        "::".join(map(str, _random_rating(rng))) for _ in range(600)
    ] + RATING_LINES * 2
    lines += ["11::100::4::1600000000"] * 60
    catalogue = [
        f"{m}::Film {m}::{rng.choice(GENRES[1:])}" for m in range(106, 124)
    ] + MOVIE_LINES

    midnight = datetime(2023, 11, 5, tzinfo=timezone.utc)
    arrival_times = [
        midnight + timedelta(hours=h, microseconds=-m)
        for h in (0, 2, 24)
        for m in (0, 1)
    ]
    ratings = (
        [_random_rating(rng, fresh=True) for _ in range(150)]
        + history[:40]
        + history[:10]
    )
    events = [
        (i, *rating, rng.choice(arrival_times)) for i, rating in enumerate(ratings)
    ]
    events += events[:25] + events[3:4] * 60
    requests = [_random_rating(rng, fresh=True) for _ in range(150)]

    rating_columns = "user_id:int64 movie_id:int64 rating:double rated_at:int64"
    tables = {
        "ratings": (rating_columns, history),
        "movies": (
            "movie_id:int64 title:string genres:string",
            [(m, rng.choice(TITLES), rng.choice(GENRES)) for m in MOVIES[:-3]]
            + [(900, "Never rated", "Unheard of"), (901, None, None)],
        ),
        "test_ratings": (f"row_no:int64 {rating_columns}", _random_rating_batch(rng)),
        "validation_ratings": (
            f"row_no:int64 {rating_columns}",
            _random_rating_batch(rng),
        ),
        "rating_feed": (f"event_id:int64 {rating_columns} received_at:instant", events),
        "score_requests": (
            "request_id:int64 user_id:int64 movie_id:int64 asked_for:int64",
            [
                (i, u if i % 7 else None, m, t)
                for i, (u, m, _, t) in enumerate(requests)
            ],
        ),
        "rating_lines": ("line_no:int64 line:string", list(enumerate(lines))),
        "movie_lines": ("line_no:int64 line:string", list(enumerate(catalogue))),
        "holdout_index": (
            "line_no:int64",
            [(n,) for n in [3, 3, 3, 600, -5, *range(0, 900, 11)]],
        ),
        "lineitem": (
            "l_orderkey:int64 l_partkey:int64 l_suppkey:int64 l_extendedprice:double"
            " l_returnflag:string l_shipdate:timestamp[us]",
            [_random_order_line(rng) for _ in range(300)] * 2,
        ),
    }
    for name, (columns, rows) in tables.items():
        schema = pa.schema(_field(*column.split(":")) for column in columns.split())
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )


def _field(name: str, data_type: str) -> pa.Field:
    return pa.field(
        name, pa.timestamp("us", "UTC") if data_type == "instant" else data_type
    )


def _random_rating(rng: random.Random, fresh: bool = False) -> tuple:
    """Generate a rating. With `fresh`, its user, movie or week may be unseen in the history."""
    user_id = rng.choice([10] * 20 + USERS + [77, 78] * fresh)
    movie_id = rng.choice([100] * 15 + MOVIES + [900, 901, 902] * fresh)
    rating = min(max(rng.randint(3, 7) + user_id % 3 + movie_id % 5 - 2, 1), 10) / 2
    rated_at = rng.choice(
        TIMES + list(range(1450000000, 1710000000, 20000000)) + [10**9] * fresh
    )
    return user_id, movie_id, None if rng.random() < 0.04 else rating, rated_at


def _random_rating_batch(rng: random.Random) -> list[tuple]:
    ratings = [_random_rating(rng, fresh=True) for _ in range(160)]
    return [(3 * i - 20, *rating) for i, rating in enumerate(ratings + ratings[:10])]


def _random_order_line(rng: random.Random) -> tuple:
    edge_case_prices = [None, float("nan"), float("inf"), float("-inf"), -5.0]
    price = (
        rng.choice(edge_case_prices)
        if rng.random() < 0.1
        else round(rng.uniform(900, 99000), 2)
    )
    ship_dates = [
        None,
        datetime(1969, 12, 31, 11, 59, 59, 999999),
        datetime(1969, 12, 31, 12),
        datetime(2018, 11, 4, 0, 30),
        datetime(2021, 2, 17, 11, 59, 59),
        datetime(2021, 2, 17, 12),
    ]
    part = rng.choice([None, *range(20)])
    supplier = rng.choice([None, *range(5)])
    return (
        1,
        part,
        supplier,
        price,
        rng.choice([None, "", "A", "a", "A "]),
        rng.choice(ship_dates),
    )
