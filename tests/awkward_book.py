"""Generate a random, low-cardinality book with many ties, boundary values, nulls and duplicates.

Each large table is skewed, with a third of its rows on one hot key. All data is synthetic,
including the garbled comments.
"""

import random
from pathlib import Path

from closebook.sources.schemas import STATEMENT_BUCKETS
from tests.books import DAY, MIDNIGHT, days_ago, utc_datetime, trade, write_book

LOGINS = range(-1, 42)
GROUPS = [
    ("SI-usd", "USD"),
    ("CY-eur", "EUR"),
    ("si-eur", "EUR"),
    (" SI-padded", "usd"),
    ("SI-chf", "CHF"),
    ("CY-zar", "ZAR"),
    ("CY-Contest", "AN-OVERLONG-CURRENCY"),
    ("CY-none", None),
]
RATES = [("EUR", 1.0), ("USD", 1.25), ("ZAR", None), ("GBP", 0.8), ("UNUSED", 0.0)]
SYMBOLS = ["AAA", "AAA", "AAA", "BBB", "aaa", "AAA ", "", None, "AN.UNLISTED.LONG.ONE"]
AMOUNTS = [None, 0.0, 0.1, -0.1, 0.2, -0.3, 0.495, 1.005]
AMOUNTS += [-100.0, -124.994, -125.0, 250.0, 1000000.01]
CHARGES = [0.0] * 8 + [None, -0.1, 0.1, -0.2]
COMMENTS = [None, None, "", "wire", "wire", "wire", "IAC", "zodiac", "iac fee #1"]
COMMENTS += [
    "INT01",
    "INT01 ",
    "int002",
    "Balance From Bonus",
    "balance fixed",
    "fee #7",
]
COMMENTS += ["\tÚČET  12\r\n٣ %_ "]
DAYS_BACK = [0, 0, 0, 0, 1, 1, 2, 6, 7, 14, 29, 30, 90, 91, 200, -3]
SECONDS = [
    0,
    1,
    7199,
    7200,
    7200,
    7201,
    7205,
    7206,
    7260,
    7321,
    9000,
    10801,
    73800,
    73801,
    76200,
]


def write_edge_case_book(directory: Path, seed: int = 0) -> str:
    """Generate a book from `seed` and write it to `directory`."""
    return write_book(directory, **generate_edge_case_tables(seed))


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    return {
        "trades": [
            _random_ledger_row(rng, ticket, choice([1, 2, 3])) for ticket in range(2500)
        ]
        + [_random_copied_trade(rng, ticket) for ticket in range(3000, 3150)],
        "trade_changes": _with_duplicates(rng, _random_changes(rng)),
        "users": [_random_user(rng, login) for login in LOGINS[:-2]],
        "account_groups": GROUPS,
        "live_rates": RATES,
        "instruments": [
            ("AAA", "a"),
            ("AAA", "a"),
            ("BBB", "b"),
            ("BBB", None),
            (None, "c"),
        ]
        * 2,
        "rate_ticks": _with_duplicates(
            rng, [_random_tick(rng, tick_id) for tick_id in range(150)]
        ),
        "account_mappings": [
            (
                _random_login(rng),
                choice(["EUR", "EUR", "USD", "USD", "GBP", "CHF", "ZAR", None]),
                choice([None, "", "P1", *(f"p{i}" for i in range(25))]),
            )
            for _ in range(90)
        ],
        "account_history": _with_duplicates(
            rng, [_random_statement(rng) for _ in range(600)]
        ),
        "segment_history": [
            (
                days_ago(choice([0, 1, 2, 3, 7, 29, 30, 31])),
                *_random_segment(rng),
                *rng.sample(AMOUNTS, 2),
            )
            for _ in range(150)
        ],
    }


def _random_login(rng: random.Random) -> int:
    return 1 if rng.random() < 1 / 3 else rng.choice(LOGINS)


def _random_user(rng: random.Random, login: int) -> tuple:
    group_names = (
        ["SI-usd", "CY-eur"] * 3 + [name for name, _ in GROUPS] + [None, "CY-unknown"]
    )
    group = "SI-usd" if login == 1 else rng.choice(group_names)
    return (
        login,
        group,
        rng.choice([0, None, -1, 99, 1, login, login - 1, rng.choice(LOGINS)]),
    )


def _random_time(rng: random.Random, days_back: list[int] = DAYS_BACK) -> int:
    return MIDNIGHT - DAY * rng.choice(days_back) + rng.choice(SECONDS)


def _random_ledger_row(rng: random.Random, ticket: int, version: int) -> dict:
    choice, login = rng.choice, _random_login(rng)
    closing_time = choice([0, 0, 0, None, -1] + [_random_time(rng)] * 9)
    if login > 28:
        closing_time = _random_time(rng, [90, 200] if login % 3 == 0 else [91, 200])
    return {
        "ticket": ticket,
        "version": version,
        "login": login,
        "cmd": choice([0, 0, 0, 0, 1, 1, 1, 6, 6, 6, 6, 7, 2, 9, None]),
        "symbol": choice(SYMBOLS),
        "volume": choice([100, 100, 100, 5, 0, -3, None]),
        "profit": choice(AMOUNTS),
        "commission": choice(CHARGES),
        "storage": choice(CHARGES),
        "opening_time": choice([0, None] + [_random_time(rng)] * 12),
        "closing_time": closing_time,
        "record_time": _random_time(rng),
        "comment": choice(COMMENTS),
    }


def _random_copied_trade(rng: random.Random, ticket: int) -> dict:
    return trade(
        ticket,
        rng.choice(AMOUNTS),
        login=rng.randrange(12),
        cmd=rng.randrange(2),
        symbol=rng.choice(SYMBOLS),
        opening_time=MIDNIGHT - 600 + rng.randrange(20),
        closing_time=MIDNIGHT + rng.randrange(20),
    )


def _random_changes(rng: random.Random) -> list[dict]:
    versions = {
        (rng.randrange(2200, 2900), rng.choice([1, 1, 2, 3, 4, 6])) for _ in range(1400)
    }
    versions |= {(7, rng.randrange(1, 1000)) for _ in range(800)}
    rows = [
        _random_ledger_row(rng, ticket, version) for ticket, version in sorted(versions)
    ]
    for row in rows:
        row["is_deleted"] = rng.random() < 0.1
        row["arrived_at"] = utc_datetime(
            row["record_time"] + rng.choice([0, 300, 300.001, DAY])
        )
    return rows


def _random_tick(rng: random.Random, tick_id: int) -> tuple:
    currency = rng.choice(["USD", "USD", "EUR", "CHF", None])
    quoted_at = utc_datetime(
        _random_time(rng, [0, 1, 6, 7, 90]) + rng.choice([0, 0, 0.001, -0.5])
    )
    return (
        tick_id,
        currency,
        quoted_at,
        rng.choice([None, 0.0, -1.0, 0.5, 1.0, 1.1, 1.25, 2.0]),
    )


def _random_segment(rng: random.Random) -> tuple[str, str, str]:
    return (
        rng.choice(["SI", "CY"]),
        rng.choice(["IB", "RETAIL"]),
        rng.choice(["USD", "CHF"]),
    )


def _random_statement(rng: random.Random) -> dict:
    choice = rng.choice
    return dict.fromkeys(STATEMENT_BUCKETS, 0.0) | {
        "effective_date": days_ago(choice([-1, 0, 1, 1, 2, 3, 7, 8, 15, 16, 30, 31])),
        "login": _random_login(rng),
        "regulator": "SI",
        "ib_vs_retail": choice(["IB"] * 5 + [None]),
        "currency": choice(["USD"] * 5 + [None]),
        "deposits": choice([0.0, 0.0, 0.1, 0.1, None]),
        "equity": choice([None, 0.2, 0.3, 0.3, 100.005, -50.0]),
    }


def _with_duplicates(rng: random.Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 5)
    rng.shuffle(all_rows)
    return all_rows
