"""Small input tables covering edge cases: nulls, duplicates, ties, extreme IDs and hot keys.

All data, including the malformed texts and request bodies, is synthetic.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

HOT_USER = HOT_ITEM = 1
USERS = [*range(1, 31), -1, -10, 2**40, 2**63 - 1, -(2**63)]
ITEMS = [*range(1, 41), 100, -7, -70, 2**33, 2**63 - 1, -(2**63)]
UNKNOWN_ID = 999_999
UNRATED_ITEM = 777

_STOP_WORDS = ["the", "and", "of"]
_TOPICS = [
    ["orbit", "comet", "rocket", "lunar", "x_ray", "3d"],
    ["garlic", "crème", "soufflé", "ﬁg", "basil", "stew"],
    ["ΟΔΟΣ", "İzmir", "Москва", "東京", "𝒜𝒜", "ｚｚ"],
]
_NOISE = [
    *_STOP_WORDS,
    "new",
    "a",
    "it's",
    "cafe\u0301",
    "<b>bold</b>",
    "🙂🙂",
    "re-use",
]
_SEPARATORS = [" ", "  ", "\t", "\n", "\u00a0", ", "]
_START = datetime(2022, 10, 25)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(0)
    responses = _make_response_log(rng)
    requests = _make_hybrid_requests(rng)
    tables = {
        "interactions": _make_interactions(rng)
        + _make_follow_up_interactions(responses, rng),
        "catalog_items": _make_catalog_items(rng),
        "catalog_updates": _add_duplicates(_make_catalog_updates(rng), rng),
        "stop_words": [(word,) for word in _STOP_WORDS],
        "user_factors": _make_factors(USERS, rng)
        + [(2, "Archived", _random_vector(rng))],
        "item_factors": _make_factors([*ITEMS, 888], rng),
        "hybrid_requests": _add_duplicates(requests, rng),
        "routed_requests": _add_duplicates(_make_routed_requests(rng), rng),
        "request_bodies": _add_duplicates(_make_request_bodies(requests), rng),
        "response_log": _add_duplicates(responses, rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: Random) -> datetime:
    hours = 6 * rng.randrange(260)
    seconds = rng.choice([0, 0, -1, 30])
    return _START + timedelta(hours=hours, seconds=seconds)


def _add_duplicates(rows: list[tuple], rng: Random) -> list[tuple]:
    """Duplicate a few rows and add skew by repeating one to fill about a third of the table."""
    return rows + rng.sample(rows, 5) + [rows[3]] * (len(rows) // 2)


def _make_interactions(rng: Random) -> list[tuple]:
    rows = [
        (
            rng.choice([HOT_USER, *rng.sample(USERS, 2)]),
            rng.choice([HOT_ITEM, *rng.sample(ITEMS, 2)]),
            rng.choice([1, 2, 3, 4, 4, 5, 5, 5, None, 0, 99, -1]),
            None if rng.random() < 0.05 else _random_timestamp(rng),
        )
        for _ in range(1100)
    ]
    return [
        *rows,
        *rows[:40],
        *((3, item, 4, _random_timestamp(rng)) for item in ITEMS),
        (None, None, None, None),
        (None, UNRATED_ITEM, 5, _START),
        (4, None, 5, None),
        (5, 5, 2, datetime(1969, 12, 31, 23, 59, 59)),
        (6, 6, 2, datetime(2023, 1, 1)),
        (6, 6, 5, datetime(2023, 1, 1)),
        (50, 2, 5, None),
        (51, 59, 5, datetime(2022, 12, 1)),
        (52, 3, None, _START),
    ]


def _make_follow_up_interactions(responses: list[tuple], rng: Random) -> list[tuple]:
    """Generate interactions with served items at and around the 24-hour attribution window bounds."""
    delays = [
        timedelta(seconds=seconds) for seconds in (-1, 0, 1, 7200, 86_400, 86_401)
    ]
    return [
        (user, item, rng.choice([None, 5]), served_at + delay)
        for _, served_at, user, _, _, _, served_items in responses
        for item in (served_items or [])[:2]
        for delay in rng.sample(delays, rng.randrange(3))
    ]


def _random_text(rng: Random, topic: int) -> str:
    words = rng.choices(_TOPICS[topic % 3], k=rng.randint(2, 9)) + rng.sample(_NOISE, 2)
    return "".join(word + rng.choice(_SEPARATORS) for word in words)


def _make_catalog_items(rng: Random) -> list[tuple]:
    texts = {
        item: _random_text(rng, item)
        for item in [*ITEMS, UNRATED_ITEM]
        if item not in (39, 40)
    }
    texts |= {2: None, 3: "", 4: "The AND of", 5: texts[8].upper(), 6: texts[6] * 500}
    texts |= dict.fromkeys(range(9, 23), texts[9])
    titles = [None, "The Orbit", "Basil Stew", "x"]
    return [(item, rng.choice(titles), text, "a|b") for item, text in texts.items()]


def _make_catalog_updates(rng: Random) -> list[tuple]:
    return [
        (
            update_id,
            _START + timedelta(days=20 * rng.randrange(4)),
            rng.choice(
                [HOT_ITEM, HOT_ITEM, None, 2, 39, UNRATED_ITEM, *range(500, 506)]
            ),
            rng.choice([None, " Title "]),
            rng.choice(
                [
                    None,
                    "",
                    "quux the",
                    *(_random_text(rng, t) + "quux" for t in range(6)),
                ]
            ),
            None,
        )
        for update_id in range(40)
    ]


def _random_vector(rng: Random) -> list[float]:
    return [rng.gauss(0.4, 0.7) for _ in range(10)]


def _make_factors(ids: list[int], rng: Random) -> list[tuple]:
    rows = []
    for stage, missing_ids in (("Production", ids[3::5]), ("Staging", ids[2::6])):
        overrides = {2: [0.0] * 10} | dict.fromkeys(range(10, 23), _random_vector(rng))
        known_ids = [key for key in ids if key not in missing_ids]
        rows += [
            (key, stage, overrides.get(key, _random_vector(rng))) for key in known_ids
        ]
    return rows


def _make_hybrid_requests(rng: Random) -> list[tuple]:
    edge_case_histories = [
        None,
        [],
        [None],
        [UNKNOWN_ID],
        [2, 3],
        [7, 7, 8, None],
        ITEMS * 30,
    ]
    return [
        (
            request_id,
            _random_timestamp(rng),
            rng.choice(
                [HOT_USER, HOT_USER, None, UNKNOWN_ID, 3, 50, *rng.sample(USERS, 2)]
            ),
            rng.choice(
                [
                    *edge_case_histories,
                    *(rng.sample(ITEMS, n) for n in (1, 2, 3, 5, 12)),
                ]
            ),
            rng.choice([None, None, 1, 3, 12, 1000, 2**31 - 1, 0, -1]),
        )
        for request_id in range(-5, 115)
    ]


def _make_routed_requests(rng: Random) -> list[tuple]:
    return [
        (
            request_id,
            _random_timestamp(rng),
            rng.choice([HOT_USER, None, UNKNOWN_ID, *rng.sample(USERS, 3)]),
            rng.choice([None, 1, 5, 1000, 0, -1]),
            rng.choice([None, True, False]),
        )
        for request_id in range(60)
    ]


def _make_request_bodies(requests: list[tuple]) -> list[tuple]:
    bodies = [None, "", "{'user_id': 1}", '{"user_id": 1']
    for _, _, user, history, k in requests:
        bodies.append(
            json.dumps({"user_id": user, "history": history} | ({"k": k} if k else {}))
        )
    return [(request_id, _START, body) for request_id, body in enumerate(bodies)]


def _make_response_log(rng: Random) -> list[tuple]:
    edge_case_item_lists = [None, [], [None], [None, 5, 5], [HOT_ITEM]]
    edge_case_latencies = [None, math.nan, math.inf, -math.inf, 0.0, 20.0]
    return [
        (
            response_id,
            rng.choice(
                [
                    _START + timedelta(seconds=response_id),
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                ]
            ),
            rng.choice([HOT_USER, HOT_USER, None, *rng.sample(USERS, 3)]),
            rng.choice(["Production", "Production", "Staging", "production"]),
            rng.choice([200, 200, 200, 200, 200, 422, 500, 503]),
            rng.choice(
                [*edge_case_latencies, *(rng.expovariate(0.02) for _ in range(9))]
            ),
            rng.choice(
                [*edge_case_item_lists, *(rng.sample(ITEMS, 4) for _ in range(7))]
            ),
        )
        for response_id in range(240)
    ]
