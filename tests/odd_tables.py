"""Generate a small synthetic test dataset with edge cases for every input table.

The data is skewed: one movie has a third of the ratings, one user rates nearly every movie, and a third of the
movies share one metadata document. IDs include negative values, zero and the 64-bit limits.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

LARGEST_ID = 2**63 - 1
MOVIE_IDS = [-7, 0, *range(1, 58), 2**32 + 1, LARGEST_ID]
USER_IDS = [-LARGEST_ID - 1, 0, *range(1, 330), 2**32 + 1, LARGEST_ID]
FETCHED_AT = datetime(2024, 10, 1, tzinfo=UTC)
YEAR_2023 = 1672531200
YEAR_2024 = 1704067200
YEAR_2025 = 1735689600

_GENRES = ["Action", "Drama", "Comedy", "Music", "Épopée", "action", ""]
_PEOPLE = [f"Person {letter}" for letter in "ABCDEFGHIJKLMN"] + [
    "O'Neil ${x}",
    "Ærø \\ 名",
    "😀",
]
_WORDS = "ship ships storm harbour Captain the a of don't naïve x2go gold island map crew mutiny whale reef".split()
_EDGE_CASE_TITLES = [
    None,
    "",
    " \t\u00a0",
    "(1999)",
    "Twice (1999) (2001)",
    "(2001) First",
    "Padded (1984)\u00a0\t",
    "Five (19999)",
    "Range (2007-2013)",
    "Old (1887)",
    "Far (2031)",
    "Soon (2028)",
    "Digits (\u0661\u0669\u0669\u0669)",
    'Say "hi", \\ (2000)\n',
    "Nil (0000)",
]
_GENRE_TEXTS = [
    None,
    "",
    "(no genres listed)",
    " (no genres listed)",
    "A||B",
    " sci-fi |SciFi|Drama",
    "Kids|children",
    "fairy tale",
    "Heist|heist",
    "War|Action|Adventure",
    "ÉPOUVANTE\u2003",
    "noir|IMAX",
]
_CREW_JOBS = [
    ("Director", "Directing"),
    ("Producer", None),
    ("Story", "Writing"),
    ("Music Composer", "Sound"),
    (None, "Sound"),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for every input table, keyed by table name."""
    rng = random.Random(7)
    genre_preferences = [*_GENRES, None, "Unheard of"]
    return {
        "ratings": _make_ratings(rng),
        "movies": _make_movies(rng),
        "movie_tags": [
            (1, 1, 'a "b",\nc ', 5),
            (1, 1, 'a "b",\nc ', 5),
            (None, None, None, None),
            (2, 3, "", 0),
        ],
        "search_hits": _make_search_hits(),
        "movie_details": _make_fetches(rng),
        "enrich_progress": [
            (movie_id, FETCHED_AT) for movie_id in [1, 1, 6, 9, 999, LARGEST_ID]
        ],
        "signups": [
            (
                user_id,
                rng.choices(genre_preferences, k=user_id % 24) if user_id else None,
            )
            for user_id in range(120)
        ],
        "new_movies": [
            (
                1,
                "Same id",
                "Storm ships!",
                ["Drama", None, "Drama"],
                _PEOPLE[:7],
                ["Nobody"],
                1700,
                9.5,
                900,
                "['a']",
            ),
            (-1, None, None, None, None, None, None, None, None, None),
            (
                -2,
                "Blank",
                " ",
                [],
                [None, "Nobody", *_PEOPLE[3:]],
                [],
                0,
                0.0,
                0,
                "nan",
            ),
            (
                -3,
                "Long",
                " ".join(rng.choices(_WORDS, k=3000)),
                ["Music"],
                [],
                _PEOPLE[:2],
                2030,
                None,
                -5,
                "['cut",
            ),
        ],
        "model_scores": _make_scores(rng),
        "genre_aliases": [
            ("kids", "Family"),
            ("fairy tale", "kids"),
            ("Heist", "Crime"),
            ("noir", None),
            ("épouvante", "Horror"),
        ],
        "lexicon": [
            ("the", None, True),
            ("don't", None, True),
            ("ships", "ship", False),
            ("gold", None, False),
        ],
    }


def _make_ratings(rng: random.Random) -> list[tuple]:
    def sample_skewed_id(ids: list[int], n_hot_keys: int) -> int:
        return rng.choice(rng.choice([ids[:n_hot_keys], ids]))

    pairs = [(user_id, 1) for user_id in USER_IDS] * 2 + [
        (1, movie_id) for movie_id in MOVIE_IDS[2:]
    ]
    pairs += [
        (sample_skewed_id(USER_IDS, 40), sample_skewed_id(MOVIE_IDS, 8))
        for _ in range(1400)
    ]
    timestamps = [YEAR_2024] * 3 + [
        0,
        -86401,
        YEAR_2025,
        *range(YEAR_2023, YEAR_2025, 4_000_003),
    ]
    rows = [
        (
            *pair,
            min(5.0, rng.randint(3, 8) / 2 + pair[1] % 3 * 0.75),
            rng.choice(timestamps),
        )
        for pair in pairs
    ]
    invalid_values = [
        (None, 1),
        (nan, 1),
        (5.5, 1),
        (0.25, None),
        (4.0, None),
        (4.0, YEAR_2025 + 1),
        (4.0, LARGEST_ID),
    ]
    rows += [(*rng.choice(pairs), *values) for values in invalid_values * 3]
    rows += [
        (None, 1, 3.0, 1),
        (None, None, 3.0, None),
        (None, None, 3.0, 1),
        (5, None, 3.0, 1),
    ]
    rng.shuffle(rows)
    return [
        (line_no, *row)
        for line_no, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def _make_movies(rng: random.Random) -> list[tuple]:
    titles = {
        movie_id: f"Movie {index} ({1990 + index % 9})"
        for index, movie_id in enumerate(MOVIE_IDS)
        if movie_id != 57
    }
    titles |= dict(enumerate(_EDGE_CASE_TITLES, start=35))
    return [
        (movie_id, title, rng.choice(_GENRE_TEXTS))
        for movie_id, title in titles.items()
    ]


def _make_search_hits() -> list[tuple]:
    hits = [
        (movie_id, 2, 1000 if index % 3 == 2 else index, f"Hit {index}")
        for index, movie_id in enumerate(MOVIE_IDS)
    ]
    return (
        hits[:7]
        + hits[8:]
        + hits[:2]
        + [(1, 9, 3, "Later"), (2, 1, 4, None), (999, 1, 5, "Unlisted")]
    )


def _make_document(rng: random.Random) -> str:
    cast = rng.choices(_PEOPLE, k=rng.choice([0, 2, 6, 12]))
    jobs = rng.choices(_CREW_JOBS, k=rng.choice([0, 4, 30]))
    return json.dumps(
        {
            "overview": rng.choice("   \u00a0").join(
                rng.choices(_WORDS, k=rng.randint(0, 9))
            ),
            "runtime": rng.choice([None, 0, 90, 90, 121]),
            "vote_average": rng.choice([None, 0, 7, 6.5, 8.125]),
            "vote_count": rng.choice([None, -3, 10, 2**40]),
            "budget": 0,
            "revenue": rng.choice([0, 2**35]),
            "genres": [
                {"id": len(name), "name": name}
                for name in rng.choices(_GENRES, k=rng.randint(0, 4))
            ],
            "credits": {
                "cast": [{"id": 1, "name": name} for name in cast],
                "crew": [
                    {"name": rng.choice(_PEOPLE), "job": job, "department": dept}
                    for job, dept in jobs
                ],
            },
        }
    )


def _make_fetches(rng: random.Random) -> list[tuple]:
    payloads = {
        meta_id: _make_document(rng)
        for meta_id in [*range(len(MOVIE_IDS)), 1000]
        if meta_id != 31
    }
    # Deliberately corrupted and mistyped payloads.
    payloads |= {
        10: "{}",
        12: "[1]",
        13: "null",
        15: "<html>",
        16: payloads[16][:-1],
        18: payloads[18] + " trailing",
        19: "",
    }
    payloads |= {
        24: '{"genres": [{"id": 1}]}',
        25: '{"credits": {"crew": [{"job": "Director", "name": 5}]}}',
        27: ' {"unheard_of": null, "credits": {"crew": [{"job": "Producer"}, 7]}}\n',
        28: '{"overview": 5, "runtime": "9", "budget": 1.5, "vote_average": "7", "adult": 1, "genres": {}}',
        30: '{"overview": " ", "runtime": 4294967296, "budget": 1.5e7,'
        ' "spoken_languages": [{"name": "x"}], "credits": []}',
    }
    fetches = [
        (meta_id, FETCHED_AT, 200, payload) for meta_id, payload in payloads.items()
    ]
    retries = [
        (0, 500, _make_document(rng)),
        (1, 200, '{"cut'),
        (4, 200, _make_document(rng)),
        (6, 200, None),
        (9, None, None),
    ]
    retried_at = FETCHED_AT + timedelta(microseconds=1)
    return (
        fetches
        + fetches[:3]
        + [
            (meta_id, retried_at, status, payload)
            for meta_id, status, payload in retries
        ]
    )


def _make_scores(rng: random.Random) -> list[tuple]:
    def sample_score_values() -> tuple:
        return rng.choice(
            [None, nan, inf, -1.0, 0.0, 2.5, 2.5, rng.random()]
        ), rng.choice([None, nan, 3.25, 4.0])

    scores = [
        (user_id, model, movie_id, *sample_score_values())
        for user_id in [*USER_IDS[:14], LARGEST_ID, 5000]
        for model in ["collab", "content", "neural", "Collab"]
        for movie_id in rng.sample(MOVIE_IDS, rng.choice([0, 1, 12, len(MOVIE_IDS)]))
    ]
    return (
        scores
        + scores[:40]
        + [(5000, "untested", 1, 1.0, 1.0), (20, "broken", 1, -inf, inf)]
    )
