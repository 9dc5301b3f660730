"""Edge-case test data for a small company.

All data is synthetic, including the corrupted text and malformed JSON. It is deliberately skewed:
one employee and one group of duplicates each account for a third of the activities, and one id
accounts for a third of each delivery.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from movemerit.policy import VALID_MODES

IDS = [f"{n:03d}" for n in range(90)] + ["", " 007", "7", "é1", "😀", "￮", "x" * 33]
UNKNOWN_IDS = [None, "nobody", "007 "]
SPORTS = ["Running", "Escalade", "Équitation", "Voile"]
SPORT_LABELS = [
    *SPORTS,
    *SPORTS,
    None,
    "",
    "Runing",
    " RUNNING ",
    "Equitation",
    "Voilé🙂",
    "s" * 65,
]
MODES = [
    *VALID_MODES,
    *VALID_MODES[:2] * 3,
    None,
    "",
    "marche/runing",
    "Velo/Trotinette/Autres",
]
UNITS = ["Big", "Big", "Big", "big", "Small", "", None]
NAMES = ["Ana", "ana ", "ANA", "Éli", "éli", "", " ", 'O"Neil, \\']
TEXTS = [
    None,
    "",
    " ",
    '"',
    'a "b", c\\',
    "two\nlines",
    "cr\r\nlf\r",
    "\\N",
    "null",
    "🙂" * 900,
]
ADDRESSES = [
    *(f"{number} rue Haute, 3400{number % 3} Ville" for number in range(1, 25)),
    "",
    "---",
    "a::b",
    "x",
    "é34000 _34001 340012 34002",
    "BP 12345,\n34000 Ville",
    "long " * 150,
]
MISSPELLED_ADDRESSES = [
    "1 RUE HAUTE 34001 ville",
    "2 rue Hute, 34002 Ville",
    "31 rue Haute, 34000 Ville",
    "xy",
]
SALARIES = [
    None,
    "0",
    "-5",
    "0.10",
    "0.30",
    "0.50",
    "41250.50",
    "41250.55",
    "99999999.99",
]
DATES = [
    None,
    date(2000, 2, 29),
    date(2001, 2, 28),
    date(2001, 3, 1),
    date(2026, 2, 28),
    date(2026, 3, 1),
    date(2027, 2, 28),
    date(2028, 2, 29),
    date(1500, 1, 1),
]
DATE_TEXTS = [
    None,
    "",
    "2020-03-31",
    "31/03/2020",
    "2026-02-28 23:59:59",
    "01/03/2026",
    "2021-02-29",
    "31/04/2020",
    "2020-3-1",
    "2020-03-31 24:00:00",
    "2020-03-31\n",
    " 2020-03-31",
]
SALARY_TEXTS = [
    None,
    "",
    "0.00",
    "-1",
    "1.",
    "1.234",
    "1e3",
    "12\n",
    " 12",
    "١٢",
    "123456789",
]
TIMESTAMPS = [
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 12, 31, 23, 45),
    datetime(2025, 2, 28, 2),
    datetime(2025, 3, 31, 2, 30),
    datetime(2025, 10, 26, 2, 15),
    datetime(2026, 2, 28, 2),
]
RUN_IDS = [
    "20260101020000",
    "20250401020000",
    "manual_20250409",
    "007",
    "7",
    "a/b=c d%",
]
CHECK = {
    "name": 'a "b" é',
    "value": 3_000_000_000,
    "status": "OK",
    "weight": 5,
    "detail": "",
}
DETAILS = [
    None,
    "",
    "null",
    "[1]",
    "{'checks': [{}]}",
    '{"checks": [{"name": "cut',
    '{"checks": [{}]} and more',
    '{"checks": [{}]}} and more',
    '{"checks": [{}]}, {"checks": []}',
    *map(
        json.dumps,
        [
            {},
            {"checks": [CHECK, CHECK, {}], "ge_summary": {"total": 13, "passed": 12}},
            {
                "checks": [],
                "dq_checks": [CHECK],
                "ge_summary": {"total": "13", "passed": 1.5},
            },
            {"checks": "none", "dq_checks": [{"name": None}], "ge_summary": [13]},
            {"Checks": [CHECK], "ge_summary": {"total": True, "Passed": 3}},
            {"checks": None, "dq_checks": {"name": "x"}, "ge_summary": {"total": None}},
        ],
    ),
]


def generate_edge_case_tables(seed):
    """Generate rows for every table, keyed by table name."""
    chance = random.Random(seed)
    generators = (
        _generate_employee_tables,
        _generate_delivery_tables,
        _generate_activity_tables,
        _generate_location_tables,
        _generate_history_tables,
    )
    return {
        name: rows for generate in generators for name, rows in generate(chance).items()
    }


def _random_amount(chance):
    text = chance.choice([*SALARIES, *[f"{chance.randrange(10**7) / 100:.2f}"] * 6])
    return text and Decimal(text)


def _address(chance):
    return chance.choice([*ADDRESSES, *MISSPELLED_ADDRESSES, None, *ADDRESSES[:1] * 15])


def _generate_employee_tables(chance):
    choice = chance.choice
    return {
        "employees": [
            {
                "employee_id": employee_id,
                "last_name": choice(NAMES),
                "first_name": choice(NAMES),
                "birth_date": choice(DATES),
                "hire_date": choice(DATES),
                "address": _address(chance),
                "contract_type": choice(["CDI", "CDI", None]),
                "business_unit": choice(UNITS),
                "gross_salary": _random_amount(chance),
                "transport_mode": choice(MODES),
            }
            for employee_id in IDS
        ],
        "employee_sports": [
            {
                "employee_id": employee_id,
                "declared_sport": (
                    "Voile" if employee_id == "007" else choice(SPORT_LABELS)
                ),
            }
            for employee_id in IDS[5:] + UNKNOWN_IDS[1:]
        ],
        "privacy_requests": [
            {
                "employee_id": choice(IDS[:20] + IDS[-7:] + UNKNOWN_IDS),
                "request_kind": choice(
                    ["access", "rectify", "rectify", "erase", "Erase"]
                ),
                "requested_at": choice(TIMESTAMPS[:2]),
                "new_address": _address(chance),
                "new_transport_mode": choice(MODES),
                "new_gross_salary": _random_amount(chance),
            }
            for _ in range(80)
        ],
    }


def _generate_delivery_tables(chance):
    choice = chance.choice

    def random_key_fields():
        employee_id = (
            "007"
            if chance.random() < 1 / 3
            else choice([*IDS[6:], *UNKNOWN_IDS, "new"])
        )
        return {
            "source_file": choice(["B.xlsx", "a.xlsx", "é#1.xlsx"]),
            "id_salarie": employee_id,
        }

    return {
        "hr_rows": [
            {
                **random_key_fields(),
                "nom": choice([*NAMES * 3, None, "🙂" * 128, "n" * 129]),
                "prenom": choice([*NAMES * 3, None]),
                "date_naissance": choice(DATE_TEXTS),
                "date_embauche": choice(DATE_TEXTS),
                "adresse": _address(chance),
                "type_contrat": choice([*["CDI"] * 12, None, "c" * 16, "c" * 17]),
                "bu": choice([*UNITS * 3, "u" * 65]),
                "salaire_brut": choice(
                    [*SALARY_TEXTS, *["00041250.5", "0.01", "99999999.99"] * 12]
                ),
                "moyen_deplacement": choice([*MODES, "m" * 65]),
            }
            for _ in range(900)
        ],
        "sport_rows": [
            {**random_key_fields(), "pratique_sport": choice(SPORT_LABELS)}
            for _ in range(900)
        ],
    }


def _generate_activity_tables(chance):
    choice = chance.choice
    boundary_values = [None, 0, -1, 2**31 - 1, -(2**31)]

    def generate_activity(index):
        start = choice(TIMESTAMPS) + timedelta(minutes=15 * chance.randrange(-60, 60))
        start += timedelta(microseconds=choice([0, 0, 0, 1, 600_000]))
        duration = choice([None, -0.5, -60, 0, 0.7, *[900, 1800] * 3])
        duration = 3e9 if index == 2 else 40_000 if index % 97 == 0 else duration
        return {
            "activity_id": index * 3_000_000_007 - 10**10,
            "employee_id": (
                "007" if index % 2 else choice(IDS[:25] + IDS[-7:] + UNKNOWN_IDS)
            ),
            "start_date": start,
            "end_date": (
                None if duration is None else start + timedelta(seconds=duration)
            ),
            "sport_type": choice(SPORT_LABELS),
            "distance_m": choice(
                [*boundary_values, 49, 50, 250, 350, 1200, 3000, 200_000, 200_001]
            ),
            "elapsed_seconds": choice(
                [*boundary_values, None, 59, 600, 600, 3599, 3600, 86_400, 86_401]
            ),
            "comment_text": choice(TEXTS),
            "loaded_at": start
            + timedelta(days=choice([-1, 0, 7, 90]), microseconds=choice([0, 1])),
        }

    rows = [generate_activity(index) for index in range(1100)]
    rows += chance.choices(rows, k=50) + [rows[4]] * 550
    chance.shuffle(rows)
    null_speeds = dict.fromkeys(("min_speed", "usual_speed", "max_speed"))
    return {
        "activities": rows,
        "sport_catalog": [
            {"sport_type": "Running"},
            {"sport_type": "Escalade", "has_distance": False, **null_speeds},
            {"sport_type": "Équitation", "min_speed": None, "usual_speed": 0.25},
            {"sport_type": "Voile", "usual_speed": 0.0, "lead_in": 'Cap "sur" \\'},
        ],
    }


def _generate_location_tables(chance):
    def random_coords():
        # One degree of latitude is 111.195 km, so several of these are at or near a distance limit.
        km = chance.choice(
            [0, 0.25, 0.35, 0.45, 3, 9.99, 15, 15.004, 15.006, 20, 25, 25.01, 60]
        )
        bad_coords = [
            [None, 3.9],
            [math.nan, 3.9],
            [43.5, math.inf],
            [-43.5657, -176.0999],
            [0.0, 0.0],
        ]
        return chance.choice([*[[43.5657 + km / 111.19493, 3.9001]] * 20, *bad_coords])

    cache_keys = [
        f"{provider}::{address}"
        for provider in ("primary", "fallback")
        for address in ADDRESSES
    ]
    return {
        "geocode_cache": [
            {
                "cache_key": key,
                "coords": chance.choice([*[random_coords()] * 9, None, [], [1.0] * 3]),
            }
            for key in [
                *chance.sample(cache_keys[1:], 42),
                "no separator",
                "::",
                "Primary::x",
            ]
        ],
        "gazetteer": [
            {"address": ADDRESSES[0]},
            *(
                dict(
                    zip(
                        ("address", "lat", "lon"),
                        (address, *random_coords()),
                        strict=True,
                    )
                )
                for address in ADDRESSES[1:3] + ADDRESSES[7:]
            ),
        ],
    }


def _generate_history_tables(chance):
    choice = chance.choice
    flags = [True, True, False, None]
    three_years_ago = datetime(2023, 2, 28, 2)
    return {
        "rewards": [
            {
                "run_id": run_id,
                "employee_id": employee_id,
                "nb_activities": choice([None, 0, 15, 15, 2**31 - 1]),
                "eligible_prime": choice(flags),
                "prime_amount": choice(
                    [None, *map(Decimal, ("0", "0", "0.50", "-3", "2500.25"))]
                ),
                "eligible_wellness": choice(flags),
                "wellness_days": choice([None, 5, 5, 5]),
                "reward_category": choice(
                    [None, "", "Aucun avantage", "Aucun avantage"]
                ),
                "geo_alert_prime": choice(flags),
                "row_hash": choice([None, "a", "a"]),
                "created_at": choice(TIMESTAMPS[:3]),
            }
            for run_id in RUN_IDS
            for employee_id in chance.sample(IDS + UNKNOWN_IDS[1:], 85)
        ],
        "run_log": [
            {
                "run_id": run_id,
                "run_date": three_years_ago
                + timedelta(hours=23 * chance.randint(-40, 40)),
                "status": choice([None, "SUCCESS", "SUCCESS", "success", "FAILURE"]),
                "dq_score": choice([None, 79, 80, 100]),
                "n_employees": choice([None, None, 0, 100, 110, 111, 90, 2**31 - 1]),
                "total_cost_eur": choice(
                    [None, Decimal("9999999999.99"), Decimal("0.10")]
                ),
                "duration_seconds": choice([None, Decimal("12.30")]),
                "details_json": choice(DETAILS),
            }
            for run_id in [*chance.sample(RUN_IDS, 4), *(f"r{n}" for n in range(70))]
        ],
    }
