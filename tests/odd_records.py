"""Small input tables generated from edge-case values. All patients and notes are synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from wardlens.sources.schemas import STAY_FEATURES, STAY_FLAGS, VITALS

STOP_WORDS = ["the", "and", "of", "s", "no"]
WORDS = [
    *STOP_WORDS,
    "The",
    "NO",
    "pulse",
    "Pulse",
    "urine",
    "respiratory",
    "café",
    "café",
    "x",
    "7",
    "90/52",
    "a_b",
    "Боль",
    "疼痛",
    "𠮷",
    "𠮷𠮷",
    "ﬂow",
    "m²",
    "it's",
    '"quoted"',
    "back\\slash",
    "a,b",
    "ΜΕ",
    "🙂",
    *(f"word{i}" for i in range(30)),
]
SEPARATORS = [" ", " ", ". ", "\n", "\r\n", "\r", "\xa0"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "NA",
    "n/a",
    "null",
    "the and of",
    " padded\t",
    "ends in a backslash\\",
    "#first",
]
CATEGORIES = [
    *["Discharge summary"] * 3,
    "discharge summary",
    " Discharge summary ",
    "Nursing",
    "ECG",
    "",
    None,
]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
FLAGS = [1, 1, 1, 1, 1, 1, 0, 0, 0, 0, None, 2]
LABELS = [0, 0, 0, 0, 0, 1, 1, 1, 1, 1, None, -1]
# Daylight saving time starts this morning in the test time zone: clocks skip from 02:00 to 03:00.
START_TIME = datetime(2205, 3, 10, 1, 30)
LARGE_ID = 2**40


def tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_time():
        offset = timedelta(
            hours=choice([0, 0.5, 1, 1, 2, 24, 25, 48, 900]),
            microseconds=choice([0, 0, 0, 1, -1, 500_000]),
        )
        return choice([START_TIME + offset] * 9 + [None])

    def random_value():
        return choice(
            [float(rng.randint(60, 70))] * 6
            + [rng.uniform(0, 200), -0.0, 0.0, 9999.0, choice(MISSING_VALUES)]
        )

    def random_text():
        words = "".join(
            choice(WORDS) + choice(SEPARATORS) for _ in range(rng.randint(1, 25))
        )
        return choice([words] * 4 + [choice(EDGE_CASE_TEXTS)])

    def skewed_id(n):
        """Sample a foreign key from n IDs. The first gets about a third of the draws, and some keys are orphans."""
        return LARGE_ID + choice([0, rng.randrange(n), rng.randrange(n + 3)])

    def nullable(x):
        return choice([x] * 9 + [None])

    def make_stay(i):
        label = choice(LABELS)
        row = {
            f: rng.randint(0, 1) if f in STAY_FLAGS else float(rng.randint(1, 9))
            for f in STAY_FEATURES
        }
        row.update(
            adult_icu=1,
            admtype_newborn=0,
            sodium=0.1,
            lactate=float(rng.randint(0, 4) + (label == 1)),
        )
        row.update(
            bun=choice([30.0, 45.0, 60.0]),
            sysbp_mean=choice([0.0, -5.0, 80.0, 90.0, 100.0, 120.0]),
        )
        if rng.random() < 0.15:
            row[choice(["age", "lactate", "sysbp_mean", "wbc"])] = choice(
                MISSING_VALUES
            )
        if rng.random() < 0.03:
            row["eth_white"] = None
        return {
            "icustay_id": LARGE_ID + i if i % 9 else -i,
            "train": choice(FLAGS),
            "mort_icu": label,
            **row,
        }

    item_ids = [*VITALS, *VITALS, *VITALS, 7, -3, None]
    icd_codes = [
        "4019",
        "401",
        "4059",
        "406",
        "0401",
        "V10",
        "v10",
        "V10 ",
        "40",
        "",
        None,
    ]
    dates = [None, datetime(1905, 12, 31), datetime(2150, 1, 1), datetime(2207, 6, 1)]
    strings = [None, "", "A", "a", "A "]
    readings = [
        (nullable(skewed_id(50)), choice(item_ids), random_time(), random_value())
        for _ in range(1200)
    ]
    non_vital_readings = [
        (5, 7, None, 1.0),
        (5, 7, None, 1.0),
        (6, 7, None, 1.0),
        (6, -3, None, 1.0),
    ]
    return {
        "stop_words": [(word,) for word in STOP_WORDS],
        "patients": [
            (LARGE_ID + i, choice(["M", "F", None]), choice(dates), choice(dates))
            for i in range(20)
        ],
        "admissions": [
            (
                LARGE_ID + i,
                skewed_id(20),
                random_time(),
                random_time(),
                *rng.choices(strings, k=6),
            )
            for i in range(30)
        ],
        "icustays": [
            (
                LARGE_ID + i,
                skewed_id(20),
                skewed_id(30),
                "unit",
                random_time(),
                random_time(),
            )
            for i in range(40)
        ],
        "diagnoses_icd": [
            (
                i,
                skewed_id(20),
                skewed_id(30),
                choice([1, 1, 2, None]),
                choice(icd_codes),
            )
            for i in range(90)
        ],
        "d_icd_diagnoses": [
            (i, code, nullable("short"), f'"long", {i}')
            for i, code in enumerate(icd_codes[:6])
        ],
        "noteevents": [
            (
                i,
                skewed_id(20),
                nullable(skewed_id(30)),
                random_time(),
                random_time(),
                choice(CATEGORIES),
                random_text(),
            )
            for i in range(150)
        ],
        "chartevents": [
            (
                i,
                skewed_id(20),
                nullable(skewed_id(30)),
                nullable(skewed_id(40)),
                choice(item_ids),
                random_time(),
                random_time(),
                random_value(),
                choice(strings),
            )
            for i in range(1200)
        ],
        "adult_icu": [make_stay(i) for i in range(160)],
        "adult_notes": [
            (
                i,
                nullable(skewed_id(160) + 1),
                choice(FLAGS),
                choice(LABELS),
                random_text(),
            )
            for i in range(200)
        ],
        "hypertension_patients": [
            (LARGE_ID + i, choice(FLAGS), choice(LABELS)) for i in range(50)
        ]
        + [(-1, 1, 1)],
        "hypertension_charts": readings + readings[:60] + non_vital_readings,
    }
