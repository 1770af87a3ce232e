"""Input tables of edge-case rows. All text is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import random

from seriescast.operators.csv_lines import HISTORY_CSV, LEDGER_CSV
from tests.builders import (
    NAN,
    body,
    make_forecast,
    make_files,
    with_ingest_seq,
    make_locations,
    make_reading,
    make_response,
    make_series,
    make_temperatures,
)

NAMES = [
    "A",
    "a",
    " A ",
    "NA",
    "#1",
    'Mast "B", north',
    "back\\slash",
    "Caf\u00e9",
    "Cafe\u0301",
    "\U0001f326",
    "",
]
LABELS = [
    "Fair",
    "fair",
    "Fair ",
    "Hail, heavy",
    "\uff21",
    "\U0001f327",
    "Unknown",
    None,
]
CODES = {3: "Grey", 5: "Never sent", 96: "Hail, heavy"}


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "locations": [
            *make_locations(*NAMES, "never fetched"),
            {"location": "lost", "latitude": NAN, "longitude": 0.0},
        ],
        "weather_codes": [
            {"code": code, "label": label} for code, label in CODES.items()
        ],
        "api_responses": _make_responses(rng),
        "observations": _make_observations(rng),
        "forecast_ledger": _make_ledger(rng),
        "history_files": _make_history_files(),
        "ledger_files": _make_ledger_files(),
    }


def _random_nullable_float(
    rng: random.Random, missing_rate: float = 0.03
) -> float | None:
    return (
        rng.choice([None, NAN])
        if rng.random() < missing_rate
        else round(rng.uniform(-5, 25), rng.choice([1, 3]))
    )


def _make_observations(rng: random.Random) -> list[dict]:
    rows = [
        make_reading(
            location,
            rng.randrange(n_days),
            _random_nullable_float(rng),
            rng.choice(["00:00:00", "06:00:00", "23:59:59"]),
            humidity_pct=_random_nullable_float(rng),
            conditions=rng.choice(LABELS),
        )
        for location, n_days in zip(NAMES, [30, 30, 30, 61, 62, 120, 402, 30, 9, 12, 1])
        for _ in range(n_days + 40)
    ]
    rows += (
        make_series("stuck", [0.1] * 20 + [9.0])
        + make_series("blank", [None] * 15)
        + make_series("gone", make_temperatures(14), 100)
    )
    rng.shuffle(rows)
    return with_ingest_seq(rows)


def _make_ledger(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(300):
        target_day = rng.randrange(-2, 45)
        temperatures = [
            _random_nullable_float(rng, missing_rate)
            for missing_rate in (0.1, 0.5, 0.5)
        ]
        location = rng.choice([*NAMES, "blank", "old name"])
        rows.append(
            make_forecast(
                location,
                target_day,
                *temperatures,
                made=target_day - rng.choice([1, 1, 2]),
            )
        )
    return [
        *rows,
        *rows[:20],
        make_forecast("A", 900, 1.0),
        make_forecast("a", 5, 2.675, 0.0, 2.68),
    ]


def _make_responses(rng: random.Random) -> list[dict]:
    bodies = [
        *(
            body(temperature, code)
            for temperature in (None, "n/a", "7", -3)
            for code in (3.0, 96, 4, 2.5, None, "3")
        ),
        body(lows=[None, 1.0, "x", 2.0], highs=[1.0]),
        body(lows=[]),
        body(highs=None),
        body(without="weather_code"),
        body(without="daily"),
        body()[:-1],
        body() + "x",
        f"[{body()}]",
        "",
        None,
    ]
    rows = [
        make_response(
            response_id,
            rng.choice([*NAMES, "retired"]),
            rng.choice([3, 4, 5, 6, 29, 30, 31, 410]),
            rng.choice(["00:00:00", "06:00:00", "06:00:00.5", "23:59:59.999999"]),
            status=rng.choice([200] * 20 + [204, 304, 400, 599, 600, None]),
            body=rng.choice(bodies),
        )
        for response_id in range(250)
    ]
    return rows + rows[::9]


def _make_history_files() -> list[dict]:
    line = "2023-05-01,06:00:00,A,1.5,NA,nan,--,,1e2,inf,Fair"
    existing_date_line = line.replace("2023-05-01", "2024-01-02")
    lines = [
        line,
        "",
        line,
        HISTORY_CSV.header,
        line + ",more",
        "<<<<<<< ours",
        existing_date_line,
    ]
    return make_files(
        "\r\n".join([HISTORY_CSV.header, *lines, ""]),
        '\ufefflocation,date,temperature_c,date\n"Mast ""B"", north",2023-05-02,-1,x\nNA,2023-02-30,1,x\n"cut,2023',
        "date,location,temperature_c\n2023-05-03, A ,1\n2023-05-03, A ,2\n2023-05-03,,1\n03/05/2023,A,1\n",
        "when,where\n2023-05-01,A\n",
        HISTORY_CSV.header,
        "",
    )


def _make_ledger_files() -> list[dict]:
    lines = [
        f"A,2024-01-{day:02d},2024-01-{day + 1:02d},1.0,{'2.0,1.0' if day % 2 else ','}"
        for day in range(1, 28)
    ]
    return make_files(
        "\n".join(
            [LEDGER_CSV.header, *lines, "A,2024-01-01 00:00:01,2024-01-02,1.0,,"]
        ),
        f",{LEDGER_CSV.header}\n0,A,2024-01-02 00:00:00,2024-01-03 00:00:00,5,6,1\n"
        "1,NA,2023-01-01,2023-01-02,NA,nan,\n",
        "",
    )
