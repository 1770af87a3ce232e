"""Tests for fetching and ingesting API responses. All bodies are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import io
import json
from unittest import mock
from urllib.error import HTTPError

import pytest

from seriescast.operators.responses import (
    check_responses,
    readings,
    build_request_queries,
)
from seriescast.plans.ingest import ingest, ingest_strictly, land_responses
from seriescast.schemas import LOCATIONS, RESPONSES
from seriescast.sources import service
from seriescast.sources.inputs import read_input, standard_weather_codes
from tests.builders import (
    body,
    make_config_dfs,
    day,
    make_df,
    make_log_df,
    make_reading,
    make_response,
)
from tests.support import stop_at_commit, values

REJECTION_CASES = [
    ({}, None),
    ({"status": 304}, None),
    ({"status": 600}, None),
    (
        {"body": f"\n {json.dumps(json.loads(body()), indent=2, sort_keys=True)}\r\n"},
        None,
    ),
    ({"body": body(temperature=None, lows=[None])}, None),
    (
        {
            "body": body().replace(
                '"precipitation": 0.0', '"precipitation": 1, "precipitation": 2'
            )
        },
        None,
    ),
    ({"location": "a", "status": 500}, "unknown_location"),
    ({"status": None}, "http_error"),
    ({"status": 400, "body": None}, "http_error"),
    ({"status": 599}, "http_error"),
    *(
        ({"body": text}, "bad_json")
        for text in (
            None,
            "",
            "null",
            '"ok"',
            "<html>",
            "{",
            f"[{body()}]",
            body()[:-1],
        )
    ),
    *(
        ({"body": body() + suffix}, "bad_json")
        for suffix in ("x", "}", "{}", ",{}", "]}", ',"more":1')
    ),
    ({"body": body().replace('"', "'")}, "bad_json"),
    ({"body": body(temperature=float("nan"))}, "bad_json"),
    ({"body": body().replace('"weather_code": 3}', '"weather_code": 3,}')}, "bad_json"),
    *(
        ({"body": body(without=key)}, "missing_key")
        for key in ("current", "precipitation", "temperature_2m_max")
    ),
    *(
        ({"body": text}, "missing_key")
        for text in ("{}", '{"current": [1], "daily": "x"}')
    ),
    ({"body": body().replace('"daily"', '"Daily"')}, "missing_key"),
    *(
        ({"body": body(lows=lows)}, "empty_daily")
        for lows in ([], None, 4.0, "[4.0]", {"0": 4.0})
    ),
]


def make_responses_df(spark, *rows):
    return make_df(spark, RESPONSES, list(rows))


def test_assigns_first_matching_rejection_reason(spark):
    responses_df = make_responses_df(
        spark,
        *(
            make_response(i) | overrides
            for i, (overrides, _) in enumerate(REJECTION_CASES)
        ),
    )
    validated_df = check_responses(responses_df, make_config_dfs(spark, "A")[0])
    assert values(validated_df, "response_id", "reason") == list(
        enumerate(reason for _, reason in REJECTION_CASES)
    )


def test_non_numeric_json_values_become_null_without_affecting_other_fields(spark):
    cases = [
        (-3, 3.0),
        (1e2, 0),
        ("7.5", "3"),
        (True, True),
        ([1], 2.5),
        ({"c": 1}, 1e30),
        ("NaN", None),
        (0.1, 56),
    ]
    responses_df = make_responses_df(
        spark, *(make_response(i, body=body(*case)) for i, case in enumerate(cases))
    )
    readings_df = readings(
        check_responses(responses_df, make_config_dfs(spark, "A")[0]),
        standard_weather_codes(spark),
    )
    assert [
        row[1:]
        for row in values(readings_df, "response_id", "temperature_c", "conditions")
    ] == [
        (-3.0, "Overcast"),
        (100.0, "Clear sky"),
        *[(None, "Unknown")] * 5,
        (0.1, "Unknown"),
    ]
    assert set(
        values(readings_df, "feels_like_c", "humidity_pct", "day_min_c", "day_max_c")
    ) == {(9.0, 60.0, 4.0, 14.0)}


def test_value_with_duplicate_keys_is_null_and_response_is_accepted(spark):
    session = spark.newSession()
    duplicate_key_json = '{"a": 1, "a": 2}'
    bodies = [
        text.replace('"here"', duplicate_key_json)
        for text in (body(temperature="here"), body(lows=[4.0, "here"]))
    ]
    responses_df = make_responses_df(
        session, *(make_response(i, body=text) for i, text in enumerate(bodies))
    )
    validated_df = check_responses(responses_df, make_config_dfs(session, "A")[0])
    assert values(validated_df, "reason", "temperature_c", "day_min_c") == [
        (None, None, 4.0),
        (None, 10.5, 4.0),
    ]


def test_request_coordinates_avoid_scientific_notation(spark):
    locations_df = make_df(
        spark, LOCATIONS, [{"location": "A", "latitude": 0.00005, "longitude": -26.0}]
    )
    assert (
        build_request_queries(locations_df)
        .first()
        .query.startswith("latitude=0.00005&longitude=-26.0&current=")
    )


def test_appends_readings_in_sequence_and_preserves_rejected_bodies(spark, store):
    store.table("log").append(
        make_log_df(spark, [make_reading("A", 0, 1.0, ingest_seq=70)])
    )
    responses_df = make_responses_df(
        spark,
        make_response(9),
        make_response(5),
        make_response(5),
        make_response(6, body="<html>"),
    )
    log = ingest(store, responses_df, *make_config_dfs(spark, "A"))
    assert values(log.read(), "ingest_seq", "response_id") == [
        (70, None),
        (71, 5),
        (75, 9),
    ]
    rejected_df = store.table("rejected_responses").read()
    assert values(rejected_df, "response_id", "body", "reason") == [
        (6, "<html>", "bad_json")
    ]

    updated_log = ingest(
        store,
        make_responses_df(spark, make_response(7), make_response(9)),
        *make_config_dfs(spark, "A"),
    )
    assert values(updated_log.read(), "ingest_seq", "response_id")[-2:] == [
        (75, 9),
        (76, 7),
    ]


@pytest.mark.parametrize("table", ["log", "rejected_responses"])
def test_rerun_after_failure_is_idempotent(spark, store, table):
    inputs = make_responses_df(
        spark, make_response(1), make_response(2, status=500)
    ), *make_config_dfs(spark, "A")
    with stop_at_commit(table):
        ingest(store, *inputs)
    ingest(store, *inputs)
    ingest(store, *inputs)
    for name, response_id in {"log": 1, "rejected_responses": 2}.items():
        assert (
            values(store.table(name).read(), "response_id"),
            store.table(name).version,
        ) == ([(response_id,)], 1)


def test_quarantined_response_can_be_reprocessed_once_location_is_configured(
    spark, store
):
    assert (
        ingest(
            store,
            make_responses_df(spark, make_response(1, "B")),
            *make_config_dfs(spark, "A"),
        )
        .read()
        .count()
        == 0
    )
    quarantined_df = store.table("rejected_responses").read().drop("reason")
    assert values(
        ingest(store, quarantined_df, *make_config_dfs(spark, "B")).read(), "ingest_seq"
    ) == [(1,)]


def test_rerun_parses_only_new_responses(spark, store):
    initial_responses = [
        make_response(1),
        make_response(3, status=500),
        make_response(4, "retired"),
        make_response(5),
    ]
    ingest(
        store,
        make_responses_df(spark, *initial_responses),
        *make_config_dfs(spark, "A"),
    )
    with mock.patch(
        "seriescast.plans.ingest.check_responses", wraps=check_responses
    ) as check_spy:
        log = ingest(
            store,
            make_responses_df(
                spark, *initial_responses, make_response(2), make_response(6)
            ),
            *make_config_dfs(spark, "A"),
        )
    assert values(check_spy.call_args.args[0], "response_id") == [(2,), (6,)]
    assert values(log.read(), "response_id") == [(1,), (2,), (5,), (6,)]


def test_strict_mode_stops_at_first_failure_per_day(spark, store):
    first_day_responses = [
        make_response(4, at="01:00:00"),
        make_response(1, "retired"),
        make_response(2, status=500),
        make_response(3),
    ]
    summary_df = ingest_strictly(
        store,
        make_responses_df(spark, *first_day_responses, make_response(5, on=1)),
        *make_config_dfs(spark, "A"),
    )
    assert values(summary_df) == [
        (day(0), 3, 1, 1, 2, "A", "http_error"),
        (day(1), 1, 1, 0, None, None, None),
    ]
    assert values(store.table("log").read(), "response_id") == [(4,), (5,)]


def test_fetched_responses_get_new_ids_and_can_be_ingested(spark, store, tmp_path):
    landing_dir = str(tmp_path / "landing")
    valid_body = body()
    locations_df, codes_df = make_config_dfs(spark, "A", "B")
    url_prefix = "https://weather.invalid/v1?latitude=1.5&longitude=-2.0&"
    for http_get in (
        lambda url: (None, None),
        lambda url: (200 if url.startswith(url_prefix) else 404, valid_body),
    ):
        land_responses(
            locations_df, "https://weather.invalid/v1", landing_dir, http_get
        )
    responses_df = read_input(spark, RESPONSES, landing_dir)
    assert list(dict(values(responses_df, "response_id", "status")).values()) == [
        None,
        None,
        200,
        200,
    ]
    assert values(
        ingest(store, responses_df, locations_df, codes_df).read(), "location"
    ) == [("A",), ("B",)]


def test_ingests_responses_from_multiple_landing_folders(spark, store, tmp_path):
    (locations_df, codes_df), valid_body = make_config_dfs(spark, "A"), body()
    for landing_dir in str(tmp_path / "monday"), str(tmp_path / "tuesday"):
        land_responses(
            locations_df,
            "https://weather.invalid/v1",
            landing_dir,
            lambda url: (200, valid_body),
        )
        log = ingest(
            store, read_input(spark, RESPONSES, landing_dir), locations_df, codes_df
        )
    assert log.read().count() == 2


def test_http_get_handles_http_errors_and_timeouts():
    http_error = HTTPError(
        "https://weather.invalid",
        429,
        "Too Many Requests",
        None,
        io.BytesIO(b"slow down"),
    )
    with mock.patch.object(
        service, "urlopen", side_effect=[http_error, TimeoutError()]
    ):
        assert [service.http_get("https://weather.invalid") for _ in range(2)] == [
            (429, "slow down"),
            (None, None),
        ]
