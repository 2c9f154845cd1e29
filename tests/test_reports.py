"""Reports and report requests on hand-built first-launch rows."""

import datetime as dt
import json

import pytest

from helpers import rows
from shopstream.operators import reports, requests

SCHEMA = "log_date date, mid string, log_hour string"


def dau(spark, data):
    return spark.createDataFrame([(dt.date.fromisoformat(d), m, h) for d, m, h in data], SCHEMA)


DATA = [("2020-03-15", "a", "10"), ("2020-03-15", "b", "10"), ("2020-03-15", "c", "11"),
        ("2020-03-15", "d", "23"), ("2020-03-15", "e", "23"), ("2020-03-16", "a", "00"),
        ("2020-02-29", "x", "05"), ("2020-12-31", "y", "07"), ("2021-01-01", "y", "07")]


def test_totals_hours_and_empty_day(spark):
    d = dau(spark, DATA)
    assert rows(reports.dau_total(d, "2020-03-15")) == [{"dau": 5}]
    assert rows(reports.dau_total(d, "2020-03-14")) == [{"dau": 0}]
    assert rows(reports.dau_hour_map(d, "2020-03-14")) == [{"hours": {}}]
    hours = {r["log_hour"]: r["dau"] for r in rows(reports.dau_by_hour(d, "2020-03-15"))}
    assert hours == {"10": 2, "11": 1, "23": 2} and sum(hours.values()) == 5
    report = json.loads(rows(reports.dau_total_report(d, "2020-03-15"))[0]["report"])
    assert report == [{"id": "dau", "name": "daily active devices", "value": 5}]


def test_hours_versus_previous_day_over_calendar_boundaries(spark):
    d = dau(spark, DATA)
    got = {r["log_hour"]: (r["today"], r["yesterday"]) for r in rows(reports.dau_hours_vs_yesterday(d, "2020-03-01"))}
    assert got == {"05": (None, 1)}
    got = {r["log_hour"]: (r["today"], r["yesterday"]) for r in rows(reports.dau_hours_vs_yesterday(d, "2021-01-01"))}
    assert got == {"07": (1, 1)}
    doc = json.loads(rows(reports.dau_hours_report_json(d, "2020-03-16"))[0]["report"])
    assert doc == {"today": {"00": 1}, "yesterday": {"10": 2, "11": 1, "23": 2}}


def test_all_dates_form_matches_single_date(spark):
    d = dau(spark, DATA)
    every = rows(reports.dau_hours_vs_yesterday_all_dates(d))
    for day in ("2020-03-15", "2020-03-16", "2020-03-17", "2020-03-01", "2021-01-01"):
        one = {(r["log_hour"], r["today"], r["yesterday"]) for r in rows(reports.dau_hours_vs_yesterday(d, day))}
        many = {(r["log_hour"], r["today"], r["yesterday"]) for r in every
                if r["report_date"] == dt.date.fromisoformat(day)}
        assert one == many


@pytest.mark.parametrize("bad", ["2020-02-30", "2020-3-5", "", "2020/03/05"])
def test_bad_report_dates_raise(bad):
    with pytest.raises(ValueError):
        reports.parse_report_date(bad)


def test_request_validation_and_answers(spark):
    reqs = [(1, "/realtime-total", "date=2020-03-15"), (2, "/realtime-hours", "id=dau&date=2020-03-16"),
            (3, "/realtime-minutes", "date=2020-03-15"), (4, "/realtime-total", "date=2020-3-15"),
            (5, "/realtime-total", "date=2020-03-15&date=2020-03-16"), (6, "/realtime-total", None),
            (7, "/realtime-total", "date=2019-02-29"), (8, "/realtime-total", "date=%202020-03-15"),
            (9, "/realtime-total", "date=2020-01-01"), (10, "/realtime-hours", "date=2020%2D03%2D15")]
    df = spark.createDataFrame(reqs, "request_id bigint, path string, query string")
    answers = {r["request_id"]: r for r in rows(requests.answer_requests(requests.validate_requests(df), dau(spark, DATA)))}
    assert {k: v["error"] for k, v in answers.items()} == {
        1: None, 2: None, 3: "unknown_path", 4: "bad_date", 5: "bad_date", 6: "bad_date", 7: "bad_date",
        8: "bad_date", 9: None, 10: None}
    assert json.loads(answers[1]["response"])[0]["value"] == 5
    assert json.loads(answers[9]["response"])[0]["value"] == 0
    assert json.loads(answers[2]["response"]) == {"today": {"00": 1}, "yesterday": {"10": 2, "11": 1, "23": 2}}
    assert json.loads(answers[10]["response"]) == {"today": {"10": 2, "11": 1, "23": 2}, "yesterday": {}}
    assert answers[3]["response"] is None and answers[3]["report_date"] is None
