"""Form extraction, stamping and routing on hand-built request bodies."""

import json
from urllib.parse import quote

from helpers import rows
from shopstream.operators import intake

RECEIVED = 1584270296468


def requests(spark, bodies):
    return spark.createDataFrame([(i, RECEIVED, b) for i, b in enumerate(bodies)],
                                 "request_id bigint, received_ms bigint, body string")


def enc(text):
    return "log=" + quote(text, safe="")


def test_stamping_and_routing(spark):
    bodies = [
        enc('{"type":"startup","mid":"a"}'),
        enc('{"type":"startup","mid":"a","ts":1}'),
        enc('{"type":"event","mid":"a","pgid":3,"extra":{"x":[1]}}'),
        enc('{"type":"Startup","mid":"a"}'),
        enc('{"mid":"a"}'),
        enc('{"type":"startup","mid":"a","mid":"b"}'),
        enc('{"type":"startup"}'),
        enc('{"type":"startup","ts":"99"}'),
    ]
    got = {r["request_id"]: r for r in rows(intake.stamped_logs(requests(spark, bodies)))}
    assert [got[i]["topic"] for i in range(8)] == ["app_startup", "app_startup", "app_event", "app_event",
                                                   "app_event", "app_startup", "app_startup", "app_startup"]
    values = {i: json.loads(got[i]["value"]) for i in got}
    assert all(v["ts"] == RECEIVED for v in values.values())
    assert values[2] == {"type": "event", "mid": "a", "pgid": 3, "extra": {"x": [1]}, "ts": RECEIVED}
    assert values[5]["mid"] == "b"


def test_rejects_and_partition(spark):
    bodies = [enc('{"type":'), enc("[1]"), "log=", None, "ping=1", "v=2&log=%zz", "log=%ff%fe",
              enc('{"mid":"a"}') + "&log=" + quote('{"mid":"b"}'), "logx=1&log", "a=1&" + enc('{"mid":"c"}') + "&sig=9"]
    reqs = requests(spark, bodies)
    reasons = {r["request_id"]: r["reason"] for r in rows(intake.rejected_requests(reqs))}
    assert reasons == {0: "bad_json", 1: "bad_json", 2: "bad_json", 3: "no_log", 4: "no_log",
                       5: "bad_encoding", 6: "bad_encoding", 8: "bad_json"}
    accepted = {r["request_id"]: json.loads(r["value"]) for r in rows(intake.stamped_logs(reqs))}
    assert set(accepted) == {7, 9}
    assert accepted[7]["mid"] == "a" and accepted[9]["mid"] == "c"


def test_raw_json_plus_becomes_space(spark):
    # A made-up log sent without percent-encoding: '+' decodes to a space.
    got = rows(intake.extract_form_logs(requests(spark, ['log={"q":"red shoes+size 9"}'])))
    assert got[0]["log"] == '{"q":"red shoes size 9"}'
