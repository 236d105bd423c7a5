"""Cleaning, routing, token filter and parsing of the inbound feed."""

import json

from campusflow.operators import parse, relay
from tests.conftest import (COURSE_VIEWED, LOGIN, T0, TOKEN, envelope, lms, payment)


def _by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_dead_letters_keep_original_bytes(spark):
    # Deliberately broken bodies, made up for the test.
    rows = [(0, 0, b'{"eventname": "x", ', T0), (0, 1, b"[1, 2]", T0), (0, 2, b"\xff\xfe{}", T0),
            (0, 3, b'{"a": 1, "a": 2}', T0), (0, 4, b"", T0), (0, 5, None, T0), (0, 6, b"null", T0)]
    out = _by_offset(relay.relay_events(envelope(spark, rows)))
    assert out[0]["reason"] == "invalid_json"
    assert out[1]["reason"] == "not_object"
    assert out[2]["reason"] == "invalid_utf8"
    assert out[3]["reason"] == "duplicate_key"
    assert out[4]["reason"] == "invalid_json"
    assert out[5]["reason"] == "invalid_json"
    assert out[6]["reason"] == "not_object"
    for o, r in out.items():
        assert r["route"] == "error" and r["body"] is None
        assert r["original"] == dict((x[1], x[2]) for x in rows)[o]


def test_rename_type_and_unrouted(spark):
    rows = [(0, 0, {"type": "charge.succeeded", "id": "e1"}, T0),
            (0, 1, {"eventname": None, "type": "charge.succeeded"}, T0),
            (0, 2, {"type": "charge.refunded"}, T0),
            (0, 3, {"eventname": "\\core\\event\\user_loggedin", "token": "t"}, T0)]
    out = _by_offset(relay.relay_events(envelope(spark, rows)))
    assert out[0]["route"] == "payment" and json.loads(out[0]["body"]) == {
        "eventname": "charge.succeeded", "id": "e1"}
    assert out[1]["route"] == "error" and out[1]["reason"] == "unrouted"
    assert json.loads(out[1]["body"]) == {"eventname": None, "type": "charge.succeeded"}
    assert out[2]["reason"] == "unrouted" and out[2]["original"] is not None
    assert out[3]["route"] == "lms" and "token" not in json.loads(out[3]["body"])


def test_integer_fields_coerced(spark):
    values = ["7", 7.9, "7.9", "", "null", True, -7.9, "-3", "abc", None, {"a": 1}]
    rows = [(0, i, lms(LOGIN, v, T0, extra_field=[1, 2]), T0) for i, v in enumerate(values)]
    out = _by_offset(relay.relay_events(envelope(spark, rows)))
    got = [json.loads(out[i]["body"])["userid"] for i in range(len(values))]
    assert got == [7, 7, None, None, None, 1, -7, -3, None, None, None]
    assert json.loads(out[0]["body"])["extra_field"] == [1, 2]


def test_every_message_reaches_one_route(spark, data_dir):
    env = spark.read.parquet(f"{data_dir}/sf0.001/inbound_messages.parquet")
    routed = relay.relay_events(env)
    assert routed.count() == env.count()
    assert routed.select("partition", "offset").distinct().count() == env.count()
    assert {r[0] for r in routed.select("route").distinct().collect()} <= {"lms", "payment", "error"}


def test_filter_by_token(spark):
    rows = [(0, 0, lms(LOGIN, 1, T0), T0),
            (0, 1, dict(lms(LOGIN, 1, T0), token="other"), T0),
            (0, 2, {k: v for k, v in lms(LOGIN, 1, T0).items() if k != "token"}, T0),
            (0, 3, payment("e1", T0, 100), T0),
            (0, 4, dict(payment("e1", T0, 100), eventname=None), T0),
            (0, 5, b"[1]", T0),
            (0, 6, dict(lms(LOGIN, 1, T0), token=TOKEN.upper()), T0)]
    env = envelope(spark, rows)
    kept = sorted(r["offset"] for r in relay.filter_by_token(env, TOKEN).collect())
    assert kept == [0, 3]


def test_parse_lms_fields(spark):
    rows = [(0, 0, lms(LOGIN, "5", T0, anonymous=1, other={"username": "u", "x": 1}), T0),
            (0, 1, lms(LOGIN, 5, str(T0), anonymous=False, other="text", host=12), T0),
            (0, 2, lms(LOGIN, 5, None, anonymous=2), T0)]
    out = _by_offset(parse.parse_lms_events(relay.clean_messages(envelope(spark, rows))))
    assert out[0]["anonymous"] is True and out[0]["userid"] == 5
    assert out[0]["other"]["username"] == "u" and out[0]["other"]["sessionid"] is None
    assert out[0]["timecreated"].timestamp() == T0
    assert out[1]["anonymous"] is False and out[1]["timecreated"] is None
    assert out[1]["other"] is None and out[1]["host"] is None
    assert out[2]["anonymous"] is None and out[2]["timecreated"] is None


def test_parse_payment_stream(spark):
    rows = [(0, 0, payment("e1", T0, 1250, userid="", itemid="abc"), T0),
            (0, 1, payment("e2", T0, "900"), T0)]
    out = _by_offset(parse.parse_payment_stream(relay.clean_messages(envelope(spark, rows))))
    assert out[0]["amount"] == 12.5 and out[0]["userid"] == "" and out[0]["itemid"] == "abc"
    assert out[0]["eventname"] == "charge.succeeded" and out[0]["id"] == "e1"
    assert out[1]["amount"] is None
    full = parse.parse_payment_events(relay.clean_messages(envelope(spark, rows))).collect()
    assert {r["data"]["object"]["amount"] for r in full} == {1250, None}
    assert "_order" in full[0]["data"]["object"].asDict()


def test_course_view_event_is_parsed_not_counted_without_time(spark):
    rows = [(0, 0, lms(COURSE_VIEWED, 1, None, courseid="3"), T0)]
    out = parse.parse_lms_stream(relay.clean_messages(envelope(spark, rows))).collect()
    assert out[0]["courseid"] == 3 and out[0]["timecreated"] is None
