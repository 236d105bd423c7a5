"""Records for the topics keep the reason and the original bytes of what has no route."""

import base64
import json

from campusflow.operators import relay
from campusflow.streaming.relay_stream import publish_records
from tests.conftest import LOGIN, T0, envelope, lms


def test_error_records_are_whole(spark):
    bodies = [b"\xff\x00", b'{"a":1}', json.dumps(lms(LOGIN, 1, T0)).encode()]
    routed = relay.relay_events(envelope(spark, [(0, i, v, T0) for i, v in enumerate(bodies)]))
    records = [(r.topic, json.loads(r.value)) for r in publish_records(routed.orderBy("offset")).collect()]
    assert [t for t, _ in records] == ["lms.errors", "lms.errors", "lms.events"]
    assert [r["error"] for _, r in records[:2]] == ["invalid_utf8", "unrouted"]
    assert [base64.b64decode(r["original_base64"]) for _, r in records[:2]] == bodies[:2]
    assert records[2][1]["eventname"] == LOGIN
