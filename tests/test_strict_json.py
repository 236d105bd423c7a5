"""Bodies that only look like JSON objects (all made up) get the right reason."""

import pytest
from pyspark.sql import functions as F

from campusflow.operators import relay
from tests.conftest import TOKEN, T0, envelope

CASES = {
    b'{"a":1} xyz': "invalid_json", b"5 6": "invalid_json", b"{'a':1}": "invalid_json",
    b'[{"a":1,"a":2}]': "not_object", b'{"a":1,"a":2}': "duplicate_key", b'{"b":{"a":1,"a":2}}': "duplicate_key",
    b'{"a":1}]': "invalid_json", b'{"a":1},2': "invalid_json", b'{"a":1}], [1': "invalid_json", b"": "invalid_json",
    b"null": "not_object", b"7": "not_object", b"[1,2]": "not_object", b'"x"': "not_object",
    b'{"a":1': "invalid_json", b"\xff{}": "invalid_utf8", b' {"a":1}\n': "unrouted", b"{}": "unrouted",
    b'{"a":1,"a":2} x': "invalid_json",
}


@pytest.mark.parametrize("kind", ["reason"])
def test_reasons(spark, kind):
    env = envelope(spark, [(0, i, v, T0) for i, v in enumerate(CASES)])
    got = {bytes(r.original): r[kind] for r in relay.relay_events(env).collect()}
    assert got == CASES


def test_token_filter_wants_whole_objects(spark):
    good = b'{"eventname":"x","token":"%s"}' % TOKEN.encode()
    bodies = [good, good + b" xyz", good.replace(b'"', b"'"), b"[" + good + b"]", b'{"type":"charge"} ', b'{"type":1} 2']
    env = envelope(spark, [(0, i, v, T0) for i, v in enumerate(bodies)])
    assert {r.offset for r in relay.filter_by_token(env, TOKEN).collect()} == {0, 4}


def test_digits_end_the_text(spark):
    env = envelope(spark, [(0, 0, {"eventname": relay.COURSE_VIEWED, "userid": "7\n", "courseid": "+8"}, T0)])
    body = relay.clean_messages(env).select(F.to_json("cleaned")).first()[0]
    assert '"userid":null' in body and '"courseid":8' in body
