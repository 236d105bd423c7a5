import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="campusflow-tests-")
    session = (SparkSession.builder.master("local[4]").appName("campusflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def ts(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)


T0 = 1772668800  # 2026-03-05 00:00:00 UTC


def body(obj) -> bytes:
    return json.dumps(obj).encode()


def envelope(spark, rows):
    """rows: (partition, offset, value bytes or dict, envelope time seconds)."""
    data = [(v if isinstance(v, (bytes, type(None))) else body(v), "lms.inbound", p, o, ts(t))
            for p, o, v, t in rows]
    return spark.createDataFrame(
        data, "value binary, topic string, partition int, offset bigint, timestamp timestamp")


LOGIN = "\\core\\event\\user_loggedin"
LOGOUT = "\\core\\event\\user_loggedout"
COURSE_VIEWED = "\\core\\event\\course_viewed"
DISCUSSION_VIEWED = "\\mod_forum\\event\\discussion_viewed"
# Made-up webhook secret used only by these tests.
TOKEN = "test-secret"


def lms(eventname, userid, timecreated, courseid=0, objectid=None, objecttable=None, **extra):
    out = {"eventname": eventname, "component": "core", "action": "x", "target": "t",
           "objecttable": objecttable, "objectid": objectid, "crud": "r", "edulevel": 0,
           "contextid": 1, "contextlevel": 10, "contextinstanceid": 0, "userid": userid,
           "courseid": courseid, "relateduserid": None, "anonymous": 0, "other": None,
           "timecreated": timecreated, "host": "h", "token": TOKEN, "extra": ""}
    out.update(extra)
    return out


def payment(evt_id, created, amount, userid="7", itemid="1", currency="usd", paid=True,
            type_="charge.succeeded"):
    return {"id": evt_id, "object": "event", "created": created, "type": type_,
            "data": {"object": {"id": "ch_" + evt_id, "amount": amount, "currency": currency,
                                "paid": paid, "metadata": {"userid": userid, "itemid": itemid}}},
            "pending_webhooks": 1}
