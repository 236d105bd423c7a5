"""The full activity record is read by methods that the JVM compiles."""

import re

from campusflow.operators import parse, relay
from tests.conftest import COURSE_VIEWED, T0, envelope, lms


def test_activity_record_is_read_in_short_methods(spark, capsys):
    env = envelope(spark, [(0, 0, lms(COURSE_VIEWED, 1, T0, courseid=5), T0)])
    parse.parse_lms_events(relay.clean_messages(env)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000, sizes
