"""Strict parsing of incoming JSON lines."""

from __future__ import annotations

import json
import re


from punchcard.sources.lines import classify_lines, reject_lines, scan_lines
from punchcard.sources.tables import read_table
from tests.helpers import lines

# Made up for the test: one line per kind of input the parser must handle.
DIRTY = [
    ('{"empId":"ok","loginTime":"1000","logoutTime":"3000"}', None),
    ('{"empId":"extra","loginTime":"1000","logoutTime":"3000","door":"B"}', None),
    ('{"empId":"numeric","loginTime":1000,"logoutTime":3000}', None),
    ('{"empId":"reversed","loginTime":"3000","logoutTime":"1000"}', None),
    (' \t{"logoutTime":"5","empId":"sp\\u00e9","loginTime":"-0012"}\r\n', None),
    ('{"empId":"nested","note":{"a":[1,{"b":"}"}]},"loginTime":"1","logoutTime":"2"}', None),
    ('{"empId":"cut","loginTime":"10', "malformed"),
    ("not json", "malformed"),
    ("", "malformed"),
    ('{"empId":"x","loginTime":"1","logoutTime":"2"} junk', "malformed"),
    ('{"empId":"x","loginTime":"1","logoutTime":"2"}{}', "malformed"),
    ('{"empId":"x","loginTime":"1","logoutTime":"2"}]', "malformed"),
    ("1 {}", "malformed"),
    ("null,", "malformed"),
    ('[{"empId":"array","loginTime":"1000","logoutTime":"3000"}]', "not_object"),
    ("null", "not_object"),
    ("12", "not_object"),
    ('"text"', "not_object"),
    ('{"loginTime":"1000","logoutTime":"3000"}', "missing_emp"),
    ('{"empId":null,"loginTime":"1000","logoutTime":"3000"}', "missing_emp"),
    ('{"empId":42,"loginTime":"1000","logoutTime":"3000"}', "missing_emp"),
    ('{"empId":"missing","loginTime":"1000"}', "bad_time"),
    ('{"empId":"text","loginTime":"9:30 am","logoutTime":"3000"}', "bad_time"),
    ('{"empId":"exp","loginTime":"1.4805E12","logoutTime":"3000"}', "bad_time"),
    ('{"empId":"frac","loginTime":1000.0,"logoutTime":3000}', "bad_time"),
    ('{"empId":"plus","loginTime":"+1000","logoutTime":"3000"}', "bad_time"),
    ('{"empId":"big","loginTime":"9223372036854775808","logoutTime":"3000"}', "bad_time"),
    ('{"empId":"bool","loginTime":true,"logoutTime":"3000"}', "bad_time"),
    ('{"empId":"nul","loginTime":"1","logoutTime":null}', "bad_time"),
    ('{"empId":"first","empId":"last","loginTime":"1","logoutTime":2,"note":{"a":1,"a":2}}', None),
    ('{"empId":{"a":1,"a":2},"loginTime":"1","logoutTime":"2"}', "missing_emp"),
    ('{"empId":"inside","loginTime":{"a":1,"a":2},"logoutTime":"2"}', "bad_time"),
    ('{"empId":"inside","loginTime":"1","logoutTime":[{"a":1,"a":2}]}', "bad_time"),
    ('{"empId":{"a":1,"a":2},"loginTime":"1","logoutTime":"2"} junk', "malformed"),
    ('{"empId":{"a":1,"a":2},"loginTime":"1"', "malformed"),
]


def reference_verdict(line: str):
    """A plain-Python statement of the acceptance rules."""
    text = line.strip(" \t\n\r")
    try:
        value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed", None
    if not isinstance(value, dict):
        return "not_object", None
    emp = value.get("empId")
    if not isinstance(emp, str):
        return "missing_emp", None
    times = []
    for key in ("loginTime", "logoutTime"):
        t = value.get(key)
        if isinstance(t, bool) or t is None:
            return "bad_time", None
        if isinstance(t, str):
            if not re.fullmatch(r"-?[0-9]+", t):
                return "bad_time", None
            t = int(t)
        elif not isinstance(t, int):
            return "bad_time", None
        if not -(2**63) <= t < 2**63:
            return "bad_time", None
        times.append(t)
    return None, (emp, times[0], times[1])


def test_dirty_lines(spark):
    df = lines(spark, [("f.json", i, text) for i, (text, _) in enumerate(DIRTY)])
    got = {r.line_no: r.reason for r in classify_lines(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(DIRTY)}


def test_values_of_accepted_lines(spark):
    df = lines(spark, [("f.json", i, text) for i, (text, _) in enumerate(DIRTY)])
    got = {r.line_no: (r.emp_id, r.login_ms, r.logout_ms) for r in scan_lines(df).collect()}
    assert got[2] == ("numeric", 1000, 3000)
    assert got[3] == ("reversed", 3000, 1000)
    assert got[4] == ("spé", -12, 5)


def test_against_reference_rules(spark, odd):
    table = read_table(spark, odd, "badge_lines")
    rows = classify_lines(table).collect()
    assert rows
    for r in rows:
        reason, values = reference_verdict(r.line)
        assert r.reason == reason, r.line
        if values is not None:
            assert (r.emp_id, r.login_ms, r.logout_ms) == values


def test_every_line_in_exactly_one_output(spark, odd):
    table = read_table(spark, odd, "badge_lines")
    accepted = {(r.source_file, r.line_no) for r in scan_lines(table).collect()}
    rejected = {(r.source_file, r.line_no) for r in reject_lines(table).collect()}
    assert not accepted & rejected
    assert len(accepted) + len(rejected) == table.select("source_file", "line_no").distinct().count()
