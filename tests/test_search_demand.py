"""Searches of the request log against a plain scan of all names for each string."""

import datetime as dt
import re
from collections import defaultdict
from urllib.parse import unquote_to_bytes

import pytest

from tasklane.operators.search_demand import search_demand
from tasklane.schemas import ACCESS_LOG, COLLEGES, USERS


def decode(text):
    if re.search("%(?![0-9A-Fa-f]{2})", text):
        return None
    try:
        return unquote_to_bytes(text.replace("+", " ")).decode("utf-8")
    except UnicodeDecodeError:
        return None


def searched(route):
    for pair in route.partition("?")[2].split("&"):
        name, _, value = pair.partition("=")
        if decode(name) == "name" and decode(value) is not None:
            return decode(value).lower() or None
    return None


def expression(search):
    out, rest = "", iter("%" + search + "%")
    for c in rest:
        out += {"%": ".*", "_": "."}.get(c) or re.escape(next(rest) if c == "\\" else c)
    return re.compile(out, re.DOTALL)


def scan(log, colleges, users):
    events = defaultdict(set)
    for r in log:
        if r["method"] == "GET" and searched(r["route"]):
            events[searched(r["route"])].add(r["event_id"])
    names = [[r["name"].lower() for r in rows] for rows in (colleges, users)]
    return {(s, len(ids), *(sum(bool(expression(s).fullmatch(n)) for n in part) for part in names)) for s, ids in events.items()}


def test_wildcards_escapes_and_broken_parameters(spark):
    # Made up for the test: routes as a client might send them.
    values = ["a", "AN", "ann", "anna", "%25", "_", "___", "_____", "a%25a", "a_n", "%5C%25", "50%5C", "%5Ca%5Cn", "%5C%5C", "%C3%A9", "%E9",
              "%4", "%+1", "+", "n+", "", "%F0%9F%98%80", "zzz", "zzzz", "a%0Ab", "x&name=ann", "%zz&name=ann", "an=n", "%2B", "_%25_nn"]
    routes = [f"/v1/users?page=1&name={v}" for v in values] + [
        "/v1/users?n%61me=Ann", "/v1/users?name", "/v1/users?x=?name=ann", "/v1/users?Name=ann", "/name=ann", "/a?b?name=q&name=%41nn", "/a?"]
    now = dt.datetime(2026, 5, 4)
    log = [(i // 2, "c", None, "GET", r, 200, now, now) for i, r in enumerate(routes * 2)] + [(99, "c", None, "POST", routes[0], 200, now, now)]
    names = ["Anna", "ann", "ANN", "José", "50%", "a\\b", "a\nb", "😀", "", " ", "an=n", "1+1", "Änne", "a b", "zz"]
    colleges = [(i, n, f"{i}@x.org", 1) for i, n in enumerate(names[::2])]
    users = [(i, 1, n, f"{i}@x.org", "", "default", "d", 0, 0, 0.0, now, 1) for i, n in enumerate(names + names[:3])]
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((log, ACCESS_LOG), (colleges, COLLEGES), (users, USERS))]
    assert {tuple(r) for r in search_demand(*frames).collect()} == scan(*(f.collect() for f in frames))
    assert search_demand(frames[0].limit(0), *frames[1:]).isEmpty()
    assert {r["users_found"] for r in search_demand(*frames[:2], frames[2].limit(0)).collect()} == {0}


def test_runs_of_names_are_not_broadcast(spark, scratch_dir, capsys):
    now = dt.datetime(2026, 5, 4)
    log = spark.createDataFrame([(i, "c", None, "GET", f"/v1/users?name={s}", 200, now, now) for i, s in enumerate(("an", "anna"))], ACCESS_LOG)
    users = spark.createDataFrame([(i, 1, "Anna", f"{i}@x.org", "", "default", "d", 0, 0, 0.0, now, 1) for i in range(3)], USERS)
    tables = {"log": log, "colleges": spark.createDataFrame([], COLLEGES), "users": users}
    for name, df in tables.items():  # Spark knows the size of files only
        df.write.parquet(f"{scratch_dir}/{name}")
    search_demand(*(spark.read.parquet(f"{scratch_dir}/{name}") for name in tables)).explain()
    above, exploded = [], 0
    for line in capsys.readouterr().out.splitlines():
        depth = re.search(r"[A-Za-z]|$", line).start()
        above = [(d, node) for d, node in above if d < depth] + [(depth, line)]
        if "Generate explode" in line and "[name#" in line:
            exploded += 1
            assert "BroadcastExchange" not in [node for _, node in above if "Exchange" in node][-1]
    assert exploded
