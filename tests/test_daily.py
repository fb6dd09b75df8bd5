"""The containers table day by day, on made-up events, against a replay of all events up to each day."""

from __future__ import annotations

import datetime as dt
import random

from clusterlens.plans import daily
from clusterlens.sources.rows import load_rows

DAY = dt.date(2026, 3, 1)


def event(number, op, day, seq, stato=None, host=None, name="c1"):
    at = dt.datetime(2026, 3, 1 + day, 23, 59, 59, tzinfo=dt.timezone.utc)
    return {
        "change_id": number, "op": op, "nome": name, "nome_servizio": "web", "stato": stato, "hostname_nodo": host,
        "seq": seq, "changed_at": at, "received_at": at,
    }


def container(name, stato="running", host="n1"):
    return {"nome": name, "stato": stato, "hostname_nodo": host, "nome_servizio": "web"}


def report(df):
    return sorted(((r.day - DAY).days, *r[1:]) for r in df.collect())


def state(spark, root, day):
    return sorted((r.nome, r.stato, r.hostname_nodo) for r in daily.containers_as_of(spark, root, day).collect())


def test_days_are_added_once_and_stay_readable(spark, tmp_path):
    root = str(tmp_path / "days")
    # The repeated row counts once; two rows that differ under one key are both left out.
    start = [container("c1"), container("c1"), container("c2"), container("c3"), container("c3", "paused")]
    first = [
        event(1, " ADD", 0, 5, "created", "n2", "c4"), event(1, " ADD", 0, 5, "created", "n2", "c4"), event(2, "remove", 0, 9, name="c2"),
        event(3, "update", 0, 2, "running", "n1"), event(4, "restart", 0, 99, "x", "x"),
    ]
    # The event on c2 was overtaken by the removal; c3 appears although the start had no clean row of it.
    second = [event(5, "update", 2, 8, "running", "n1", "c2"), event(6, "update", 2, 3, "running", "n2"), event(7, "update", 2, 1, "paused", "n1", "c3")]
    cat = load_rows(spark, {"containers": start, "container_changes": first})
    assert report(daily.add_days(cat, root)) == [(0, 3, 1, 1, 0, 2)]
    grown = load_rows(spark, {"containers": [], "container_changes": first + second})
    assert report(daily.add_days(grown, root, until=DAY)) == [(0, 3, 1, 1, 0, 2)]
    for _ in range(2):
        assert report(daily.add_days(grown, root)) == [(0, 3, 1, 1, 0, 2), (2, 3, 1, 0, 1, 3)]
    assert state(spark, root, None) == [("c1", "running", "n1"), ("c2", "running", "n1")]
    assert state(spark, root, DAY) == [("c1", "running", "n1"), ("c4", "created", "n2")]
    assert state(spark, root, DAY + dt.timedelta(days=2)) == [("c1", "running", "n2"), ("c3", "paused", "n1"), ("c4", "created", "n2")]


def test_days_match_a_replay(spark, tmp_path):
    rng, root = random.Random(3), str(tmp_path / "days")
    names = [f"c{i}" for i in range(12)]
    events = [
        event(i, rng.choice(["add", "update", "remove"]), rng.randrange(6), rng.randrange(40), rng.choice([None, "running", "paused"]), rng.choice([None, "n1"]), rng.choice(names))
        for i in range(150)
    ]
    start = {n: ("running", "n1") for n in names[:5]}
    got = report(daily.add_days(load_rows(spark, {"containers": [container(n) for n in start], "container_changes": events}), root))
    expected, before = [], start
    for day in sorted({e["received_at"] for e in events}):
        now = dict(start)
        for e in sorted((e for e in events if e["received_at"] <= day), key=lambda e: (e["seq"], e["changed_at"], e["change_id"])):
            now.pop(e["nome"], None)
            if e["op"] != "remove":
                now[e["nome"]] = (e["stato"], e["hostname_nodo"])
        both = now.keys() & before.keys()
        expected.append(
            (day.day - 1, sum(e["received_at"] == day for e in events), len(now.keys() - before.keys()), len(before.keys() - now.keys()),
             sum(now[n] != before[n] for n in both), len(now))
        )
        before = now
    assert got == expected
    assert state(spark, root, DAY + dt.timedelta(days=9)) == sorted(((n, *v) for n, v in before.items()))


def test_no_events(spark, tmp_path):
    cat = load_rows(spark, {"containers": [container("c1")], "container_changes": []})
    assert report(daily.add_days(cat, str(tmp_path / "days"))) == []
