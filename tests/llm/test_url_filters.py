"""Captures against a direct replay of the list changes before each fetch."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from clusterlens.llm import url_filters


def test_captures_match_a_replay_of_the_lists(spark):
    rng, start = random.Random(1), datetime(2024, 11, 20)
    names = ["a.com", "b.a.com", "x.org", "y.x.org", "com"]
    entries = [(rng.choice("pq"), rng.choice(names), rng.choice(["add", "remove"]), start + timedelta(hours=rng.randrange(3000))) for _ in range(60)]
    captures = [(i, f"https://u:p@{rng.choice(['w.', ''])}{rng.choice(names).upper()}:80/p?x=http://a.com", start + timedelta(hours=rng.randrange(3000))) for i in range(300)]
    captures += [(900, None, start), (901, "not a url", start), (902, "http://a.com", None), captures[0]]

    def direct(url, at):
        if not url or not at or "://" not in url:
            return []
        host, out = url.split("@")[1].split(":")[0].lower(), set()
        for which in "pq":
            for name in names:
                if host == name or host.endswith("." + name):
                    past = [(t, change == "add") for w, d, change, t in entries if (w, d) == (which, name) and t <= at]
                    if past and max(past)[1]:
                        out.add(which)
        return sorted(out)

    table = spark.createDataFrame([(*c, "x") for c in captures], "page_id long, url string, fetched_at timestamp, host string")
    dated = spark.createDataFrame(entries + [(None, "a.com", "add", start)], "list string, domain string, change string, changed_at timestamp")
    got = url_filters.judge(table, dated).collect()
    assert sorted((r.page_id, r.lists) for r in got) == sorted((i, direct(url, at)) for i, url, at in captures)
    assert any(r.blocked for r in got) and not all(r.blocked for r in got)
    assert url_filters.judge(table, dated.limit(0)).filter("blocked").count() == 0
    assert url_filters.judge(table.limit(0), dated).count() == 0


def test_hosts_and_listed_names_are_compared_without_dots_and_blanks_around_them(spark):
    start = datetime(2025, 1, 1)
    captures = spark.createDataFrame([(1, "http://W.a.com.:80/", start), (2, "http://a.com./", start), (3, "http://ba.com./", start)], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([("p", " A.com ", "add", start)], "list string, domain string, change string, changed_at timestamp")
    assert {r.page_id: r.host for r in url_filters.judge(captures, entries).where("blocked").collect()} == {1: "w.a.com", 2: "a.com"}
