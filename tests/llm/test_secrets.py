"""Secret scans: direct search, the ledger's memory, and redaction. All credentials are made up for the tests."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from clusterlens.llm import secrets

KEY = "AKIA" + "A1B2C3D4E5F6G7H8"
TEXTS = [
    None,
    "",
    'password = "hunter2hunter2" and token: abc',
    "secret=token:abcdefgh secret = ab token=abcdef",
    f"x {KEY} y AKIA123 z",
    "0123456789abcdef0123456789abcdef 0123abcd",
    "API_KEY='deadbeefdeadbeefdeadbeefdead' \U0001f600 Passwd:zzzzzz",
    "ſecret=notplainletters toKen=notplainletters",
    "plain words " * 9000 + "apikey:abcdefg",
    "-----BEGIN RSA PRIVATE KEY-----\nabc+/=\n-----END RSA PRIVATE KEY-----",
]


def direct(text):
    text, out = text or "", []
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(pattern, text, re.I | re.A):
        if len(m[2]) >= 6:
            out.append((m.start(), 0, m.end(), "assign"))
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(rule, start, end) for start, _, end, rule in sorted(out)]


def test_findings_match_a_direct_search_for_every_copy(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    got = {r.doc_id: [tuple(f) for f in r.findings] for r in secrets.scan(docs, ledger).collect()}
    base = {"assign", "access", "hex"}
    assert {i: [f for f in got[i] if f[0] in base] for i in got} == {i: direct(t) for i, t in rows}
    assert got[9][0][0] == "private_key"
    # null and empty texts are one blob, and copies add nothing
    assert secrets.read_ledger(spark, ledger).count() == len(TEXTS) - 1
    assert secrets.scan(docs.limit(0), ledger).count() == 0


@pytest.mark.parametrize("sent", [0, 100])
def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path, monkeypatch, sent):
    monkeypatch.setattr(secrets, "SENT_BLOBS", sent)
    ledger = str(tmp_path / "ledger")
    docs = spark.createDataFrame([(1, "token=abcdef"), (2, "nothing")], "doc_id long, text string")
    secrets.scan(docs, ledger)
    secrets.scan(docs, ledger)
    assert secrets.read_ledger(spark, ledger).count() == 2
    newer = (replace(secrets.RULES[0], version=2, least=7), *secrets.RULES[1:])
    got = {r.doc_id: r.findings for r in secrets.scan(docs, ledger, newer).collect()}
    added = [r for r in secrets.read_ledger(spark, ledger).collect() if r.rules == ["assign@2"]]
    assert len(added) == 2 and got == {1: [], 2: []}


def test_redaction_leaves_other_texts_alone(spark, tmp_path):
    rows = [(1, f"a token={KEY} b 0123456789abcdef01234567", "x"), (2, "clean", "y"), (3, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, blob string")
    got = {r.doc_id: (r.text, r.blob) for r in secrets.redact(docs, str(tmp_path / "ledger")).collect()}
    assert got == {1: ("a [SECRET] b [SECRET]", "x"), 2: ("clean", "y"), 3: (None, "z")}


def test_rows_without_a_key_are_scanned_and_redacted(spark, tmp_path):
    rows = [(None, "token=abcdef"), (None, "token=abcdef"), (None, f"only here {KEY}"), (1, f"twice {KEY}"), (None, f"twice {KEY}"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    found = secrets.scan(docs, ledger).collect()
    assert len(found) == 6 and sum(len(r.findings) for r in found) == 5
    assert secrets.read_ledger(spark, ledger).count() == 4
    got = [(r.doc_id, r.text) for r in secrets.redact(docs, ledger).collect()]
    clean = [(None, "[SECRET]"), (None, "[SECRET]"), (None, "only here [SECRET]"), (1, "twice [SECRET]"), (None, "twice [SECRET]"), (None, None)]
    assert sorted(got, key=str) == sorted(clean, key=str)
