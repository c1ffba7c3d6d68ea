"""Secret scanning. Every credential here is made up for the tests."""

import random
import re

import pytest

from shardloom.llm.secret_scan import BEFORE, WINDOW, learn_secrets, scan_secrets, windows


def plain_rules(text):
    """The rules as stated: whole matches first, then those that are too short go."""
    names = r"([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
    found = [(m.start(), 0, m.end()) for m in re.finditer(names + "[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def test_rules_equal_the_plain_ones(spark):
    rng = random.Random(3)
    parts = ["password", "Token", "secret", "API_KEY", "apikey", "=", ":", " ", '"', "'", "abc", "AKIA", "ABCDEFGH12345678", "a1b2c3d4e5f60718", "é", "🎉", ".", "x", "\u212a", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)] + [None, "", "secret: token: abcdefg", "AKIA" * 9, "e" * 100_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "password=hunter22", "x"), (3, "password=hunter22", "x")]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, secrets string")).collect()
    expected = sorted(((r[0] is None, r[0] or 0, plain_rules(r[1] or "")) for r in rows), key=str)
    assert sorted(((r["doc_id"] is None, r["doc_id"] or 0, [tuple(s) for s in r["secrets"]]) for r in found), key=str) == expected


@pytest.fixture(scope="module")
def detector_docs():
    """Texts with named tokens, which the rules know, and with order numbers and file names, which are no secrets."""
    rng = random.Random(9)
    words = "the old mill by the river grinds corn for every house".split()

    def text(middle):
        return " ".join(rng.choices(words, k=9)) + " " + middle + " " + " ".join(rng.choices(words, k=9))

    def key():
        return "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", k=32))

    known = [text(f'token = "{key()}"') for _ in range(400)]
    harmless = [text(f"order {rng.randint(10**17, 10**18)}") for _ in range(200)] + [text(f"photo-of-the-{rng.choice(words)}-{rng.randint(1, 99)}-large") for _ in range(300)]
    unnamed = [text(f"use {key()} to log in") for _ in range(100)]
    return known + harmless, unnamed, [text(f"order {rng.randint(10**17, 10**18)}") for _ in range(50)] + [text(f"view-over-the-{rng.choice(words)}-{i}-small") for i in range(50)]


def test_unnamed_secrets_are_learned(spark, detector_docs):
    train, unnamed, clean = detector_docs
    detector = learn_secrets(spark.createDataFrame([(t,) for t in train] + [(None,)], "text string"))
    found = scan_secrets(spark.createDataFrame(list(enumerate(unnamed + clean)), "doc_id bigint, text string"), detector).collect()
    learned = {r["doc_id"] for r in found if any(s["kind"] == "learned" for s in r["secrets"])}
    assert len([i for i in learned if i < len(unnamed)]) >= 90
    assert len([i for i in learned if i >= len(unnamed)]) <= 2


def test_without_findings_only_rules_count(spark):
    assert learn_secrets(spark.createDataFrame([], "text string")) is None
    assert learn_secrets(spark.createDataFrame([("no secrets here",), (None,)], "text string")) is None
    assert scan_secrets(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_windows_cover_long_values():
    value = "".join(random.Random(1).choices("abcdef0123456789", k=300))
    pieces = windows("key: " + value, 5, 305)
    assert {len(p) for p in pieces} == {WINDOW}
    assert "".join(p[BEFORE:] for p in pieces).rstrip("\0") == value and pieces[0][:BEFORE].lstrip("\0") == "key: "
