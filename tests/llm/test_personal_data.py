"""Personal data: fixed rules against plain patterns, and what the labelers learn.

All names, numbers and addresses in here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from streakline.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": lambda: True,
                "ip": lambda: max(map(int, m[0].split("."))) <= 255,
                "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15,
            }
            if valid[kind]():
                found.append((kind, m.start(), m.end()))
    return found


def spans(frame) -> dict:
    return {r.doc_id: [tuple(x) for x in r.spans] for r in pd.find_personal_data(frame).collect()}


def test_fixed_rules_match_plain_patterns(spark):
    draw = random.Random(6)
    parts = ["a", "b.c", "@", "@", ".", "..", "-", "+", "+4", " ", " ", "1", "22", "255", "256", "0007", "4539 1488 0343 6467", "10.0.0.1", "(0) ", "é", "😀", "\n", "_x@y.zz"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(1500)]
    texts += ["a@b.co_d@e.ff", "1.2.3.4.5.6.7.8", "1.2.3.999.5.6.7.8", None, "", "7" * 3000, "a@b" + ".c" * 20_000, "10.0.0.1 " * 3000]
    rows = [(i, t, "n") for i, t in enumerate(texts)] + [(-1, "x" * 300_000 + "@ a@b.cc", "n")]
    found = spans(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    assert found[-1] == [("email", 300_002, 300_008)]
    for i, text in enumerate(texts):
        assert [x for x in found[i] if x[0] in pd.RULES] == plain_spans(text), text


def test_proposals_are_judged_by_what_labelers_learn(spark):
    draw = random.Random(8)
    number = lambda: f"{draw.randint(200, 999)}-{draw.randint(200, 999)}-{draw.randint(1000, 9999)}"
    texts = [f"Please call {number()} or write to {w}@gmail.com" for w in "abcdefghijklmnopqrstuvwxyz"] * 3
    texts += [f"see order 17/{draw.randint(100, 999)} {draw.randint(1000, 9999)} of the catalogue" for _ in range(60)]
    found = spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert all([x[0] for x in found[i]] == ["email", "local_phone"] for i in range(78))
    start, end = found[0][1][1:]
    assert re.fullmatch(r"\d{3}-\d{3}-\d{4}", texts[0][start:end])
    assert not any(found[i] for i in range(78, len(texts)))


def test_reliabilities_are_recovered(spark):
    """Votes drawn with known reliabilities; the labels themselves are never shown."""
    draw, true = random.Random(9), {"a": (0.9, 0.1), "b": (0.8, 0.3), "c": (0.7, 0.05)}
    rows = []
    for _ in range(20_000):
        personal = draw.random() < 0.4
        rows.append(tuple(-1 if draw.random() < 0.2 else int(draw.random() < true[x][not personal]) for x in true))
    patterns = spark.createDataFrame(rows, "a int, b int, c int").groupBy(*true).agg(F.count("*").alias("n"))
    common, rates = pd.reliabilities(patterns, list(true), turns=60)
    assert abs(common - 0.4) < 0.06
    assert all(abs(x - y) < 0.08 for k in true for x, y in zip(rates[k], true[k]))


def test_empty_and_repeated_rows(spark):
    frame = spark.createDataFrame([(None, "a@b.cc"), (1, None), (2, "a@b.cc"), (2, "a@b.cc")], "doc_id long, text string")
    assert spans(frame) == {None: [("email", 0, 6)], 1: [], 2: [("email", 0, 6)]}
    assert pd.find_personal_data(frame).count() == 4
    assert pd.find_personal_data(frame.limit(0)).count() == 0 and spans(frame.where("doc_id = 1")) == {1: []}
