"""Repeated runs against a search of every period, on small rows made up for the tests."""

from __future__ import annotations

import random

import pytest

from streakline.llm import jobs, repetition


def all_runs(words: list[str], times: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // times + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                if i > start and length >= max(least, times * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts_with_runs(n: int) -> list[str]:
    draw, texts = random.Random(3), []
    for _ in range(n):
        words, kinds = [], draw.choice([1, 2, 3, 20])
        for _ in range(draw.randint(0, 12)):
            passage = [str(draw.randrange(kinds)) for _ in range(draw.randint(1, 7))]
            words += passage * draw.choice([1, 1, 1, 3, 4, 9])
        texts.append(" \n".join(words))
    return texts


def test_runs_match_a_search_of_all_periods(spark):
    texts = texts_with_runs(400)
    rows = [(i, text, 1, 2) for i, text in enumerate(texts)]
    found = repetition.find_repetition(spark.createDataFrame(rows, "doc_id long, text string, runs int, n_words int")).collect()
    for row in found:
        words = texts[row.doc_id].split()
        runs = all_runs(words)
        assert [(r.start, r.length, r.period) for r in row.runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.n_words, row.collapsed) == (len(words), " ".join(w for i, w in enumerate(words) if i not in again))
    assert sum(bool(row.runs) for row in found) > 100


def test_empty_repeated_and_very_long_texts(spark):
    once = " ".join(f"w{i}" for i in range(30_000))
    rows = [(None, None), (1, ""), (1, ""), (2, " \t"), (3, f"{once} {once}"), (4, "é " * 90_000), (5, "x\x01 " * 5 + "x")]
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: r for r in repetition.find_repetition(frame).collect()}
    assert found[None].runs == [] and found[None].collapsed == "" and found[2].n_words == 0
    assert found[3].runs == [] and found[3].collapsed == f"{once} {once}"
    assert [tuple(r) for r in found[4].runs] == [(0, 90_000, 1)] and found[4].collapsed == "é"
    assert found[5].n_words == 6 and found[5].runs == []
    assert repetition.find_repetition(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        repetition.find_repetition(frame, times=3)


def test_summary_names_the_most_repeated_run(spark):
    rows = [(1, "a b a b a b a b x y y y y y y y y y"), (2, "a a a a a a b b b b b b"), (3, "none")]
    found = {r.doc_id: r for r in jobs.repetition_summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_runs, found[1].start, found[1].length, found[1].period, found[1].exponent_milli) == (2, 9, 9, 1, 9000)
    assert (found[2].start, found[2].length) == (0, 6)  # of equal ones the first
    assert (found[3].n_runs, found[3].start, found[3].exponent_milli) == (0, None, None)
