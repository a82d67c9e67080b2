"""Importance resampling against a plain version, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from streakline.llm import importance


def plain(docs: list, target: list, percent: int, min_words: int, max_words: int, buckets: int, seed: int) -> dict:
    def features(text: str | None) -> list[int]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(x.encode()) % buckets for x in runs]

    own, wanted = (Counter(b for text in texts for b in features(text)) for texts in ([t for _, t in docs], target))
    s_all, t_all = own.total() + buckets, wanted.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((own[b] + 1) * t_all)))
    scored = []
    for i, text in docs:
        found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    least = sum(max(0, min_words - k) for k in range(max_words))
    able = sorted((r for r in scored if r[1] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = {r: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return {r: ranks.get(r) for r in scored}


def test_crc32_of_overlapping_and_long_spans():
    data = random.Random(1).randbytes(9000)
    spans = [(k % 7, n) for k, n in enumerate([1, 2, 63, 64, 65, 127, 128, 129, 8000])]
    start, length = np.array(spans).T
    assert importance.crc32(np.frombuffer(data, np.uint8), start, length).tolist() == [zlib.crc32(data[a : a + n]) for a, n in spans]


def test_draw_matches_plain_version(spark):
    draw = random.Random(4)
    vocabulary = ["Alpha", "beta", "ÉTÉ", "日本", "x" * 300, "a1", "b-2", *(f"w{i}" for i in range(80))]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(0, 40)))) for i in range(300)] + [(900, None), (901, ""), (None, "w1 " * 30)]
    target = [" ".join(draw.choices(vocabulary[:20], k=30)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, weight int")
    for words in (1, 2):
        options = {"percent": 30, "min_words": 10, "max_words": words, "buckets": 500, "seed": 7}
        found = importance.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), **options).collect()
        assert {tuple(r)[:4]: r["rank"] for r in found} == plain(docs, target, **options)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 10 + [(2, "a")], "doc_id long, text string")
    found = importance.resample(docs, docs.limit(0), percent=50, min_words=3).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5] and len(found) == 11
    assert importance.resample(docs.limit(0), docs).count() == 0
    assert all(r["rank"] is None for r in importance.resample(docs, docs, min_words=100).collect())
