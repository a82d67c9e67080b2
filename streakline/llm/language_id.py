"""Find the languages of whole texts, span by span, with a model learned from labelled rows.

The script of a word narrows its candidate languages. The candidates get scores
from the word's letter groups, and the best sequence of languages, in which each
switch costs a penalty, labels the spans of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.llm import text_scan as ts
from streakline.llm.sampling import class_sample

#: First code point of each script's ranges; what lies between named scripts is "other".
SCRIPT_STARTS = {
    0x41: "latin", 0x2B0: "other", 0x370: "greek", 0x400: "cyrillic", 0x530: "armenian", 0x590: "hebrew",
    0x600: "arabic", 0x780: "other", 0x900: "indic", 0xE00: "thai", 0xE80: "other", 0x10A0: "georgian",
    0x1100: "hangul", 0x1200: "ethiopic", 0x1380: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other",
    0x3040: "kana", 0x3100: "other", 0x3400: "han", 0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other",
}
_STARTS = np.array(list(SCRIPT_STARTS))
_SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
_SCRIPT_OF = np.array([_SCRIPTS.index(x) for x in SCRIPT_STARTS.values()])
_BINS = 1 << 16
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


class LanguageModel(NamedTuple):
    """Languages, scores of hashed letter groups in each, and the scripts each is written in."""

    languages: list[str]
    scores: np.ndarray
    written_in: np.ndarray


def _words(texts: pa.Array) -> tuple[ts.Spans, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their scripts, the hashed letter groups in them, and where each word's groups begin."""
    data, offsets = ts.scan(texts)
    words = ts.spans(data, offsets, _LETTER)
    padded = np.zeros(len(data) + 3, np.uint32)
    inside = _LETTER[data]
    padded[1:-2] = np.where(inside, ts.LOWER[data], 0)
    group = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
    bins = (ts.mixed(group[inside].astype(np.uint64)) >> np.uint64(48)).astype(np.int64)
    length = words.end - words.start

    lead = np.append(data, np.zeros(4, np.uint8)).astype(np.int64)
    a, b, c = lead[words.start], lead[words.start + 1] & 63, lead[words.start + 2] & 63
    code = np.select([a < 0x80, a < 0xE0, a < 0xF0], [a, (a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c], 0x2000)
    script = _SCRIPT_OF[np.maximum(np.searchsorted(_STARTS, code, "right") - 1, 0)]
    return words, script, bins, np.cumsum(length) - length


def fit(labelled: DataFrame, texts_per_language: int = 500) -> LanguageModel:
    """Learn from rows with a ``text`` and its ``lang``.

    About ``texts_per_language`` whole texts of each language are read by the
    driver. Rows without a text or language are left out.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    chosen, sizes = class_sample(known, "lang", texts_per_language)
    sample = chosen.select("lang", "text").toArrow()
    texts, names = sample.column("text").combine_chunks(), np.array(sample.column("lang").to_pylist(), object)
    languages = sorted(set(names))
    if lost := set(sizes) - set(languages):
        raise ValueError(f"no text was sampled for {sorted(lost)}: their rows share too few ids")
    counts, scripts = np.full((_BINS, len(languages)), 0.05), np.zeros((len(_SCRIPTS), len(languages)))
    for k, language in enumerate(languages):
        own = pa.record_batch([texts.filter(pa.array(names == language))], ["text"])
        for batch in ts.slices([own], "text"):
            _, script, bins, _ = _words(batch.column("text"))
            counts[:, k] += np.bincount(bins, minlength=_BINS)
            scripts[:, k] += np.bincount(script, minlength=len(_SCRIPTS))
    scripts /= np.maximum(scripts.sum(0), 1)
    scores = np.log(counts / counts.sum(0))
    return LanguageModel(languages, (scores - scores.mean(1, keepdims=True)).astype(np.float32), scripts >= 0.02)


def best_path(scores: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """State of each word on the best path of its text; text i has the words first[i] to first[i + 1].

    All texts take each step together, the longest ones first.
    """
    order = np.argsort(first[:-1] - first[1:], kind="stable")
    length, begin = np.diff(first)[order], first[:-1][order]
    steps = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(steps), "left")
    stay, source = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int32)
    value = np.zeros((len(length), scores.shape[1]), np.float32)
    for t in range(steps):
        n, at = active[t], begin[: active[t]] + t
        now = value[:n]
        source[at] = top = now.argmax(1)
        moved = now[np.arange(n), top][:, None] - switch
        stay[at] = now >= moved
        value[:n] = np.maximum(now, moved) + scores[at]
    path, state = np.zeros(len(scores), np.int32), value.argmax(1)
    for t in range(steps - 1, -1, -1):
        n, at = active[t], begin[: active[t]] + t
        path[at] = now = state[:n]
        state[:n] = np.where(stay[at, now], now, source[at])
    return path


_OUT = "lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"


def detect(docs: DataFrame, model: LanguageModel, switch: float = 12.0, key: str = "doc_id") -> DataFrame:
    """Main language of each whole ``text``, its share of the letters, and the spans of each language.

    Words are runs of letters, counted from 0. A null text, or one without any
    letter, has the language ``und``, score 0 and no spans. Equal texts get equal
    results, and the language with the most letters wins, the first by name on a
    tie. Other columns than the key are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letter = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    rows = docs.select(key, has_letter.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table, written_in = shared.value
        n_languages = len(languages)
        for batch in ts.slices(batches, "text"):
            n = batch.num_rows
            words, script, bins, groups = _words(batch.column("text"))
            scores = np.zeros((len(script), n_languages), np.float32)
            if len(script):
                for k in range(n_languages):
                    scores[:, k] = np.add.reduceat(table[bins, k], groups)
                scores[~written_in[script] & written_in.any(1)[script][:, None]] -= 100
            first = ts.runs(words.row, n)
            path = best_path(scores, first, switch) if n_languages else np.zeros(0, int)
            weight = np.bincount(words.row * n_languages + path, words.end - words.start, n * n_languages)
            weight = weight.reshape(n, n_languages)
            top = weight.argmax(1) if n_languages else np.zeros(n, int)
            known = weight.sum(1) > 0
            share = np.where(known, weight[np.arange(n), top] / np.maximum(weight.sum(1), 1), 0.0)

            new = np.ones(len(path), bool)
            new[1:] = (path[1:] != path[:-1]) | (words.row[1:] != words.row[:-1])
            at = np.flatnonzero(new)
            names = pa.array([*languages, "und"])
            spans = pa.StructArray.from_arrays(
                [names.take(pa.array(path[at])), pa.array(at - first[words.row[at]]), pa.array(np.diff(at, append=len(path)))],
                ["lang", "first_word", "n_words"],
            )
            cuts = pa.array(ts.runs(words.row[at], n), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key),
                    names.take(pa.array(np.where(known, top, n_languages))),
                    pa.array(share),
                    pa.ListArray.from_arrays(cuts, spans),
                ],
                [key, "lang_pred", "score", "spans"],
            )

    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, {_OUT}")
