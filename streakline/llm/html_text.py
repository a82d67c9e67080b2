"""Extract the main text of web pages with a recurrent network over their blocks.

A page becomes a sequence of text blocks, each with the tags and class names
around it. A bidirectional LSTM reads the sequence and tells for each block
whether it belongs to the article, so a block is judged by its whole page. The
network learns from a sample of the pages themselves, where well-known tags and
class names say what a block is. Made-up blocks and renamed containers are added
there, so that it also knows layouts which the sample lacks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.llm import text_scan as ts
from streakline.llm.sampling import in_share

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)(?:((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[^>]*+>)"""
    r"|<[!?][^>]*+>",
    re.I | re.S,
)
#: Elements without tags inside: only their end tag or the end of the page ends them.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>", re.I) for tag in "script style title textarea iframe".split()}
#: Elements whose text isn't part of the page's text. One that is never closed hides nothing.
SKIPPED = set("template noscript svg select button".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup td th time tt u var br wbr img".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new sibling closes.
CLOSES_SELF = set("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
#: Elements that hold nothing but text and inline elements.
TEXTUAL = set("p h1 h2 h3 h4 h5 h6".split())
#: Elements that can hold another list item or cell inside one.
HOLDERS = set("ul ol menu dl table select section article aside nav header footer main form".split())

#: What tags and class names say about the text inside, for the training pages.
ARTICLE = "article main content post entry story body-text article-body post-content".split()
OTHER = (
    "nav menu header footer aside sidebar ad ads advert banner promo sponsored cookie notice consent alert popup form "
    "newsletter subscribe signup login search comment comments reply disqus share social related breadcrumb pagination "
    "copyright tags widget toolbar"
).split()

_PATHS, _WORDS, _DEPTH, _HIDDEN = 1024, 4096, 16, 24


class Block(NamedTuple):
    path: list[str]
    text: str


def blocks(html: str) -> list[Block]:
    """Text blocks in page order, with the tags and names of the elements around each."""
    found: list[Block] = []
    parts: list[str] = []
    # For a skipped element, the last item is what had been read before it.
    stack: list[tuple[str, list[str], tuple | None]] = []
    is_open: Counter[str] = Counter()
    path: list[str] = []

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(path, text))
        parts.clear()

    def add(text: str) -> None:
        nonlocal path
        if text and not parts:
            path = [name for _, names, _ in stack for name in names]
        if text:
            parts.append(text)

    def leave(tag: str) -> None:
        nonlocal path
        if not is_open[tag]:
            return
        name = None
        while name != tag:
            name, _, before = stack.pop()
            is_open[name] -= 1
        if before:
            n_found, parts[:], path = before
            del found[n_found:]

    def is_within(tag: str) -> bool:
        """Whether such an element is still open and would end here: none that may hold another one lies between."""
        for name, _, before in reversed(stack if is_open[tag] else []):
            if name == tag or before or name in HOLDERS or (tag in TEXTUAL and name not in INLINE):
                return name == tag
        return False

    at = 0
    while match := _TOKEN.search(html, at):
        add(html[at : match.start()])
        at = match.end()
        tag, attributes = (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if not match[1]:
            if attributes.endswith("/") and (tag == "svg" or is_open["svg"]):
                continue
            if tag in _RAW:
                end = _RAW[tag].search(html, at)
                at = end.end() if end else len(html)
                continue
        skipped = tag in SKIPPED and not match[1]
        if tag not in INLINE and not skipped:
            close()
        elif tag in ("br", "td", "th") and parts:
            parts.append(" ")
        if match[1]:
            leave(tag)
        elif tag not in VOID:
            if tag not in INLINE and is_within("p"):
                leave("p")
            if tag in CLOSES_SELF and is_within(tag):
                leave(tag)
            names = [w for x in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", x.lower()) if w] if attributes else []
            stack.append((tag, [tag, *names], (len(found), list(parts), path) if skipped else None))
            is_open[tag] += 1
    add(html[at:])
    close()
    return found


def _features(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each page's blocks begin, the path bins of all blocks and where those begin, and text vectors."""
    first = np.concatenate([[0], np.cumsum([len(x) for x in pages])]).astype(np.int64)
    every = [x for page in pages for x in page]
    known: dict[str, int] = {}
    bins = []
    for x in every:
        for name in x.path or ["body"]:
            if name not in known:
                known[name] = zlib.crc32(name.encode()) % _PATHS
            bins.append(known[name])
    begin = np.concatenate([[0], np.cumsum([len(x.path) or 1 for x in every])[:-1]]).astype(np.int64)
    data, offsets = ts.scan(pa.array([x.text for x in every], pa.string()))
    words = ts.spans(data, offsets, ~ts.among(ts.SPACES))
    table = np.random.default_rng(2).normal(0, 1, (_WORDS, _DEPTH)).astype(np.float32)
    text = np.zeros((len(every), _DEPTH + 1), np.float32)
    if every:
        kind = (ts.hashes(ts.LOWER[data], words.start, words.end) % np.uint64(_WORDS)).astype(np.int64)
        count = np.bincount(words.row, minlength=len(every))
        text[:, :_DEPTH] = np.add.reduceat(table[kind], ts.runs(words.row, len(every))[:-1]) / np.maximum(count, 1)[:, None]
        text[:, _DEPTH] = np.log1p(count) / 4
    return first, np.array(bins, np.int64), begin, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Steps:
    """The blocks that all pages read at each step, the longest pages first."""

    def __init__(self, first: np.ndarray, backward: bool):
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        self.steps = int(length.max()) if len(length) else 0
        active = np.searchsorted(-length[order], -np.arange(self.steps), "left")
        start, move = (first[1:][order] - 1, -1) if backward else (first[:-1][order], 1)
        self.at = [start[:n] + move * t for t, n in enumerate(active)]


def _read(inputs: np.ndarray, loop: np.ndarray, steps: _Steps) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one direction: the gates, cells and outputs of every block."""
    size = loop.shape[0]
    gates, cells, outs = np.empty_like(inputs), np.zeros((len(inputs), size), np.float32), np.zeros((len(inputs), size), np.float32)
    for t, at in enumerate(steps.at):
        z = inputs[at]
        if t:
            before = steps.at[t - 1][: len(at)]
            z = z + outs[before] @ loop
        z[:, : 3 * size], z[:, 3 * size :] = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        cell = z[:, :size] * z[:, 3 * size :]
        if t:
            cell += z[:, size : 2 * size] * cells[before]
        gates[at], cells[at], outs[at] = z, cell, z[:, 2 * size : 3 * size] * np.tanh(cell)
    return gates, cells, outs


def _unread(slope: np.ndarray, loop: np.ndarray, steps: _Steps, run: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the inputs and of the loop weights, given the slope of every output."""
    gates, cells, outs = run
    size = loop.shape[0]
    to_inputs, to_loop = np.zeros_like(gates), np.zeros_like(loop)
    slope, cell_slope = slope.copy(), np.zeros_like(cells)
    for t in range(steps.steps - 1, -1, -1):
        at = steps.at[t]
        i, f, o, new = (gates[at][:, k * size : (k + 1) * size] for k in range(4))
        bent = np.tanh(cells[at])
        here = cell_slope[at] + slope[at] * o * (1 - bent**2)
        before = steps.at[t - 1][: len(at)] if t else None
        old = cells[before] if t else 0.0
        z = np.hstack([here * new * i * (1 - i), here * old * f * (1 - f), slope[at] * bent * o * (1 - o), here * i * (1 - new**2)])
        to_inputs[at] = z
        if t:
            cell_slope[before] += here * f
            slope[before] += z @ loop.T
            to_loop += outs[before].T @ z
    return to_inputs, to_loop


class BlockLabeller:
    """A bidirectional LSTM that gives each block the probability of being article text."""

    def __init__(self) -> None:
        draw, wide = np.random.default_rng(3), 4 * _HIDDEN
        shapes = [(_PATHS, 2 * wide), (_DEPTH + 1, 2 * wide), (1, 2 * wide), (_HIDDEN, wide), (_HIDDEN, wide), (2 * _HIDDEN, 1), (1, 1)]
        self.weights = [draw.normal(0, 0.1, x).astype(np.float32) for x in shapes]

    def _run(self, pages: list[list[Block]]) -> tuple:
        first, bins, begin, text = _features(pages)
        paths, texts, bias, ahead, back, out, level = self.weights
        inputs = np.add.reduceat(paths[bins], begin) + text @ texts + bias
        half = inputs.shape[1] // 2
        steps = _Steps(first, False), _Steps(first, True)
        runs = _read(inputs[:, :half], ahead, steps[0]), _read(inputs[:, half:], back, steps[1])
        both = np.hstack([runs[0][2], runs[1][2]])
        return first, bins, begin, text, steps, runs, both, _sigmoid(both @ out + level)[:, 0]

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, the probability of each of its blocks."""
        if not any(pages):
            return [np.zeros(0) for _ in pages]
        first, *_, found = self._run(pages)
        return np.split(found, first[1:-1])

    def slopes(self, pages: list[list[Block]], truth: np.ndarray) -> list[np.ndarray]:
        """Slopes of the cross entropy; blocks with a truth below 0 don't count."""
        _, bins, begin, text, steps, runs, both, found = self._run(pages)
        error = np.where(truth < 0, 0, found - truth).astype(np.float32)[:, None] / max(1, int((truth >= 0).sum()))
        out = self.weights[5]
        slope = error @ out.T
        ahead, to_ahead = _unread(slope[:, :_HIDDEN], self.weights[3], steps[0], runs[0])
        back, to_back = _unread(slope[:, _HIDDEN:], self.weights[4], steps[1], runs[1])
        inputs = np.hstack([ahead, back])
        paths = np.zeros_like(self.weights[0])
        np.add.at(paths, bins, np.repeat(inputs, np.diff(begin, append=len(bins)), axis=0))
        return [paths, text.T @ inputs, inputs.sum(0, keepdims=True), to_ahead, to_back, both.T @ error, error.sum(0, keepdims=True)]


def _truth(path: list[str]) -> int:
    """What the innermost telling name around a block says: 1 article, 0 other, -1 unknown."""
    return next((int(name in ARTICLE) for name in reversed(path) if name in ARTICLE or name in OTHER), -1)


def _varied(page: list[Block], spare: list[str], draw: np.random.Generator) -> tuple[list[Block], list[int]]:
    """The page with other container names and with more blocks that don't belong to the article."""
    article = ["div", str(draw.choice(ARTICLE))] if draw.random() < 0.5 else ["article"]
    made = [Block([y for name in x.path for y in (article if name == "article" else [name])], x.text) for x in page]
    labels = [_truth(x.path) for x in page]
    for _ in range(draw.integers(0, 6)):
        around = [["html", "body"], ["html", "body", *article]][draw.integers(0, 2)]
        tag, name = draw.choice(["div", "section", "ul", "p"]), str(draw.choice(OTHER))
        inner = [[name], [tag, name], [tag, name, "p"], [name, "li", "a"]][draw.integers(0, 4)]
        at = int(draw.integers(0, len(made) + 1))
        for k in draw.integers(0, len(spare), draw.integers(1, 4)):
            made.insert(at, Block([*around, *inner], spare[k]))
            labels.insert(at, 0)
    return made, labels


def fit(pages: DataFrame, n_pages: int = 400, rounds: int = 8) -> BlockLabeller:
    """Train the labeller on about ``n_pages`` pages, which the driver reads."""
    known = pages.where("html IS NOT NULL")
    share = min(1.0, n_pages / max(1, known.count()))
    # Equal pages are told apart by their other columns, so that they aren't all chosen or all left out.
    keys = [name for name, kind in known.dtypes if "map<" not in kind]
    chosen = known.where(in_share(share, *keys)).select("html")
    sample = [blocks(row.html) for row in chosen.limit(2 * n_pages).collect()]
    sample = sorted(x for x in sample if x)
    labeller, draw, step = BlockLabeller(), np.random.default_rng(4), 0
    spare = [x.text for page in sample for x in page] or ["-"]
    mean, square = ([np.zeros_like(w) for w in labeller.weights] for _ in range(2))
    for _ in range(rounds):
        order = draw.permutation(len(sample))
        for at in range(0, len(sample), 16):
            made = [_varied(sample[i], spare, draw) for i in order[at : at + 16]]
            slopes = labeller.slopes([x for x, _ in made], np.array([y for _, labels in made for y in labels]))
            step += 1
            for w, g, m, s in zip(labeller.weights, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return labeller


def extract(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """All columns of the pages and ``text``, the main text of each whole ``html``.

    Character references are decoded, white space inside a block becomes one
    space, and the article's blocks are joined by an empty line. A null, empty or
    article-free page has the text "". Equal pages get equal texts. A column that
    is already called ``text`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)
    rows = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ts.slices(batches, "html"):
            found = [blocks(x or "") for x in batch.column("html").to_pylist()]
            chances = shared.value.label(found)
            texts = ["\n\n".join(x.text for x, p in zip(page, chance) if p >= 0.5) for page, chance in zip(found, chances)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{kinds}, text string")
