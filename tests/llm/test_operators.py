"""Text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from streakline.llm import (
    byte_bpe, html_text, language_id, licenses, near_duplicates, packing, quality_model, quality_rules, token_counts, vector_search,
)
from streakline.llm.components import connected_components
from streakline.llm.sampling import class_sample, in_share

FOLDER = Path(os.environ["TOKENIZER_DIR"])
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
TEXT = " ".join(random.Random(5).choices(WORDS, k=90))
ROWS = [
    (1, TEXT), (2, TEXT), (3, TEXT.upper() + " end"), (4, None), (5, ""), (6, "  \n\t "), (7, "one two"), (8, "one two"),
    (9, "é 日本語 \u00a0 x\x01y"), (10, "word " * 9000), (10, "word " * 9000), (None, "no key"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated, null, empty and long texts, and columns whose names the operators use themselves."""
    rows = [(i, text, "en", "host", 7) for i, text in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row long")


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_ranks(str(FOLDER / "byte_bpe_multi_50k.tiktoken"))


def test_byte_bpe_round_trip(docs, vocabulary):
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    for found in (byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary), byte_bpe.encode(docs, vocabulary, decoded=True)):
        got = sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded).decode()) for r in found.collect())
        assert got == sorted((i or 0, public.encode_ordinary(t or ""), t or "") for i, t in ROWS)


def test_packing_keeps_every_id_once(docs):
    definition = (FOLDER / "word_bpe_49k.json").read_text()
    public = Tokenizer.from_str(definition)
    rows = packing.pack(docs.where("doc_id < 10"), definition, end_id=2).collect()
    for doc_id, text in [x for x in ROWS if x[0] and x[0] < 10]:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = [i for r in own for i in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == public.encode(text or "", add_special_tokens=False).ids + [2]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 4096


def test_words_are_encoded_once_whatever_signs_stand_beside_them():
    """On made-up texts whose words touch digits, signs, apostrophes and combining characters."""
    definition = (FOLDER / "word_bpe_49k.json").read_text()
    words, whole, draw = packing.WordTokenizer(definition), Tokenizer.from_str(definition), random.Random(8)
    words.encode_column(pa.array(["alpha alpha, (alpha) alpha2025 Alpha."]))
    assert set(words.cache.known) == {b"alpha", b",", b"(", b")", b"2", b"0", b"5", b"."}

    signs = [*"abStZ09 '',.=<>-_\n\x01\x7f", "'s", "'re", "'LL", "\u0301", "\u0338", "é", "ß", "İ", "—", "²", "\u00a0", "don't"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(25))) for _ in range(5000)]
    ids, ends = words.encode_column(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [whole.encode(x, add_special_tokens=False).ids for x in texts]


def test_near_duplicates(docs, spark):
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, None: None}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_of_a_row_without_id(spark):
    rows = [(None, TEXT), (8, TEXT), (9, TEXT), (3, TEXT + " end")]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in found] == [3] * 4


def test_near_duplicates_match_all_pairs(spark):
    """Chains of edited copies, with similarities on both sides of the threshold."""
    draw, texts = random.Random(1), []
    for _ in range(12):
        words = draw.choices(WORDS, k=draw.randint(5, 150))
        for _ in range(8):
            words = list(words)
            words[draw.randrange(len(words))] = draw.choice(["new", "other", *WORDS])
            texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if x == old else x for x in root]
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.component_id for r in sorted(rows)] == root


def test_connected_components(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 30)] + [(50, 41), (60, 60)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {k: 1 for k in range(1, 31)} | {41: 41, 50: 41}


def test_quality_rules(docs, spark):
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    assert (found[1].n_words, found[1].word_chars, found[1].kept) == (90, len(TEXT.replace(" ", "")), True)
    assert found[10].n_repeat_words == 9000 and found[10].base_failed and not found[4].kept and found[6].n_words == 0
    draw = random.Random(2)
    own = [" ".join(f"{w}{draw.random()}" for w in draw.choices(WORDS, k=250)) for _ in range(40)] + ["empty page", "no entry"]
    menu = "\n".join(" ".join(w + end for w in WORDS) for end in "abcd")
    pages = spark.createDataFrame([(i, "h", f"{menu}\n{x}") for i, x in enumerate(own)], "doc_id long, source string, text string")
    verdicts = {r.doc_id: r for r in quality_rules.quality_verdicts(pages).collect()}
    assert {i for i, r in verdicts.items() if not r.kept} == {40, 41} and not verdicts[40].base_failed


def test_corpus_stages_judge_each_row_by_itself(spark):
    draw = random.Random(7)
    a, b, c = (" ".join(f"w{draw.random()}" for _ in range(60)) for _ in range(3))
    make = lambda rows: spark.createDataFrame([(i, text, "h") for i, text in rows], "doc_id long, text string, source string")
    by_text = lambda df: sorted((r.doc_id or 0, r.text or "") for r in df.collect())
    kept = corpus_pipeline.keep_by_rules(spark, make([(None, a), (None, "short"), (5, b), (5, "short")]), "")
    assert by_text(kept) == [(0, a), (5, b)]
    rows = [(None, a), (5, b), (5, c), (5, c), (6, b + " end"), (None, c), (7, ""), (7, None), (7, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, make(rows), "")
    assert by_text(kept) == sorted([(0, a), (5, b), (5, c), (7, ""), (7, ""), (7, "")])


def test_boilerplate_on_hosts_of_mostly_template_and_copies(spark):
    """Made-up pages: a menu makes up three quarters of each, and one page has many near copies."""
    draw = random.Random(6)
    new = lambda n: " ".join(f"w{draw.random()}" for _ in range(n))
    menu = "\n".join(new(25) for _ in range(6))
    article = [new(20) for _ in range(20)]
    pages = [("menu", f"{menu}\n{new(50)}") for _ in range(60)]
    pages += [("copies", "\n".join([*article[:k], new(20), *article[k + 1 :]])) for k in range(20) for _ in range(5)]
    pages += [("both", f"{menu}\n{new(50)}") for _ in range(30)] + [("both", f"{menu}\n{' '.join(article)}")] * 200
    rows = spark.createDataFrame([(i, *x) for i, x in enumerate(pages)], "doc_id long, source string, text string")
    kept = {r.doc_id for r in quality_rules.quality_verdicts(rows).collect() if r.kept}
    assert kept == {i for i, (host, text) in enumerate(pages) if host == "copies" or article[0] in text}


def test_licenses(spark):
    texts = ["All rights  reserved. Cc-BY x cc by", "Released under the MIT License.", "the license under mit", None]
    found = [tuple(r)[1:7] for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert found[0] == (8, 3, 0, 6, "cc-by,reserved", "cc-by,reserved")
    assert found[1] == (5, 0, None, None, "", "mit") and found[2][5] == "" and found[3] == (0, 0, None, None, "", "")


def test_first_licence_phrase_after_emoji(spark):
    row = spark.createDataFrame([(1, "\U0001f600" * 30 + " one two. All rights reserved, cc by")], "doc_id long, text string")
    found = licenses.find_licenses(row).first()
    assert (found.n_words, found.first_word, found.last_word) == (8, 3, 6)


def test_wrapped_and_scattered_licence_notices(spark):
    mit = """// Permission is hereby granted, free of charge, to any person obtaining a copy
        // of this software and associated documentation files (the "Software"), to deal"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
        * modification, are permitted provided that the following conditions are met:"""
    scattered = f" {TEXT} ".join("released into the public domain".split())
    texts = [mit, bsd, f"{TEXT} x y {mit} {TEXT}", scattered, *(f"{'w ' * k}{bsd}" for k in range(80, 125))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.labels for r in licenses.find_licenses(rows).orderBy("doc_id").collect()]
    assert found == ["mit", "bsd", "mit", "", *["bsd"] * 45]


def test_language_spans(spark):
    draw, make = random.Random(3), {"aa": "kala mena tolu visa", "bb": "strong bridge church thrift"}
    text = lambda lang, n: " ".join(draw.choices(make[lang].split(), k=n))
    model = language_id.fit(spark.createDataFrame([(i, text(lang, 50), lang) for i in range(20) for lang in make], "doc_id long, text string, lang string"))
    mixed = spark.createDataFrame([(1, text("aa", 30) + ". " + text("bb", 60)), (2, "12 !"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.detect(mixed, model).collect()}
    assert found[1].lang_pred == "bb" and [tuple(s) for s in found[1].spans] == [("aa", 0, 30), ("bb", 30, 60)]
    assert found[2].lang_pred == found[3].lang_pred == "und" and found[3].score == 0


def test_quality_model_ranks_new_texts(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(WORDS, k=40)) if i % 2 else " ".join(draw.choices(["BUY!!", "NOW$$", "WIN**"], k=40)), i % 2) for i in range(300)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.fit(made.where("doc_id < 200").drop("quality"), made.where("doc_id < 200"))
    found = quality_model.score(made.where("doc_id >= 200"), model).collect()
    assert min(r.quality_score for r in found if r.quality) > max(r.quality_score for r in found if not r.quality)
    assert quality_model.score(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first().quality_score is not None


def test_main_text(spark):
    page = "<nav><li>Menu</nav><article><h1>On &amp; on</h1><p>Some <b>bold</b>\n text<p>More</article><footer>Bye</footer>"
    rows = [(i, page.replace("Some", f"Some {WORDS[i % 19]}")) for i in range(60)] + [(60, None), (61, "<script>x")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = {r.page_id: r.text for r in html_text.extract(pages, html_text.fit(pages)).collect()}
    assert found[0] == "On & on\n\nSome alpha bold text\n\nMore" and found[60] == found[61] == ""


def test_page_text_is_whole_after_unclosed_and_unknown_tags():
    text = lambda html: " ".join(x.text for x in html_text.blocks(html))
    for tag in ("<svg class='a'/>", "<button>", "<select>", "<svg-icon></svg-icon>", "<title-bar>", "<!-->"):
        assert text(f"<article><p>One</p>{tag}<p>Two</article><p>Three") == "One Two Three"
    assert text("<p>One <button><p>no</p></button>two<svg><title/><g><path/></svg> three<script>'</p>'</script>") == "One two three"
    assert [x.path for x in html_text.blocks(f"<nav>{'<i>' * 500}Menu</nav>Text")][1] == []


def test_vector_search(spark):
    draw = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(300)] + [(300, None), (301, [None] * 8), (302, [float("nan")] * 8)]
    vectors += [(303, vectors[7][1])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = vector_search.top_products(table, F.col("vec_id") % 50 == 0, query_block=3, vector_block=70)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors if i < 300 or i == 303}
    want = []
    for i in range(0, 300, 50):
        best = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:5]
        want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_vector_search_skips_blocks_of_short_vectors(spark, monkeypatch):
    """Vectors of very different lengths: few of the short ones are compared, and the result stays exact."""
    draw = np.random.default_rng(1)
    whole = {i: np.floor(256 * draw.normal(size=8) * (10 if i % 7 == 0 else 0.1)).astype(int) for i in range(400)}
    whole |= {400 + i: whole[7] for i in range(9)}
    table = spark.createDataFrame([(i, [x / 256 for x in map(int, v)]) for i, v in whole.items()], "vec_id long, embedding array<double>")
    compared = spark.sparkContext.accumulator(0)
    plain = vector_search.best_products

    def counted(query_ids, queries, vec_ids, *rest):
        compared.add(len(query_ids) * len(vec_ids))
        return plain(query_ids, queries, vec_ids, *rest)

    monkeypatch.setattr(vector_search, "best_products", counted)
    got = vector_search.top_products(table, F.col("vec_id") % 49 == 0, query_block=3, vector_block=70).collect()
    want = []
    for i in range(0, 409, 49):
        best = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:5]
        want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    assert sorted(tuple(r) for r in got) == want
    assert 0 < compared.value < len(range(0, 409, 49)) * len(whole) / 2
    assert vector_search.top_products(table.where("false"), F.col("vec_id") % 49 == 0).isEmpty()


def test_counts_after_edits(docs, vocabulary):
    bpe = byte_bpe.ByteBpe(vocabulary)
    edits = "array(named_struct('start', 3, 'length', 4, 'text', 'new words '), named_struct('start', 999999, 'length', 1, 'text', ' end'), null)"
    found = token_counts.count_after_edits(docs.withColumn("edits", F.expr(edits)), vocabulary, size=20).collect()
    want = []
    for doc_id, text in ROWS:
        text = text or ""
        new = text[:3] + "new words " + text[7:] + " end"
        want.append((doc_id or 0, len(bpe.encode_text(text)), len(bpe.encode_text(new)), len(new)))
    assert sorted((r.doc_id or 0, *tuple(r)[1:4]) for r in found) == sorted(want)


def test_unclosed_elements_end_at_the_next_one():
    paths = lambda html: [(x.text, [name for name in x.path if name not in ("html", "body")]) for x in html_text.blocks(html)]
    deep = "<div><b><i><u><s><em><a><span><q>"
    assert paths(f"<ul><li>{deep}one<li>two<ul><li>three</ul><li>four</ul>") == [
        ("one", ["ul", "li", "div", "b", "i", "u", "s", "em", "a", "span", "q"]),
        ("two", ["ul", "li"]), ("three", ["ul", "li", "ul", "li"]), ("four", ["ul", "li"]),
    ]
    assert paths("<p>one<p>two<div class=comments><p>three</div><p>four") == [
        ("one", ["p"]), ("two", ["p"]), ("three", ["div", "comments", "p"]), ("four", ["p"]),
    ]


def test_tiny_samples_hold_rows_of_each_class(spark):
    """Shares under a millionth still choose rows, about as many as asked for."""
    rows = spark.range(4_000_000)
    assert 5 <= rows.where(in_share(2e-5 / 4, "id")).count() <= 45
    labelled = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(4000)], "doc_id long, lang string")
    chosen, sizes = class_sample(labelled, "lang", 50)
    found = {r.lang: r["count"] for r in chosen.groupBy("lang").count().collect()}
    assert sizes == {"a": 2000, "b": 2000} and all(25 <= found[x] <= 80 for x in "ab")
