"""Find licence statements in whole texts: fixed phrases, and passages that hold a known notice.

Passages are compared with notices as sets of words, whatever line breaks and
comment marks stand between the words. A passage matches a notice if it is about
as long and holds at least a given share of the notice's words. Texts are cut into
overlapping pieces, so that every passage lies in one of them. Words are ordered by
how many pieces hold them, rarest first, and a piece is compared only with notices
one of whose first words it holds: any match must hold one of them. All of it runs
on built-in functions.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.llm.storage import stored

#: Phrases that always get their label, wherever their words follow each other.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Licence notices and their labels. A licence can have several notices.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "released into the public domain": "public-domain",
}

# Letters A-Z count as lower case, so they belong to words.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _phrase(words: str) -> str:
    """Pattern of one phrase as whole words, with any gaps between them."""
    return f"(?<!{_WORD})(?:{words.replace(' ', _GAP + '++')})(?!{_WORD})"


def _words(text: Column) -> Column:
    """Number of words; splitting is many times faster on long texts than counting matches."""
    return F.size(F.array_remove(F.split(text, f"{_GAP}+"), "")).cast("long")


def phrase_places(docs: DataFrame) -> DataFrame:
    """Adds the number of words and of phrases in ``text``, the phrases' first and last word, and their labels."""
    text, anywhere = F.col("text"), f"(?i)(?:{'|'.join(map(_phrase, PHRASES))})"
    # Only texts that hold the first word of a phrase are searched with patterns.
    lower = F.lower("text")
    possible = reduce(Column.__or__, [lower.contains(words.split()[0]) for words in PHRASES])
    counted = docs.withColumn("n_words", _words(text)).withColumn(
        "n_base", F.when(possible, F.regexp_count(text, F.lit(anywhere)).cast("long")).otherwise(0)
    )
    before_first = F.regexp_extract(text, f"(?s)^(.*?){anywhere}", 1)
    before_last = F.regexp_extract(text, f"(?s)^(.*){anywhere}", 1)
    labels = [F.when(text.rlike(f"(?i){_phrase(words)}"), label) for words, label in PHRASES.items()]
    there = F.col("n_base") > 0
    return (
        counted.withColumn("first_word", F.when(there, _words(before_first)))
        .withColumn("last_word", F.when(there, _words(before_last)))
        .withColumn("base", F.when(there, F.array_compact(F.array(*labels))).otherwise(F.array().cast("array<string>")))
    )


def _longest(words: int) -> int:
    """Words of the longest passage that is compared with a notice of so many words."""
    return words + words // 4


def pieces(text: Column, overlap: int, step: int = 100) -> Column:
    """Pieces of the text that begin every ``step`` words and run ``overlap`` words into the next one."""
    word = f"{_WORD}++{_GAP}*+"
    return F.regexp_extract_all(text, F.lit(f"(?=((?:{word}){{1,{step + overlap}}}+))(?:{word}){{1,{step}}}+"), F.lit(1))


def matching_notices(texts: DataFrame, notices: dict[str, str], share: float) -> DataFrame:
    """Pairs of a text and a notice of whose words a passage of the text holds at least ``share``.

    ``texts`` has a ``text`` and any other columns, which are kept beside the
    notice's ``label`` and the share that the passage ``holds``. A pair can come
    several times.
    """
    spark = texts.sparkSession
    sets = {notice: set(notice.split()) for notice in notices}
    needed = {notice: ceil(share * len(words) - 1e-9) for notice, words in sets.items()}
    vocabulary = sorted(set().union(*sets.values()))
    array = lambda words: F.array(*map(F.lit, words))

    overlap = max(_longest(len(notice.split())) for notice in notices)
    words = F.transform(pieces(F.col("text"), overlap), lambda piece: F.split(F.lower(piece), f"{_GAP}+"))
    cut = texts.withColumn("words", F.explode(words)).drop("text")
    # Exploded, so that the conditions below don't each compute it anew.
    held = cut.withColumn("held", F.explode(F.array(F.array_intersect(array(vocabulary), "words"))))
    # Few pieces hold enough of any notice.
    enough = [F.size(F.array_intersect("held", array(sorted(sets[x])))) >= needed[x] for x in notices]
    held = stored(held.where(F.size("held") >= min(needed.values())).where(reduce(Column.__or__, enough)))
    counts = {r.word: r["count"] for r in held.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))

    prefixes = []
    for notice, label in notices.items():
        ordered = sorted(sets[notice], key=order.index)
        for place, word in enumerate(ordered[: len(ordered) - needed[notice] + 1]):
            prefixes.append((word, label, ordered, needed[notice], len(ordered) - place, _longest(len(notice.split()))))
    first_words = spark.createDataFrame(prefixes, "word string, label string, notice array<string>, needed int, rest int, longest int")

    # A passage begins at each word, the last ones being shorter.
    passages = F.transform(F.sequence(F.lit(1), F.size("words")), lambda at: F.size(F.array_intersect("notice", F.slice("words", at, F.col("longest")))))
    return (
        held.withColumn("held", F.array_intersect(array(order), "held"))
        .select("*", F.posexplode("held").alias("place", "word"))
        .join(F.broadcast(first_words), "word")
        # What follows the shared word on either side must still be enough.
        .where(F.least(F.size("held") - F.col("place"), "rest") >= F.col("needed"))
        .where(F.size(F.array_intersect("notice", "held")) >= F.col("needed"))
        .withColumn("holds", F.array_max(passages))
        .where("holds >= needed")
        .withColumn("holds", F.col("holds") / F.size("notice"))
        .drop("words", "held", "place", "word", "notice", "needed", "rest", "longest")
    )


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, share: float = 0.9) -> DataFrame:
    """Licence phrases and notices of each whole ``text``.

    Gives n_words, n_base (places of the fixed phrases), the first and last such
    place as a word number, base_labels and labels (comma-joined, sorted), and a
    score: 1 with a fixed phrase, else the largest share of a notice that one
    passage holds, or 0. A null or empty text has no words, no labels and score 0. Rows
    with equal ids and texts get equal results, and other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = (
        matching_notices(rows.select("_row", "text"), notices, share)
        .groupBy("_row")
        .agg(F.collect_set("label").alias("extra"), F.max("holds").alias("holds"))
    )
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    extra = F.coalesce("extra", F.array().cast("array<string>"))
    return (
        phrase_places(rows)
        .join(found, "_row", "left")
        .select(
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            joined("base").alias("base_labels"),
            joined(F.array_union("base", extra)).alias("labels"),
            F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("holds", F.lit(0.0))).alias("score"),
        )
    )
