"""Find personal data in whole texts, with labelers that vote and learn how far to trust each.

Patterns with fixed rules find mail and IP addresses, card numbers and international
phone numbers; these spans always count. Looser patterns propose more: names, account
and identity numbers, and local phone numbers. For every span, labelers look at its form, at lists of known
values and at the words around it, and vote for or against personal data, or
abstain. Nobody has labelled the texts, so the labelers' reliabilities are estimated from
how they agree (expectation maximisation). The span classifier is then trained on the
resulting probabilities and decides which of the proposed spans count.

All of it runs on built-in functions. Each text is searched where it lies; only counts of
equal vote patterns, a few thousand rows at most, are brought together.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from streakline.llm.storage import stored

_MAIL = r"[A-Za-z0-9._%+-]"
#: Kinds with fixed rules. Runs of characters are tried from their first one only, so long ones take linear time.
RULES = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Common first names, which mark a name without a title.
FIRST_NAMES = """
Alice Andrea Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Christine Claudia Daniel David Elena
Elizabeth Emily Emma Eva Felix Francisco George Hans Isabelle James Javier Jean Jennifer John Jose Juan Julia
Karin Laura Linda Louis Lucas Maria Marie Martin Mary Michael Monika Nicolas Olivia Patricia Paul Peter Pierre
Robert Sarah Sofia Stefan Susan Thomas Ursula William Wolfgang
""".split()
_NAME = r"\p{Lu}[\p{L}'-]++"
#: Kinds that are only proposed.
PROPOSALS = {
    "name": rf"(?<![\p{{L}}\p{{N}}])(?:(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Señora?)\b\.?+ {_NAME}(?: {_NAME})?+|(?:{'|'.join(FIRST_NAMES)}) {_NAME})",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9+.(-])(?<![0-9)][ -])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9]{3}[ -]?[0-9]{3,5}(?![0-9]|[ .-][0-9])",
}
KINDS = [*RULES, *PROPOSALS]

#: Words that announce personal data, and words that announce other numbers.
CUES = "mail|contact|kontakt|contacto|call|phone|tel|telefon|teléfono|téléphone|mobile|handy|fax|card|karte|tarjeta|carte|account|konto|cuenta|compte|iban|ssn|passport|name|born|address|adresse|dirección|dear|from"
COUNTER_CUES = "version|order|invoice|isbn|issn|section|chapter|page|part|serial|model|example|rechnung|bestellung|factura|pedido|facture|commande"
#: Hosts and numbers that belong to no one.
RESERVED = r"@(?:.*\.)?(?:example\.(?:com|org|net)|[^.]*\.?(?:test|invalid|localhost))$|^(?:0|10|127|192\.168|255)\.|^4(?:1{15}|242424242424242)$|555-?01[0-9]{2}$"
#: Hosts that mostly serve private mailboxes, and first names.
PRIVATE = rf"@(?:gmail|googlemail|yahoo|hotmail|outlook|icloud|proton|gmx|web|orange|free|laposte|telefonica)\.[a-z.]+$|^(?:.*\s)?(?:{'|'.join(FIRST_NAMES)})\s"
#: The usual forms of each kind, stricter than the pattern that finds it.
FORMS = {
    "email": r"^[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,24}$",
    "ip": r"^(?:[1-9][0-9]*|0)(?:\.(?:[1-9][0-9]*|0)){3}$",
    "card": r"^[3-6][0-9]{3}(?:[ -]?[0-9]{4}){3}",
    "phone": r"^\+[1-9][0-9]{0,2}[ (-]",
    "name": r"^\p{Lu}\p{Ll}+\.? \p{Lu}\p{Ll}",
    "account": r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "identity": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "local_phone": r"^(?:\(|0|[2-9][0-9]{2}-)",
}
LABELERS = ["form", "known", "announced", "company"]
#: Characters of the text on each side of a span that labelers see.
_AROUND = 40


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def _running(values: Column, block: int = 128) -> Column:
    """Sum of the values up to each one; whole blocks are summed first, so that long arrays don't take quadratic time."""

    def with_blocks(values: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.ceil(F.size(values) / block).cast("int") - 1)
        sums = F.transform(blocks, lambda b: _sum(F.slice(values, b * block + 1, F.lit(block))))
        before = F.aggregate(sums, F.array(F.lit(0).cast("long")), lambda all_, x: F.concat(all_, F.array(F.element_at(all_, -1) + x)))
        place = lambda i: F.floor(i / block).cast("int")
        return _let(before, lambda before: F.transform(
            values, lambda _, i: F.get(before, place(i)) + _sum(F.slice(values, place(i) * block + 1, i % block + 1))
        ))

    return _let(values, with_blocks)


def places(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern, in order: kind, start, end, value, and the text before and after.

    Places count code points. The text on either side ends at the next match.
    """

    def located(found: Column, between: Column) -> Column:
        steps = F.transform(found, lambda _, i: F.length(F.get(between, i)) + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(0))
        span = lambda starts: lambda x, i: F.struct(
            F.lit(kind).alias("kind"),
            F.get(starts, i).alias("start"),
            (F.get(starts, i) + F.length(x)).alias("end"),
            x.alias("value"),
            F.right(F.get(between, i), F.lit(_AROUND)).alias("before"),
            F.left(F.get(between, i + 1), F.lit(_AROUND)).alias("after"),
        )
        return _let(_running(steps), lambda starts: F.transform(found, span(starts)))

    return _let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, _let(F.split(text, pattern, -1), lambda between: located(found, between))),
    )


def _valid(span: Column) -> Column:
    """Whether a span keeps the rules of its kind that no pattern can tell."""
    value, kind = span["value"], span["kind"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)"
    return (
        F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", F.left(digits, F.lit(19))))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _votes(span: Column) -> dict[str, Column]:
    """Each labeler's vote on a span: 1 for personal data, 0 against it, -1 if it can't tell."""
    kind, value, before, after = (span[x] for x in ("kind", "value", "before", "after"))
    form = F.lit(False)
    for name, pattern in FORMS.items():
        form = F.when(kind == name, value.rlike(pattern)).otherwise(form)
    other = r"@|\+[0-9]|[0-9][0-9 .-]{6}"
    word = lambda words: rf"(?i)(?<!\p{{L}})(?:{words})(?!\p{{L}})"
    return {
        "form": form.cast("int"),
        "known": F.when(value.rlike(RESERVED), 0).when(value.rlike(PRIVATE), 1).otherwise(-1),
        "announced": F.when(before.rlike(word(COUNTER_CUES)), 0).when(before.rlike(word(CUES)), 1).otherwise(-1),
        "company": F.when(before.rlike(other) | after.rlike(other), 1).otherwise(-1),
    }


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: the kind, start and end of every possible span, with the labelers' votes."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint, value: string, before: string, after: string>>")
    found = []
    for kind, pattern in (RULES | PROPOSALS).items():
        spans = F.coalesce(places(text, pattern, kind), none)
        mark = {"email": "@", "phone": "+"}.get(kind)
        found.append(F.when(text.contains(mark), spans).otherwise(none) if mark else spans)
    judged = lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), *(v.alias(k) for k, v in _votes(x).items()))
    return docs.select("doc_id", F.transform(F.filter(F.concat(*found), _valid), judged).alias("spans"))


def reliabilities(patterns: DataFrame, labelers: list[str], turns: int = 20) -> tuple[float, dict[str, tuple[float, float]]]:
    """How common personal data is, and how often each labeler votes for it where it is and where it isn't.

    ``patterns`` has each combination of votes and its number of spans, ``n``. The estimates
    start from labelers that are right four times in five, which also counts like ten spans of
    evidence, so rare votes don't lead to certainty.
    """
    common, rates = 0.5, {x: (0.8, 0.2) for x in labelers}
    for _ in range(turns):
        judged = patterns.withColumn("true", F.col("n") * probability(common, rates)).withColumn("false", F.col("n") - F.col("true"))
        sums = [F.sum("true").alias("true"), F.sum("n").alias("all")]
        for x in labelers:
            sums += [F.sum(F.when(F.col(x) == v, F.col(w)).otherwise(0.0)).alias(f"{x}_{w}_{v}") for w in ("true", "false") for v in (0, 1)]
        row = judged.agg(*sums).first()
        rate = lambda x, w, start: (row[f"{x}_{w}_1"] + 10 * start) / (row[f"{x}_{w}_0"] + row[f"{x}_{w}_1"] + 10)
        common = (row["true"] + 5) / (row["all"] + 10)
        before, rates = rates, {x: (rate(x, "true", 0.8), rate(x, "false", 0.2)) for x in labelers}
        if all(abs(a - b) < 0.001 for x in labelers for a, b in zip(before[x], rates[x])):
            break
    return common, rates


def probability(common: float, rates: dict[str, tuple[float, float]]) -> Column:
    """Probability that a span with these votes is personal data."""
    # One array for all weights: Spark then compiles the expression once, not for every new set of weights.
    weights = [math.log(common / (1 - common))]
    for true, false in rates.values():
        weights += [0.0, math.log((1 - true) / (1 - false)), math.log(true / false)]
    weight = lambda place: F.get(F.array(*map(F.lit, weights)), place)
    odds = weight(F.lit(0))
    for i, x in enumerate(rates):
        odds += weight(F.col(x) + 3 * i + 2)
    return 1 / (1 + F.exp(-odds))


def span_classifier(patterns: DataFrame, likely: Column) -> Callable[[Column], Column]:
    """Naive Bayes over a span's kind and votes, trained on probabilities instead of labels.

    Gives a function from a span to the log odds that it is personal data. Unlike
    the labelers' reliabilities, it knows the kinds and what an abstention means.
    """
    values = {"kind": KINDS, **{x: [-1, 0, 1] for x in LABELERS}}
    true = F.col("n") * likely
    weights = {"true": true, "false": F.col("n") - true}
    sums = [F.sum(weight).alias(name) for name, weight in weights.items()]
    for feature, options in values.items():
        sums += [F.sum(F.when(F.col(feature) == v, w).otherwise(0.0)).alias(f"{feature}_{v}_{name}") for v in options for name, w in weights.items()]
    row: Row = patterns.agg(*sums).first()

    def share(feature: str, value: str | int, name: str) -> float:
        return (row[f"{feature}_{value}_{name}"] + 1) / (row[name] + len(values[feature]))

    def odds(span: Column) -> Column:
        total = F.lit(math.log((row["true"] + 1) / (row["false"] + 1)))
        for feature, options in values.items():
            weight = F.lit(0.0)
            for v in options:
                weight = F.when(span[feature] == v, math.log(share(feature, v, "true") / share(feature, v, "false"))).otherwise(weight)
            total += weight
        return total

    return odds


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each whole ``text``.

    Gives ``doc_id`` and ``spans`` (kind, start, end in code points, end exclusive), by kind as
    listed in KINDS and then by start. Spans of kinds with fixed rules are always there; the others are
    those that the span classifier, trained on all given texts, finds likelier than not.

    A null or empty text has no spans. Rows are judged by their text alone, so
    repeated rows and null ids get what their text deserves. Other columns are
    ignored, and no rows give no rows.
    """
    found = stored(candidates(docs))
    votes = found.select(F.explode("spans").alias("span")).groupBy(*(F.col(f"span.{x}").alias(x) for x in ("kind", *LABELERS)))
    patterns = stored(votes.agg(F.count("*").alias("n")).coalesce(1))
    keep = lambda span: span["kind"].isin(*RULES)
    if not patterns.isEmpty():
        odds = span_classifier(patterns, probability(*reliabilities(patterns, LABELERS)))
        keep = lambda span: span["kind"].isin(*RULES) | (odds(span) > 0)
    plain = lambda span: F.struct(*(span[x].alias(x) for x in ("kind", "start", "end")))
    return found.select("doc_id", F.transform(F.filter("spans", keep), plain).alias("spans"))
