"""Licence statements in documents, found by ordered signature rules."""

from __future__ import annotations

import json
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.llm.license_rules import signature_rules, telling_pattern

# Words are made of digits, ASCII letters and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _blanks(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _places(phrase: str) -> list[Column]:
    """How often a phrase stands in the words, and the first and last place (null if nowhere)."""
    pieces = F.split("words", f" {phrase}(?= )")
    found = F.size(pieces) - 1
    first = F.when(found > 0, _blanks(pieces[0]))
    last = F.when(found > 0, F.col("n_words") - (_blanks(F.element_at(pieces, -1)) - 1) - len(phrase.split()))
    return [found.cast("bigint"), first.cast("bigint"), last.cast("bigint")]


def _detections(rule: Column) -> Column:
    """Start, end, priority, label and certainty of all matches of one rule."""
    matches = F.regexp_extract_all("words", F.concat(F.lit("("), rule["pattern"], F.lit(")")), F.lit(1))
    pieces = F.split("words", rule["pattern"])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begins = state["at"] + F.length(pair["before"])
        ends = begins + F.length(pair["match"])
        return F.struct(ends.alias("at"), F.concat(state["spans"], F.array(F.struct(begins.alias("start"), ends.alias("end")))).alias("spans"))

    pairs = F.zip_with(F.slice(pieces, F.lit(1), F.size(matches)), matches, lambda before, match: F.struct(before.alias("before"), match.alias("match")))
    spans = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("minus_end"), rule["priority"].alias("priority"), rule["label"].alias("label"), rule["certainty"].alias("certainty")))


def _method_labels() -> Column:
    """Labels and highest certainty of the detections that no other one covers.

    In order of start, then length, then priority, a detection that ends no
    further than an earlier one lies inside it and is dropped.
    """
    fields = ("priority", "label", "context", "pattern", "certainty")
    table = json.dumps([{"keyword": f" {keyword}", "rules": [dict(zip(fields, rule, strict=True)) for rule in rules]} for keyword, rules in signature_rules().items()])
    groups = F.from_json(F.lit(table), "array<struct<keyword:string,rules:array<struct<priority:int,label:string,context:string,pattern:string,certainty:double>>>>")
    named = F.flatten(F.filter(groups, lambda group: F.contains(F.col("words"), group["keyword"]))["rules"])
    gated = F.filter(named, lambda rule: F.contains(F.col("words"), rule["context"]))
    found = F.array_sort(F.flatten(F.transform(gated, _detections)))
    start = F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("certainty"))

    def sweep(state: Column, d: Column) -> Column:
        longer = F.struct(
            (-d["minus_end"]).alias("reach"), F.array_union(state["labels"], F.array(d["label"])).alias("labels"),
            F.greatest(state["certainty"], d["certainty"]).alias("certainty"))
        return F.when(-d["minus_end"] > state["reach"], longer).otherwise(state)

    return F.aggregate(found, start, sweep)


def license_scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the licences that every whole text states or mentions.

    Returns one row per document: doc_id, n_words, n_base (places of the PHRASES),
    first_word and last_word (their smallest and largest place, counted from 0),
    base_labels (of the phrases), labels (those and the signature rules'), both
    sorted and joined by commas, and score (certainty that the text is under a
    licence, 0 if none was found).  A null text counts as empty.

    Only texts with a telling fragment are cut into words and matched, and each
    rule only where its keyword stands.  There is no shuffle.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    read = (
        docs.select(F.col(id_column).alias("doc_id"), F.trim(F.regexp_replace(text, BETWEEN_WORDS, " ")).alias("spaced"))
        .select("doc_id", "spaced", F.concat(F.lit(" "), F.lower("spaced"), F.lit(" ")).alias("lowered"))
        .select(
            "doc_id", F.when(F.col("spaced") == "", 0).otherwise(_blanks(F.col("spaced")) + 1).cast("bigint").alias("n_words"),
            F.when(F.col("lowered").rlike(telling_pattern(PHRASES)), F.concat(F.lit(" "), F.translate("spaced", _CAPITALS, _SMALL), F.lit(" "))).alias("words")))
    places = {label: F.when(F.col("words").isNotNull(), F.struct(*(c.alias(n) for c, n in zip(_places(phrase), ("n", "first", "last"), strict=True)))) for phrase, label in PHRASES.items()}
    found = read.select("doc_id", "n_words", F.when(F.col("words").isNotNull(), _method_labels()).alias("method"), *(c.alias(label) for label, c in places.items()))
    counts = [F.coalesce(F.col(f"`{label}`.n"), F.lit(0)) for label in places]
    base = F.array_compact(F.array(*(F.when(n > 0, F.lit(label)) for n, label in zip(counts, places, strict=True))))
    every = F.array_union(base, F.coalesce(F.col("method.labels"), F.array().cast("array<string>")))
    return found.select(
        "doc_id", "n_words", reduce(add, counts).alias("n_base"),
        F.least(*(F.col(f"`{label}`.first") for label in places)).alias("first_word"), F.greatest(*(F.col(f"`{label}`.last") for label in places)).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(F.array_sort(every), ",").alias("labels"),
        F.coalesce("method.certainty", F.lit(0.0)).alias("score"))
