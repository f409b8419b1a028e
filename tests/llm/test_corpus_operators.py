"""Corpus operators against brute force, round trips and hand-made odd rows."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tunemart.llm import (
    bpe,
    language_id,
    lattice_dedup,
    license_scan,
    minhash_dedup,
    quality_rules,
    source_mix,
    token_lengths,
    toxicity,
)
from tunemart.llm.components import connected_components
from tunemart.llm.tool_calls import Parameter, format_conversations

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, kept string"

# Made up for the tests.
PROSE = "the river runs past the old mill and on to the sea where the boats wait for the tide and the wind to turn again"
ODD = [
    (1, PROSE, "en", "a", 0.5, "x"),
    (2, PROSE.upper(), "en", "a", None, None),
    (3, None, None, None, None, None),
    (4, "", "en", "b", None, None),
    (5, " \n\t ", None, "b", None, None),
    (6, "one two", "en", "", None, None),
    (7, "ONE  two", "en", None, None, None),
    (8, "x" * 200_000 + " " + "la la " * 20_000, "fr", "c", None, None),
    (None, "no id here", None, "c", None, None),
    (1, PROSE, "en", "a", 0.5, "x"),
    (9, "it's 中文 🙂 <|endoftext|> don't", "en", "a", None, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_join_chains_and_ignore_loops(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (7, 8), (2, 2), (None, 1)], "a bigint, b bigint")
    assert {tuple(r) for r in connected_components(links).collect()} == {(4, 3), (5, 3), (9, 3), (8, 7)}


def test_near_duplicates_equal_a_comparison_of_all_pairs(documents):
    rows = documents.select("doc_id", "text").collect()
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        return i if group[i] == i else root(group[i])

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    found = minhash_dedup.near_duplicates(documents).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(sets[i]), root(i), root(i) == i) for i in sets}


def test_near_duplicates_in_a_crowded_bucket(spark):
    """Copies with one changed word link, the unlike rest of their bucket does not."""
    words = [f"w{i}" for i in range(200)]
    near = [(i, " ".join([*words[:i], "new", *words[i + 1 :]])) for i in range(1, 90)]
    far = [(1000 + i, " ".join([*words[:150], *(f"v{i}-{k}" for k in range(50))])) for i in range(30)]
    found = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicates(spark.createDataFrame(near + far, "doc_id bigint, text string")).collect()}
    assert {found[i] for i, _ in near} == {1} and all(found[i] == i for i, _ in far)


def test_near_copies_with_four_changed_words_leave_the_corpus(spark):
    words = [f"w{i}" for i in range(200)]
    changed = ["new" if i in (30, 80, 130, 180) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id bigint, text string")
    assert minhash_dedup.near_duplicates(docs, least_percent=85).where("kept").count() == 2
    assert corpus_pipeline.deduplicated(spark, docs, "").count() == 1


def test_one_copy_stays_whatever_the_ids(spark):
    rows = [(1, PROSE), (1, PROSE), (None, PROSE), (None, PROSE), (1, "quite another text under the same id"), (None, "a text alone without any id")]
    kept = corpus_pipeline.deduplicated(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(r.text for r in kept.collect()) == sorted({text for _, text in rows})


def test_near_duplicates_of_odd_rows(odd, nothing):
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in minhash_dedup.near_duplicates(odd).collect()}
    assert {(2, 21, 1, False), (3, 0, 3, True), (5, 0, 5, True), (6, 1, 6, True), (7, 1, 6, False), (None, 1, None, True)} <= found
    assert minhash_dedup.near_duplicates(nothing).collect() == []


def test_tokens_equal_the_tokenizers_library(odd, documents, nothing):
    file, docs = tokenizer("byte_bpe_50k.json"), documents.select("doc_id", "text").union(odd.select("doc_id", "text"))
    library = Tokenizer.from_file(file)
    texts = {i: t or "" for i, t in docs.collect()}
    found = bpe.decode(bpe.encode(docs, file), file).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id not in {1, 2, 3, 4, 5, 6, 7, 8, 9}:  # these ids stand in both tables
            ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
            assert np.frombuffer(row.tokens, "<u4").tolist() == ids
            assert row.text == library.decode(ids, skip_special_tokens=False) == texts[row.doc_id]
    for row in bpe.decode(bpe.encode(odd, file), file).collect():
        expected = {r[0]: r[1] or "" for r in ODD}[row.doc_id]
        assert row.text == expected and np.frombuffer(row.tokens, "<u4").tolist() == library.encode(expected, add_special_tokens=False).ids
    assert bpe.encode(nothing, file).collect() == []


def test_length_report_answers_every_limit(spark):
    lengths = [0, 3, 3, 10, 2_000, 5_000, None]
    report = token_lengths.length_report(spark.createDataFrame([(n,) for n in lengths], "length bigint")).cache()
    known = [n for n in lengths if n is not None]
    for row in report.collect():
        assert row.documents_from == sum(n >= row.length for n in known) and row.tokens_from == sum(n for n in known if n >= row.length)
        assert row.truncated_tokens == sum(min(n, row.length) for n in known) and row.share_within == sum(n <= row.length for n in known) / 6
    assert token_lengths.truncated_total(report, 100) == 3 + 3 + 10 + 200 and token_lengths.length_quantile(report, 0.5) == 3


def test_encoded_lengths_equal_the_tokenizers_library(spark, odd):
    file = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    expected = sorted(len(library.encode(row[1] or "", add_special_tokens=False).ids) for row in ODD)
    assert sorted(r.length for r in token_lengths.encoded_lengths(odd, file).collect()) == expected


def test_long_runs_of_white_space_are_encoded(spark):
    file = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    texts = [" " * 1_000_000, "\n" * 1_000_000]
    for row in bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), file).collect():
        assert np.frombuffer(row.tokens, "<u4").tolist() == library.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_language_of_held_out_documents(spark, data_dir, odd, nothing):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.identify(docs, model).join(docs, "doc_id").where(language_id.held_out()).where("lang is not null")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()
    judged = {r.doc_id: r for r in language_id.identify(odd, model).collect()}
    assert all(judged[i].lang_pred == "und" and judged[i].score == 0 and judged[i].rejected for i in (3, 4, 5)) and judged[1].lang_pred == "en"
    kept = language_id.accepted(odd, model)
    assert kept.columns == odd.columns and kept.where("doc_id in (3, 4, 5)").count() == 0 and kept.where("doc_id = 1").count() == 2
    assert language_id.identify(nothing, language_id.train(nothing)).collect() == []


def test_training_sample_is_bounded_without_ids(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_DOCUMENTS", 50)
    rows = [(None, f"text number {i}", "en") for i in range(400)] + [(None, "the same text", "en")] * 400
    assert 0 < language_id._sample(spark.createDataFrame(rows, "id bigint, text string, lang string")).count() <= 50


def test_scores_that_are_mostly_wrong_are_rejected():
    """Held-back texts torn between two languages score almost a half, and most of them have a third language."""
    clean, torn = np.repeat(np.arange(4), 25), np.tile([0, 1], (20, 4))
    subwords, labels = np.concatenate([np.repeat(clean[:, None], 8, axis=1), torn]), np.concatenate([clean, [2] * 7 + [3] * 7 + [0] * 3 + [1] * 3])
    model = language_id._calibrated(language_id.LanguageModel(list("abcd"), np.eye(4)), subwords, labels)
    scores = model.probabilities(model.scores[subwords].mean(axis=1)).max(axis=1)
    assert scores[100:].min() > 0.4 and (scores[100:] < model.min_score).all() and (scores[:100] >= model.min_score).all()


def test_toxicity_finds_insults_and_survives_odd_rows(spark, data_dir, odd, nothing):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.train(toxicity.labelled_sample(docs, labels.where(~language_id.held_out())))
    held = toxicity.score(docs, model).join(labels, "doc_id").where(language_id.held_out()).toPandas()
    flagged = held.score >= toxicity.TOXIC_SCORE
    assert (flagged & (held.toxic == 1)).sum() >= 0.85 * (held.toxic == 1).sum() and (flagged & (held.toxic == 0)).sum() <= 0.02 * len(held)
    scores = toxicity.score(odd, model).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    empty = toxicity.train(toxicity.labelled_sample(docs, labels.where("false")))
    assert {r.score for r in toxicity.score(odd, empty).collect()} == {0.0} and toxicity.score(nothing, model).collect() == []


def test_quality_measures_by_hand(spark, odd, nothing):
    text = "a b c d\nsame line\nsame line\n \n#x a b c"
    row = quality_rules.quality_verdicts(spark.createDataFrame([(1, text, "en")], "doc_id bigint, text string, lang string")).first()
    # "a b c" and the windows of the repeated line: a b c, same line same, line same line.
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (12, 25, 1, 1, 6) and row.base_failed and not row.kept
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(odd).collect()}
    assert found[3].n_words == 0 and found[3].base_failed and found[8].base_failed
    assert quality_rules.well_made(odd).columns == odd.columns and quality_rules.quality_verdicts(nothing).collect() == []


def test_quality_keeps_prose_and_drops_noise(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_rules.quality_verdicts(docs).where("not base_failed").join(labels, "doc_id").toPandas()
    assert judged.kept[judged.quality == 1].mean() > 0.998 and judged.kept[judged.quality == 0].mean() < 0.4


def test_source_targets_reshare_what_a_small_source_cannot_use(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1_000), ("c", 900), (None, 0)], "source string, size bigint")
    # 3000 words by weights 3, 1, 2 (and 3 for null): a stops at 200 and null at 0; b gets a third of the rest, c two, but at most 1800.
    found = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 200, "b": 2_800 / 3, "c": 5_600 / 3 if 5_600 / 3 < 1_800 else 1_800, None: 0} | {"b": 1_000})


def test_mix_agrees_with_its_report(odd, documents, nothing):
    report = source_mix.mix_report(documents)
    taken = report.groupBy("target").sum("taken").collect()
    assert sum(r["sum(taken)"] for r in taken) == pytest.approx(1.5 * report.groupBy().sum("size").first()[0], rel=0.05)
    assert report.where("taken > 2 * size").count() == 0 and sorted(report.collect()) == sorted(source_mix.mix_report(documents).collect())
    assert source_mix.mixed(documents).count() == report.where("size > 0").selectExpr("sum(taken / size)").first()[0]
    assert source_mix.mix_report(odd).count() == len(ODD) and source_mix.mixed(odd).columns == odd.columns
    assert source_mix.mix_report(nothing).collect() == [] and source_mix.mixed(nothing).collect() == []


def test_licenses_by_hand(spark, odd, nothing):
    texts = [
        "Licensed under the Apache License, Version 2.0.", "see MIT license; mit-license", "cc by cc by-sa", "SPDX-License-Identifier: GPL", None,
        "This is the GNU\nGeneral Public License, version 3", "submit license",
    ]
    found = license_scan.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in found] == [
        (8, 1, 3, 3, "apache", "apache,apache-2.0"), (5, 2, 1, 3, "mit", "mit"), (5, 2, 0, 2, "cc-by", "cc-by,cc-by-sa"), (4, 0, None, None, "", "gpl"),
        (0, 0, None, None, "", ""), (9, 1, 3, 3, "gpl", "gpl,gpl-3.0"), (2, 0, None, None, "", "")]
    assert found[0].score == 1.0 and found[4].score == 0.0
    assert license_scan.license_scan(odd).count() == len(ODD) and license_scan.license_scan(nothing).collect() == []


def test_licenses_by_identifier_short_name_and_text(spark):
    expected = {
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
        "SPDX-License-Identifier: (ISC OR BSD-3-Clause)": "bsd-3-clause,isc",
        "Licensed under GPLv3": "gpl-3.0",
        "released under the Apache 2.0 license": "apache-2.0",
        "MIT No Attribution": "mit-0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original software.": "zlib",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "published by MIT in a book mit Bildern": "",
    }
    found = license_scan.license_scan(spark.createDataFrame([(t, t) for t in expected], "doc_id string, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == expected
    assert all((r.score > 0) == bool(r.labels) for r in found)


def test_vectors_equal_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 32))
    vectors = np.concatenate([centres + random.normal(scale=s, size=centres.shape) for s in (0, 0.05, 0.08, 0.12, 0.2)])
    labels = [i % 3 for i in range(40)] * 5
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(vectors)]
    strange = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, rows[0][1], None), (904, [], 1), (905, [None] * 32, 0), (906, [1.0], 0)]
    found = {r.vec_id: r for r in lattice_dedup.near_duplicate_vectors(spark.createDataFrame(rows + strange, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels) & ~np.eye(len(vectors), dtype=bool)
    assert [found[i].n_links for i in range(len(vectors))] == close.sum(axis=1).tolist()
    assert all(found[i].component_id == i % 40 for i in range(80)) and all(found[i].n_links == 0 and found[i].kept for i, _, _ in strange)


@pytest.mark.parametrize("vectors_of_a_label", [1_000, 100_000, 10_000_000])
def test_close_vectors_meet_in_some_cell_however_large_the_table(vectors_of_a_label):
    random = np.random.default_rng(8)
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in random.normal(size=(2, 3_000, 48)))
    across = y - (x * y).sum(axis=1, keepdims=True) * x
    close = 0.98 * x + np.sqrt(1 - 0.98**2) * across / np.linalg.norm(across, axis=1, keepdims=True)
    joined, tables = lattice_dedup.settings(vectors_of_a_label)
    (home, probes), (home_2, probes_2), (home_3, probes_3) = (lattice_dedup.lattice_cells(v, np.zeros(3_000), joined, tables) for v in (x, close, y))
    met = (home == home_2) | (probes == home_2[..., None]).any(axis=2) | (probes_2 == home[..., None]).any(axis=2)
    unlike = (home == home_3) | (probes == home_3[..., None]).any(axis=2) | (probes_3 == home[..., None]).any(axis=2)
    assert met.any(axis=1).mean() > 0.999 and unlike.any(axis=1).mean() * vectors_of_a_label < 100 + vectors_of_a_label / 500


def test_vectors_without_rows_or_with_repeated_ids(spark):
    kind = "vec_id bigint, embedding array<double>, label int"
    assert lattice_dedup.near_duplicate_vectors(spark.createDataFrame([], kind)).collect() == []
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, [0.0, 1.0], 1)]
    found = lattice_dedup.near_duplicate_vectors(spark.createDataFrame(rows, kind)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_tool_calls_are_linked_checked_and_ordered(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "user", "hello", None, None, None),
        (1, 1, "assistant", None, "b", "add", '{"y": "${a}", "x": 1}'),
        (1, 2, "assistant", None, "a", "add", '{"y": 2, "x": 1}'),
        (1, 3, "tool", "3", "a", None, None),
        (1, 4, "tool", "4", "b", None, None),
        (1, 5, "assistant", None, "c", "add", '{"x": "one", "z": 0}'),
        (1, 6, "assistant", None, "d", "add", '{"x": "${d}", "y": 1}'),
        (2, 0, "tool", "lost", "a", None, None),
        (None, None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, call_id string, tool string, arguments string")
    found = {(r.conv_id, r.call_id): r for r in format_conversations(messages, {"add": {"x": Parameter("integer"), "y": Parameter("integer")}}).collect()}
    assert found[1, "a"].json == '{"arguments":{"x":1,"y":2},"id":"a","result":"3","tool":"add"}' and found[1, "a"].errors == []
    assert (found[1, "a"].step, found[1, "b"].step, found[1, "b"].errors) == (0, 1, [])
    assert found[1, "c"].errors == ["unknown argument z", "x is no integer", "y is missing", "no result"]
    assert found[1, "d"].step is None and "references cannot be met" in found[1, "d"].errors and found[2, "a"].errors == ["no call"]
    assert found[1, None].json == '{"content":"hello","role":"user"}' and len(found) == 7


def test_repeated_and_missing_call_ids_lose_no_turn(spark):
    # Made-up chat turns.
    rows = [
        (1, 1, "assistant", None, "call_0", "add", '{"x": 1}'),
        (1, 2, "tool", "one", "call_0", None, None),
        (1, 3, "assistant", None, "call_0", "add", '{"x": "${call_0}"}'),
        (1, 5, "assistant", None, "call_0", "add", '{"x": 5}'),
        (1, 5, "assistant", None, "call_0", "add", '{"x": 6}'),
        (1, 6, "tool", "five", "call_0", None, None),
        (1, 7, "tool", "six", "call_0", None, None),
        (2, 1, "tool", "first", None, None, None),
        (2, 2, "tool", "second", None, None, None),
        (None, 1, "assistant", None, "a", "add", '{"x": 1}'),
        (None, 1, "assistant", None, "a", "add", '{"x": "${a}"}'),
        (None, 2, "tool", "whose", "a", None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, call_id string, tool string, arguments string")
    found = [(r.conv_id, r.turn, r.step, json.loads(r.json).get("result"), r.errors) for r in format_conversations(messages, {"add": {"x": Parameter("integer")}}).collect()]
    assert sorted(found, key=str) == sorted([
        (1, 1, 0, "one", []), (1, 3, 1, None, ["no result"]), (1, 5, 0, "five", []), (1, 5, 0, "six", []),
        (2, 1, 0, "first", ["no call"]), (2, 2, 0, "second", ["no call"]),
        (None, 1, 0, None, ["no result"]), (None, 1, None, None, ["no result", "references cannot be met"]), (None, 2, 0, "whose", ["no call"]),
    ], key=str)
