"""Packing into sequences: every piece has one place, and few sequences are needed."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tunemart.llm import jobs, packing

LIMIT = 64


def seats(made: packing.Plan, counts: np.ndarray) -> list[tuple[int, int, int]]:
    """Sequence, offset and length of every piece that a plan places."""
    runs, found = sorted(made.runs), []
    for k, (length, first, sequence, offset) in enumerate(runs):
        stop = runs[k + 1][1] if k + 1 < len(runs) and runs[k + 1][0] == length else int(counts[length])
        found += [(sequence + i, offset, length) for i in range(stop - first)]
    return sorted(found)


def assert_gapless(found: list[tuple[int, int, int]], limit: int) -> None:
    ends: dict[int, int] = {}
    for sequence, offset, length in sorted(found):
        assert offset == ends.get(sequence, 0) and offset + length <= limit
        ends[sequence] = offset + length


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 300), min_size=1, max_size=40), st.integers(1, 12))
def test_plans_place_every_piece_once(counts, groups):
    counts = np.array([0, *counts])
    made = packing.plan(counts, len(counts) - 1, groups)
    found = seats(made, counts)
    assert np.bincount([length for *_, length in found], minlength=len(counts)).tolist() == counts.tolist()
    assert_gapless(found, len(counts) - 1)


def test_configurations_of_few_sizes_leave_no_room():
    # 60 and 40 fit together, as do 35, 35 and 30; nothing else fills a sequence.
    counts = np.zeros(101, np.int64)
    counts[[60, 40, 35, 30]] = 500, 500, 400, 200
    assert packing.plan(counts, 100).sequences == 700


def test_a_plan_is_close_to_the_least_possible():
    counts = np.append(0, np.random.default_rng(5).integers(500, 3_000, 1_024))
    least = max(counts @ np.arange(1_025) / 1_024, counts[513:].sum())
    assert packing.plan(counts, 1_024).sequences <= 1.004 * least


def test_documents_are_cut_into_full_pieces_after_the_first(spark):
    rows = [(i, np.arange(n, dtype="<u4").tobytes()) for i, n in enumerate([0, 1, LIMIT - 1, LIMIT, 3 * LIMIT, 50 * LIMIT + 5])] + [(None, None)]
    encoded = spark.createDataFrame(rows, "doc_id bigint, tokens binary")
    found = packing.pieces(encoded, LIMIT, end_token=7).orderBy("doc_id", "piece").collect()
    assert [(r.doc_id, r.start, r.length) for r in found][:6] == [(None, 0, 1), (0, 0, 1), (1, 0, 2), (2, 0, LIMIT), (3, 0, 1), (3, 1, LIMIT)]
    for i, tokens in rows[:-1]:
        assert b"".join(r.tokens for r in found if r.doc_id == i) == tokens + b"\x07\0\0\0"
    assert packing.pieces(encoded, LIMIT).where("doc_id = 0 or doc_id is null").count() == 0


def test_rows_keep_their_columns_and_a_common_length_is_spread(spark):
    lengths = [LIMIT // 2 + 1] * 300 + [LIMIT // 2 - 1] * 300 + [LIMIT, 1, 1]
    rows = spark.createDataFrame([(i % 50, "x", n, None) for i, n in enumerate(lengths)], "row int, task string, length int, offset string").repartition(7)
    packed = packing.pack(rows, LIMIT)
    assert packed.columns == ["row", "task", "length", "sequence_id", "offset"] and packed.count() == len(lengths)
    found = [(r.sequence_id, r.offset, r.length) for r in packed.collect()]
    assert_gapless(found, LIMIT)
    assert len({sequence for sequence, *_ in found}) == 302
    assert packing.pack(rows.where("false"), LIMIT).collect() == []


@pytest.mark.parametrize("length", [0, LIMIT + 1, None])
def test_a_row_that_fits_nowhere_is_an_error(spark, length):
    with pytest.raises(Exception, match="a length is not from 1 to 64"):
        packing.pack(spark.createDataFrame([(length,)], "length int"), LIMIT)


def test_sequences_join_their_pieces(spark):
    encoded = spark.createDataFrame([(i, np.full(n, i, "<u4").tobytes()) for i, n in enumerate([40, 24, 30, 34, 200])], "doc_id bigint, tokens binary")
    packed = packing.pack(packing.pieces(encoded, LIMIT), LIMIT)
    joined = [np.frombuffer(r.tokens, "<u4") for r in packing.sequences(packed).collect()]
    assert sorted(map(len, joined)) == [8, *[LIMIT] * 5] and np.bincount(np.concatenate(joined)).tolist() == [40, 24, 30, 34, 200]


def test_packed_documents_hold_the_librarys_tokens(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    found = jobs.packed_documents(spark, folder).collect()
    assert {r.doc_id for r in found} == set(texts)
    for r in found:
        ids = np.array([*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    assert_gapless([(r.sequence_id, r.offset, r.length) for r in found], 1_024)
