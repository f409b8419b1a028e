"""Near-duplicate documents by sketches of their word shingles.

Every document is reduced to the set of its runs of five words.  Sketches that
agree in a band of coordinates propose pairs; a pair is linked only after its
full sets were compared.  Groups of linked documents become components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.llm.components import connected_components, local_roots
from tunemart.llm.shared import saved
from tunemart.llm.text import IS_SPACE, LOWER, Texts, list_array, mix, text_blocks, windows

SHINGLE_WORDS = 5

# There are enough bands of so many coordinates that a pair of the least similarity is missed once in 200,000 times.
BAND_ROWS = 6
MISSED = 1 / 200_000

# A crowded bucket is compared in blocks of about so many sets and shingles, each pair of blocks in one place.
BLOCK, BLOCK_SHINGLES = 250, 1_000_000
# About so many bucket members and shingles are handed to a task at once.
BUNDLE, BUNDLE_SHINGLES = 1_000, 4_000_000


def band_count(least_percent: int) -> int:
    """How many bands find pairs of this similarity: 26 for 85 percent, 41 for 80."""
    agree = (least_percent / 100) ** BAND_ROWS
    return 1 if agree >= 1 else math.ceil(math.log(MISSED) / math.log1p(-agree))


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and each text's first one."""
    texts = texts.mapped(LOWER)
    starts, ends, first = texts.spans(~IS_SPACE[texts.data])
    words = texts.hashes(starts, ends)
    shingles, _, offsets = windows(words, first, SHINGLE_WORDS)
    sets, short = [], np.diff(first) < SHINGLE_WORDS
    for i in range(len(texts)):
        if short[i]:
            own = words[first[i] : first[i + 1]]
            whole = np.uint64(len(own))
            for word in own:
                whole = mix(np.array([whole ^ word]))[0]
            sets.append(np.full(min(len(own), 1), whole, np.uint64))
        else:
            own = np.sort(shingles[offsets[i] : offsets[i + 1]])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
    sizes = np.array([len(s) for s in sets])
    return np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])


def fast_sketches(members: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketches of several sets (Dahlgaard, Knudsen and Thorup, 2017).

    In round i every member throws one ball into a random one of ``size`` bins;
    a bin keeps the least ball of its earliest round.  From round ``size`` on, all
    members throw into bin i - ``size``, so every coordinate is filled in the end.
    Two sets agree in a coordinate with their Jaccard similarity as probability.
    A large set needs one or two rounds, whatever the sketch size.
    """
    n = len(first) - 1
    sketch = np.full(n * size, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(first))
    for i in range(2 * size):
        balls = mix(members + np.uint64((i * 0xD1342543DE82EF95 + 1) % 2**64))
        bins = ((balls & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if i < size else i - size
        np.minimum.at(sketch, owner * size + bins, (balls >> np.uint64(16)) | np.uint64(i << 48))
        unfilled = (sketch.reshape(n, size) == np.iinfo(np.uint64).max).any(axis=1)[owner]
        if not unfilled.any():
            break
        members, owner = members[unfilled], owner[unfilled]
    return sketch.reshape(n, size)


def _signatures(batches: Iterator[pa.RecordBatch], text: str, n_bands: int) -> Iterator[pa.RecordBatch]:
    weights = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for rows, texts in text_blocks(batches, text):
        members, first = shingle_sets(texts)
        sketch = fast_sketches(members, first, n_bands * BAND_ROWS).reshape(-1, n_bands, BAND_ROWS)
        bands = mix((sketch * weights).sum(axis=2, dtype=np.uint64) + np.arange(n_bands, dtype=np.uint64))
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(members + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
        digests = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(np.diff(first)), *map(pa.array, digests), list_array(bands.view(np.int64), pa.int64())],
            ["doc_id", "n_shingles", "digest_1", "digest_2", "bands"],
        )


def _similar(batches: Iterator[pa.RecordBatch], least_percent: int) -> Iterator[pa.RecordBatch]:
    """Of the pairs with both texts, those whose full shingle sets are similar enough."""
    for batch in batches:
        for rows, left in text_blocks([batch], "text_a", 1 << 20):
            (_, right), = text_blocks([rows], "text_b", 1 << 62)
            (xs, x), (ys, y) = shingle_sets(left), shingle_sets(right)
            linked = np.zeros(len(rows), bool)
            for i in range(len(rows)):
                a, b = xs[x[i] : x[i + 1]], ys[y[i] : y[i + 1]]
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked[i] = 100 * common >= least_percent * (len(a) + len(b) - common)
            yield rows.select(["a", "b"]).filter(pa.array(linked))


def _overlaps(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The number of common members of every two sets, a slice of the shared members at a time."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    _, column, counts = np.unique(members, return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        chosen = slice(*np.searchsorted(column, [start, start + 4096]))
        present = np.zeros((n, 4096), np.float32)
        present[owner[chosen], column[chosen] - start] = 1
        common += present @ present.T
    return common.astype(np.int64)


def _ties(rows: pd.DataFrame, least_percent: int) -> pd.DataFrame:
    """Compare the sets in each bucket of a bundle; tie each to one that it is newly connected with."""
    found = []
    for _, bucket in rows.groupby(["band", "share_a", "share_b"], sort=False):
        if bucket.component.nunique() < 2:
            continue
        column = pa.array(bucket.text, pa.string())
        (_, texts), = text_blocks([pa.RecordBatch.from_arrays([column], ["text"])], "text", 1 << 62)
        members, first = shingle_sets(texts)
        common, sizes = _overlaps(members, first), np.diff(first)
        a, b = np.nonzero(np.triu(100 * common >= least_percent * (sizes[:, None] + sizes - common), 1))
        ids, roots = bucket.set_id.to_numpy(), local_roots(len(bucket), a, b)
        found.append(pd.DataFrame({"a": ids, "b": ids[roots]})[ids != ids[roots]])
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``least_percent`` or more.

    Returns one row per document: doc_id, n_shingles (0 for a null or blank
    text, which links with nothing), component_id (smallest id reachable by
    links) and kept (whether the document is that one).  Ids are expected to be
    unique; rows that repeat an id and its text share a group, of which each is
    kept if one is.  A row without an id gets a null component and is kept.

    Equal sets are folded into one representative first, so thousands of copies
    cost one comparison.  Each representative is compared with the smallest one
    of every band's bucket it is in.  Where a bucket then still holds several
    components, all its sets are compared in blocks, spread over tasks that
    return one tie per set, never the pairs.  So no link between components is
    lost, and only buckets of sets that are alike without being linked cost more
    than their size.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    signatures = saved(
        docs.mapInArrow(partial(_signatures, text="text", n_bands=band_count(least_percent)), "doc_id bigint, n_shingles bigint, digest_1 bigint, digest_2 bigint, bands array<bigint>"),
        "sketches",
    )
    digest = ["digest_1", "digest_2", "n_shingles"]
    usable = signatures.where("n_shingles > 0 and doc_id is not null")
    sets = saved(usable.groupBy(digest).agg(F.min("doc_id").alias("set_id"), F.first("bands").alias("bands")), "sets")
    in_bands = sets.select("set_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = in_bands.groupBy("band").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"), F.min("set_id").alias("pivot")).where("size > 1")
    members = saved(in_bands.join(saved(buckets, "buckets"), "band"), "members")
    wanted = members.select(F.col("set_id").alias("doc_id")).distinct()
    texts = saved(docs.join(wanted.hint("merge"), "doc_id", "left_semi"), "candidate-texts")

    pairs = saved(members.where("set_id > pivot").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct(), "pairs")
    left = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")).hint("merge"), "a")
    both = left.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).hint("merge"), "b")
    links = saved(both.select("a", "b", "text_a", "text_b").mapInArrow(partial(_similar, least_percent=least_percent), "a bigint, b bigint"), "links")

    found = connected_components(links)
    placed = members.where("size > 2").join(found, F.col("set_id") == F.col("id"), "left").select(
        "band", "size", "shingles", "n_shingles", "set_id", F.coalesce("component", "set_id").alias("component"))
    unsettled = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band")
    blocks = (
        placed.join(saved(unsettled, "unsettled-buckets"), "band")
        .withColumn("shares", F.ceil(F.greatest(F.col("size") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).cast("int"))
        .withColumn("share", F.pmod(F.xxhash64("set_id"), "shares").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .select("set_id", "component", "n_shingles", "band", F.least("share", "other").alias("share_a"), F.greatest("share", "other").alias("share_b")))
    blocks = saved(blocks, "unsettled-members")
    rows, shingles = blocks.agg(F.count("*"), F.sum("n_shingles")).first()
    bundles = max(rows // BUNDLE, (shingles or 0) // BUNDLE_SHINGLES) + 1
    bundle = F.pmod(F.xxhash64("band", "share_a", "share_b"), F.lit(bundles)).alias("bundle")
    compared = blocks.join(texts.withColumnRenamed("doc_id", "set_id").hint("merge"), "set_id").select("*", bundle)

    def ties(rows: pd.DataFrame) -> pd.DataFrame:
        return _ties(rows, least_percent)

    more = saved(compared.groupBy("bundle").applyInPandas(ties, "a bigint, b bigint"), "more-links")
    found = connected_components(links.union(more))

    grouped = sets.join(found, F.col("set_id") == F.col("id"), "left").select(*digest, F.coalesce("component", "set_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        signatures.drop("bands").join(saved(grouped, "set-components"), digest, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )

