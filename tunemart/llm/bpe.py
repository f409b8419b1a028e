"""Byte-pair encoding and decoding of whole documents with a byte-level vocabulary.

Each task cuts its texts into words, keeps every different word once and merges
all of them together: an index maps each mergeable pair to all its positions,
the active ranks are applied in ascending order, and each merge updates the
positions of the pairs it touches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.llm.text import Texts, text_blocks

# Texts of about so many bytes share one pair index.
GROUP_BYTES = 8 << 20

# Decoding looks up so many tokens at once, and hands on texts of about so many.
DECODED_TOKENS = 1 << 18

LETTER, NUMBER, SPACE, OTHER = range(4)
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(1)
def _character_kinds() -> np.ndarray:
    """The kind of every Unicode code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, everything):
            first, last = ord(everything[run.start()]), ord(everything[run.end() - 1])
            kinds[first : last + 1] = kind
    kinds[_SPACES] = SPACE
    return kinds


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs values[start:start + size], one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def word_starts(characters: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Flags the characters at which a word begins; no word crosses an edge.

    Words are runs of letters, of digits or of other signs, each with one blank
    before it; of a longer run of white space only the last character is left to
    what follows.  An English contraction such as 's or 'll is a word of its own.
    """
    n = len(characters)
    kinds = _character_kinds()[characters]
    fresh = np.zeros(n + 1, bool)
    fresh[edges] = True
    fresh[n] = True
    starts = fresh[:n].copy()
    starts[0] = True
    starts[1:] |= kinds[1:] != kinds[:-1]
    last_space = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~fresh[1:n])
    starts[last_space] = True
    starts[last_space[characters[last_space] == 32] + 1] = False

    padded = np.append(characters, [0, 0])
    quotes = np.flatnonzero((characters == ord("'")) & starts & ~fresh[1:])
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one.astype(np.int64) << 8 | np.minimum(two, 255), [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
    long &= ~fresh[np.minimum(quotes + 2, n)]
    for size, chosen in ((2, quotes[short]), (3, quotes[long & ~short])):
        starts[chosen + 1] = False
        rest = chosen + size
        starts[rest[rest < n]] = True
    return starts


class Vocabulary:
    """Merges and token bytes of a byte-level BPE file of the tokenizers library."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        # The file writes bytes as printable characters: most as themselves, the others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(printable)]
        letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        self.size = max([*ids.values(), *self.special.values()]) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in merges])
        self.right = np.array([ids[b] for _, b in merges])
        self.made = np.array([ids[a + b] for a, b in merges])
        born = np.full(self.size, len(merges))
        born[self.byte_ids] = -1
        born[self.made[::-1]] = np.arange(len(merges))[::-1]
        if (np.maximum(born[self.left], born[self.right]) >= np.arange(len(merges))).any():
            raise ValueError(f"{file}: a merge uses a token that only a later merge makes")
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        pieces = [b""] * self.size
        for token, number in ids.items():
            pieces[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, number in self.special.items():
            pieces[number] = token
        self.piece_sizes = np.array([len(p) for p in pieces])
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 where there is none."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def merged(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words given as bytes, and each word's first id.

        Position n stands for "no neighbour"; a symbol of -1 is gone.  No merge
        makes a pair of lower rank than its own, so ascending ranks over all
        words give each word the merges it would get alone.
        """
        n = len(data)
        symbols = np.append(self.byte_ids[data], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[first[1:] - 1] = n
        before[first[:-1]] = n
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def index(at: np.ndarray) -> None:
            right = symbols[after[at]]
            rank = np.where(right >= 0, self.ranks(symbols[at], right), -1)
            found = np.flatnonzero(rank >= 0)
            if not len(found):
                return
            found = found[np.argsort(rank[found], kind="stable")]
            at, rank = at[found], rank[found]
            cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(at)]
            for i, j in zip(cuts, cuts[1:], strict=False):
                r = int(rank[i])
                if r not in waiting:
                    waiting[r] = []
                    heappush(ranks, r)
                waiting[r].append(at[i:j])

        index(np.arange(n))
        while ranks:
            r = heappop(ranks)
            lists = waiting.pop(r)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            at = at[(symbols[at] == self.left[r]) & (symbols[after[at]] == self.right[r])]
            if not len(at):
                continue
            if len(lists) > 1 or self.left[r] == self.right[r]:
                at = np.unique(at)
            if self.left[r] == self.right[r]:
                at = _every_second(at, after)
            gone = after[at]
            following = after[gone]
            symbols[at], symbols[gone] = self.made[r], -1
            after[at], before[following] = following, at
            previous = before[at]
            index(np.concatenate([previous[symbols[previous] >= 0], at]))
        alive = np.flatnonzero(symbols[:n] >= 0)
        return symbols[alive], np.searchsorted(alive, first)


def _every_second(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs of one symbol that overlap, as in aaaa, the first, third and so on."""
    order = np.arange(len(at))
    chained = np.append(False, after[at[:-1]] == at[1:])
    return at[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]


@lru_cache(2)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


def _special_edges(texts: Texts, special: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and ids of special tokens written out in the texts, in order."""
    raw, found = texts.data.tobytes(), []
    for token, number in special.items():
        at = raw.find(token)
        while at >= 0:
            text = np.searchsorted(texts.offsets, at, "right")
            inside = at + len(token) <= texts.offsets[text]
            if inside:
                found.append((at, at + len(token), number))
            at = raw.find(token, at + (len(token) if inside else 1))
    table = np.array(sorted(found), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


class _Block:
    """A block's words as places in its list of different words."""

    def __init__(self, rows: pa.RecordBatch, texts: Texts, special: dict[bytes, int]):
        self.rows = rows
        from_, to, self.special_ids = _special_edges(texts, special)
        characters = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        begins = np.flatnonzero((texts.data & 0xC0) != 0x80)
        edges = np.unique(np.concatenate([texts.offsets, from_, to]))
        starts = begins[word_starts(characters, np.searchsorted(begins, edges))] if len(begins) else begins
        if len(from_):
            inside = np.searchsorted(from_, starts, "right") - 1
            starts = starts[(inside < 0) | (starts >= to[inside]) | (starts == from_[inside])]
        ends = np.append(starts[1:], len(texts.data))
        self.first = np.searchsorted(starts, texts.offsets)
        self.special_at = np.searchsorted(starts, from_)
        self.hashes, at, self.words = np.unique(texts.hashes(starts, ends[: len(starts)]), return_index=True, return_inverse=True)
        self.words = self.words.astype(np.int32)
        self.sizes = (ends[: len(starts)] - starts)[at]
        self.bytes = gather(texts.data, starts[at], self.sizes)


def _encoded(batches: Iterator[pa.RecordBatch], text: str, file: str) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(file)
    group, size = [], 0
    for rows, texts in text_blocks(batches, text):
        group.append(_Block(rows, texts, vocabulary.special))
        size += len(texts.data)
        if size >= GROUP_BYTES:
            yield from _encoded_group(group, vocabulary)
            group, size = [], 0
    if group:
        yield from _encoded_group(group, vocabulary)


def _encoded_group(blocks: list[_Block], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    sizes = np.concatenate([b.sizes for b in blocks])
    data = np.concatenate([b.bytes for b in blocks])
    _, at, place = np.unique(np.concatenate([b.hashes for b in blocks]), return_index=True, return_inverse=True)
    data = gather(data, (np.cumsum(sizes) - sizes)[at], sizes[at])
    ids, first = vocabulary.merged(data, np.append(0, np.cumsum(sizes[at])))
    done = 0
    for block in blocks:
        words = place[done : done + len(block.sizes)][block.words]
        done += len(block.sizes)
        counts = np.diff(first)[words]
        starts = first[words]
        own = np.append(ids, block.special_ids)
        starts[block.special_at] = len(ids) + np.arange(len(block.special_ids))
        counts[block.special_at] = 1
        tokens = gather(own, starts, counts).astype("<u4")
        ends = 4 * np.append(0, np.cumsum(counts))[block.first]
        yield _with_binary(block.rows, "tokens", ends, tokens, pa.binary())


def _with_binary(rows: pa.RecordBatch, name: str, offsets: np.ndarray, data: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    column = pa.Array.from_buffers(kind, len(rows), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([rows.column(0), column], ["doc_id", name])


def _decoded(batches: Iterator[pa.RecordBatch], file: str) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(file)

    def text(tokens: pa.Scalar) -> str:
        ids, pieces = np.frombuffer(tokens.as_buffer(), "<u4"), []
        for k in range(0, len(ids), DECODED_TOKENS):
            some = ids[k : k + DECODED_TOKENS]
            pieces.append(gather(vocabulary.piece_bytes, vocabulary.piece_starts[some], vocabulary.piece_sizes[some]).tobytes())
        return b"".join(pieces).decode("utf-8", "replace")

    for batch in batches:
        column = batch.column("tokens").fill_null(b"")
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // (4 * DECODED_TOKENS), prepend=0))
        for start, stop in pairwise(np.unique([0, *cuts, len(batch)]).tolist()):
            rows = batch.slice(start, stop - start)
            texts = pa.array([text(tokens) for tokens in column.slice(start, stop - start)], pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("tokens"), texts], ["doc_id", "tokens", "text"])


def _shipped(df: DataFrame, file: str) -> str:
    """Give every executor the vocabulary file; returns the name it has there."""
    df.sparkSession.sparkContext.addFile(file)
    return file.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text; returns doc_id and tokens, one row per input row.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the form
    in which training jobs map token files into memory.  The ids equal those of
    the tokenizers library without special tokens added; a special token that is
    written out in a text gets its own id.  A null text counts as empty and
    gives no ids.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(partial(_encoded, text="text", file=_shipped(docs, tokenizer_file)), f"doc_id {kind}, tokens binary")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the rows of :func:`encode`, or any with the columns doc_id and tokens; adds text.

    Bytes that are no valid UTF-8, as when a character was cut, become U+FFFD.
    Null tokens give an empty text.
    """
    encoded = encoded.select("doc_id", "tokens")
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(partial(_decoded, file=_shipped(encoded, tokenizer_file)), f"doc_id {kind}, tokens binary, text string")
