"""Quality rules: repetition and size limits, and how far a text's make-up strays from its language.

A text's characters fall into a few classes and some of its words are common
function words.  Both histograms are compared with references, one per language,
by the Jensen-Shannon distance; prose stays close to the reference of its
language, while tables, symbol noise and shouting do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.llm.shared import saved
from tunemart.llm.text import IS_SPACE, LOWER, Texts, byte_set, list_array, mix, text_blocks, windows

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Distances run from 0 (same make-up) to 1 (nothing in common).  A short text strays
# by chance alone, so its limit is higher by SAMPLE_ALLOWANCE / sqrt(words).
MAX_DISTANCE = 0.19
SAMPLE_ALLOWANCE = 0.7
# Texts under this length are too small a sample for a histogram.
MIN_COMPARED_WORDS = 50

SYMBOLS = b"#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = """
the of and to in is that for it as with was on are by this be at from or
der die und das ist nicht ein eine zu von mit den auf für im dem des sich als auch
le la les de et un une est que qui dans pour pas sur du des en il ce au
el los las y que una por con para su no se lo del al como es un más
""".split()

CHARACTER_CLASSES = {
    "lower": bytes(range(97, 123)),
    "upper": bytes(range(65, 91)),
    "digit": bytes(range(48, 58)),
    "space": b" \t\n\x0b\x0c\r",
    "punctuation": b".,;:!?'\"()-",
    "other_ascii": bytes(b for b in range(128) if not chr(b).isalnum() and b not in b" \t\n\x0b\x0c\r.,;:!?'\"()-"),
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "words"]
_COUNTS = ", ".join(f"{name} bigint" for name in MEASURES[:5])


# Per language, the mean shares of character classes and of common words.
References = list[tuple[np.ndarray, np.ndarray]]


@lru_cache(1)
def _common_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the common words in ascending order, and each one's place in the histogram."""
    words = [w.encode() for w in dict.fromkeys(COMMON_WORDS)]
    ends = np.cumsum([len(w) for w in words])
    hashes = Texts(np.frombuffer(b"".join(words), np.uint8), np.array([0, ends[-1]])).hashes(ends - [len(w) for w in words], ends)
    order = np.argsort(hashes)
    return hashes[order], order


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def _measured(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches, text):
        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *_measures(texts)], ["doc_id", "lang", *MEASURES])


def _measures(texts: Texts) -> list[pa.Array]:
    """The MEASURES of each text of a block."""
    common, places = _common_hashes()
    starts_character = ~byte_set(bytes(range(0x80, 0xC0)))
    kinds = [byte_set(members) for members in CHARACTER_CLASSES.values()]
    data, n = texts.data, len(texts)
    in_word = ~IS_SPACE[data]
    starts, ends, first = texts.spans(in_word)
    words = texts.hashes(starts, ends)
    salt = mix(np.arange(n, dtype=np.uint64))

    triples, at, offsets = windows(words, first, 3)
    repeated = at[_repeats(mix(triples ^ np.repeat(salt, np.diff(offsets))))]
    covered = np.unique(np.concatenate([repeated, repeated + 1, repeated + 2]))

    cuts = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([texts.offsets[:-1], cuts + 1]))
    line_starts = line_starts[line_starts < len(data)]
    owner = np.searchsorted(texts.offsets, line_starts, "right") - 1
    line_ends = np.minimum(np.concatenate([line_starts[1:], [len(data)]]), texts.offsets[owner + 1])
    line_ends = line_ends - (data[np.maximum(line_ends, 1) - 1] == 10) * (line_ends > line_starts)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, owner = line_starts[worded], line_ends[worded], owner[worded]
    lines = mix(texts.hashes(line_starts, line_ends) ^ salt[owner])
    _, distinct = np.unique(lines, return_index=True)
    repeats = np.bincount(owner, minlength=n) - np.bincount(owner[distinct], minlength=n)

    lowered = texts.mapped(LOWER).hashes(starts, ends)
    found = np.minimum(np.searchsorted(common, lowered), len(common) - 1)
    hit = np.flatnonzero(common[found] == lowered)
    cells = (np.searchsorted(first, hit, "right") - 1) * len(common) + places[found[hit]]
    histogram = np.bincount(cells, minlength=n * len(common)).reshape(n, -1)
    characters = np.stack([texts.count(kind[data]) for kind in kinds], axis=1)
    return [
        pa.array(np.diff(first)), pa.array(texts.count(in_word & starts_character[data])), pa.array(texts.count(byte_set(SYMBOLS)[data])),
        pa.array(repeats), pa.array(np.diff(np.searchsorted(covered, first))), list_array(characters, pa.int32()), list_array(histogram, pa.int32()),
    ]


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance of distributions in the last axis, with base-2 logarithms."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(parts.sum(axis=-1) / 2, 0, 1))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(n_words: np.ndarray, characters: np.ndarray, words: np.ndarray, references: References) -> np.ndarray:
    """Each text's distance from its nearest reference: the mean of its characters' and its words'."""
    others = np.maximum(n_words - words.sum(axis=1), 0)
    characters, words = _shares(characters), _shares(np.column_stack([words, others]))
    nearest = np.ones(len(n_words))
    for reference_characters, reference_words in references:
        nearest = np.minimum(nearest, (jensen_shannon(characters, reference_characters) + jensen_shannon(words, reference_words)) / 2)
    return nearest


def _judged(measures: list[pa.Array], references: References) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each text fails the base rules, whether it is kept, and its distance."""
    n_words, n_repeat_words = measures[0].to_numpy(), measures[4].to_numpy()
    distances = _distances(n_words, _matrix(measures[5]), _matrix(measures[6]), references)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)
    strange = (n_words >= MIN_COMPARED_WORDS) & (distances > MAX_DISTANCE + SAMPLE_ALLOWANCE / np.sqrt(np.maximum(n_words, 1)))
    return failed, ~failed & ~(strange & bool(references)), distances


def _verdicts(batches: Iterator[pa.RecordBatch], references: References) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            judged = _judged([batch.column(name) for name in MEASURES], references)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(batch.column(name) for name in MEASURES[:5]), *map(pa.array, judged)],
                ["doc_id", *MEASURES[:5], "base_failed", "kept", "distance"])


def _passing(batches: Iterator[pa.RecordBatch], text: str, references: References) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches, text):
        yield rows.filter(pa.array(_judged(_measures(texts), references)[1]))


def _saved_measures(docs: DataFrame, id_column: str, text_column: str, lang_column: str) -> DataFrame:
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return saved(docs.mapInArrow(partial(_measured, text="text"), f"doc_id {kind}, lang string, {_COUNTS}, characters array<int>, words array<int>"), "measures")


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Judge every document by the base rules and by its distance from its nearest language.

    Returns one row per document: doc_id, n_words, word_chars (code points in
    words), n_symbols, n_dup_lines (lines with a word that equal an earlier
    one), n_repeat_words (words in three-word windows that occur again in the
    text), base_failed, kept and distance.  A null text counts as empty and
    fails for its length.  Repeated rows are each judged.

    The reference of a language is the mean make-up of all its documents that
    pass the base rules.  A document is compared with every reference, so a
    wrong or missing language does no harm; without any reference the distance
    is 1 and only the base rules count.  Texts are read once: references and
    verdicts come from the saved measures.
    """
    measures = _saved_measures(docs, id_column, text_column, lang_column)
    kind = measures.schema["doc_id"].dataType.simpleString()
    return measures.drop("lang").mapInArrow(
        partial(_verdicts, references=_references(measures)), f"doc_id {kind}, {_COUNTS}, base_failed boolean, kept boolean, distance double")


def well_made(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The documents that pass all rules, with all their columns.

    The texts are measured again rather than joined with their verdicts, which
    costs less than a shuffle of the corpus.
    """
    references = _references(_saved_measures(docs, id_column, text_column, lang_column))
    return docs.mapInArrow(partial(_passing, text=text_column, references=references), docs.schema)


def _references(measures: DataFrame) -> References:
    """Mean character and word shares of the sound texts of each language; some hundred numbers per language."""
    sound = (F.col("n_words") >= MIN_WORDS) & (100 * F.col("n_repeat_words") <= MAX_REPEATED_PERCENT * F.col("n_words"))
    n_words = len(dict.fromkeys(COMMON_WORDS))
    characters = [F.avg(F.col("characters")[i] / F.greatest(F.aggregate("characters", F.lit(0), lambda a, x: a + x), F.lit(1))) for i in range(len(CHARACTER_CLASSES))]
    words = [F.avg(F.col("words")[i] / F.col("n_words")) for i in range(n_words)]
    found = measures.where(sound & F.col("lang").isNotNull()).groupBy("lang").agg(*(c.alias(f"m{i}") for i, c in enumerate(characters + words))).drop("lang").collect()
    result = []
    for row in found:
        shares = np.array(row)
        common = shares[len(characters) :]
        result.append((shares[: len(characters)], np.append(common, 1 - common.sum())))
    return result
