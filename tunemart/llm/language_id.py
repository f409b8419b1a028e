"""Language identification by averaged subword embeddings with a linear softmax.

A text is the mean of the embeddings of its hashed subwords (runs of one to
four bytes, blanks included, so that word edges count); a linear layer and a
softmax turn the mean into a language.  The model is trained by stochastic
gradient descent on a bounded sample and calibrated on rows it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.llm.text import IS_SPACE, LOWER, Texts, list_array, mix, text_blocks

UNDETERMINED = "und"

# At most so many labelled documents are used to fit the model.
SAMPLE_DOCUMENTS = 8_000
# Each gives so many of its subwords, drawn evenly from the whole text.
SAMPLE_SUBWORDS = 128

BUCKETS = 1 << 17
DIMENSIONS = 16
SUBWORD_BYTES = (1, 2, 3, 4)


def _buckets(texts: Texts, size: int) -> np.ndarray:
    """The bucket of the subword of ``size`` bytes that starts at each byte of a block.

    Runs of white space and digits look alike; the last bytes of a text reach
    into the padding, never into the next text's letters alone.
    """
    table = LOWER.copy()
    table[IS_SPACE] = 32
    table[48:58] = 48
    padded = np.append(table[texts.data], np.full(size, 32, np.uint8)).astype(np.uint32)
    key = np.zeros(len(texts.data), np.uint32)
    for k in range(size):
        key = key << np.uint32(8) | padded[k : k + len(key)]
    return ((key + np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(15)).astype(np.int64)


@dataclass
class LanguageModel:
    """The fitted model; ``scores`` is embeddings times weights, so a text needs one look-up per subword."""

    languages: list[str]
    scores: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.0

    def logits(self, texts: Texts) -> np.ndarray:
        """Each text's mean score per language."""
        sizes = np.diff(texts.offsets)
        total = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(sizes)
        for size in SUBWORD_BYTES if len(full) else ():
            total[full] += np.add.reduceat(self.scores[_buckets(texts, size)], texts.offsets[full], axis=0)
        return total / np.maximum(sizes, 1)[:, None] / len(SUBWORD_BYTES)

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return _softmax(logits / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _subwords(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Subwords of each text, spread evenly over its whole length."""
    for rows, texts in text_blocks(batches, text):
        rows, sizes = rows.filter(pa.array(np.diff(texts.offsets) > 0)), np.diff(texts.offsets)
        if not len(rows):
            continue
        starts, sizes = texts.offsets[:-1][sizes > 0], sizes[sizes > 0]
        per_size = SAMPLE_SUBWORDS // len(SUBWORD_BYTES)
        places = starts[:, None] + ((np.arange(per_size) + 0.5) / per_size * sizes[:, None]).astype(np.int64)
        chosen = np.concatenate([_buckets(texts, size)[places] for size in SUBWORD_BYTES], axis=1)
        yield pa.RecordBatch.from_arrays([rows.column("lang"), rows.column("draw"), list_array(chosen, pa.int32())], ["lang", "draw", "subwords"])


def _sample(labelled: DataFrame) -> DataFrame:
    """At most SAMPLE_DOCUMENTS rows with their subwords, whether or not ids are missing or repeated."""
    share = int(SAMPLE_DOCUMENTS / max(labelled.count(), 1) * 2**31)
    drawn = labelled.withColumn("draw", F.pmod(F.xxhash64("id", "text"), F.lit(2**31))).where(F.col("draw") < share)
    found = drawn.select("text", "lang", "draw").mapInArrow(partial(_subwords, text="text"), "lang string, draw bigint, subwords array<int>")
    return found.orderBy("draw").limit(SAMPLE_DOCUMENTS)


def train(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", seed: int = 0
) -> LanguageModel:
    """Fit and calibrate a model on documents with a known language.

    Uses a sample of at most SAMPLE_DOCUMENTS rows, chosen by a hash of id and text;
    all of them if there are fewer.  A fifth of the sample is held back: on it the
    temperature is fitted, and the least score accepted is set where the rows
    below it are most often wrong.  Where several scores do that equally well it
    is the smallest one that still stands a little above pure chance.
    Without any labelled text the model knows no language and rejects all.
    """
    rows = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang")).where("lang is not null")
    found = _sample(rows).toPandas()
    if not len(found):
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1)), min_score=2.0)
    subwords = np.stack(found.subwords.to_numpy()).astype(np.int64)
    order = np.lexsort((mix(subwords.astype(np.uint64)).sum(axis=1), found.lang.to_numpy().astype(str)))
    random = np.random.default_rng(seed)
    order = order[random.permutation(len(order))]
    languages = sorted(found.lang.unique())
    labels = np.searchsorted(languages, found.lang.to_numpy()[order])
    subwords = subwords[order]
    held = len(order) // 5
    return _calibrated(_descend(subwords[held:], labels[held:], languages, random), subwords[:held], labels[:held])


def _descend(subwords: np.ndarray, labels: np.ndarray, languages: list[str], random: np.random.Generator) -> LanguageModel:
    """Stochastic gradient descent on the cross-entropy, in mini-batches."""
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    batch, passes = 32, 5
    steps = passes * -(-len(labels) // batch)
    for step in range(steps):
        rate = 1 - step / steps
        chosen = random.integers(0, len(labels), batch)
        words, truth = subwords[chosen], labels[chosen]
        mean = embeddings[words].mean(axis=1)
        error = _softmax(mean @ weights)
        error[np.arange(batch), truth] -= 1
        back = (error @ weights.T).astype(np.float32)
        weights -= rate * 0.5 * (mean.T @ error).astype(np.float32) / batch
        np.add.at(embeddings, words.ravel(), np.repeat(back * np.float32(-rate * 20 / words.shape[1]), words.shape[1], axis=0))
    return LanguageModel(languages, embeddings @ weights)


def _calibrated(model: LanguageModel, subwords: np.ndarray, labels: np.ndarray) -> LanguageModel:
    if not len(labels):
        return model
    logits = model.scores[subwords].mean(axis=1)
    losses = {t: -np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
    model.temperature = float(min(losses, key=losses.get))
    probabilities = model.probabilities(logits)
    scores, right = probabilities.max(axis=1), probabilities.argmax(axis=1) == labels
    chance = 1 / len(model.languages)
    above_chance = chance + 0.1 * (1 - chance)
    candidates = np.linspace(0, 1, 201)
    wrong_below = np.array([np.sum(~right & (scores < c)) - np.sum(right & (scores < c)) for c in candidates])
    best = candidates[wrong_below == wrong_below.max()]
    model.min_score = float(best[np.argmin(np.abs(best - above_chance))])
    return model


def _judged(rows: pa.RecordBatch, texts: Texts, text: str, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and rejection of each text of a block."""
    probabilities = model.probabilities(model.logits(texts))
    lettered = np.array([any(map(str.isalpha, t.as_py() or "")) for t in rows.column(rows.schema.get_field_index(text))])
    scores = np.where(lettered, probabilities.max(axis=1), 0.0)
    names = np.where(lettered, np.array(model.languages, object)[probabilities.argmax(axis=1)], UNDETERMINED)
    return names, scores, ~lettered | (scores < model.min_score)


def _predicted(batches: Iterator[pa.RecordBatch], text: str, shared: Broadcast[LanguageModel]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches, text):
        names, scores, rejected = _judged(rows, texts, text, shared.value)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"])


def _accepted(batches: Iterator[pa.RecordBatch], text: str, shared: Broadcast[LanguageModel]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches, text):
        yield rows.filter(pa.array(~_judged(rows, texts, text, shared.value)[2]))


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: doc_id, lang_pred, score (calibrated
    probability) and rejected (the score is too low to trust).  A text that is
    null or has no letter gives ``und`` with score 0, rejected.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_predicted, text="text", shared=shared), f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def accepted(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents whose language is told with enough certainty, with all their columns and without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_accepted, text=text_column, shared=shared), docs.schema)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept for testing: one in four, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))
