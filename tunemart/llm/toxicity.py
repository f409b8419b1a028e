"""Toxicity scores from boosted trees over a few dense features of each text.

The features are densities: insults from a lexicon, insults near "you", capitals,
exclamation and symbols, and words spelled to slip past a filter.  Part of the
lexicon is given, the rest is learned from labelled texts, so that other
languages than English count too.  Isotonic regression turns the trees' output
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.llm.shared import saved
from tunemart.llm.text import IS_SPACE, LOWER, Texts, byte_set, list_array, mix, text_blocks

# At most so many labelled documents are used to fit the model.
SAMPLE_DOCUMENTS = 20_000

# From this score on, a text counts as toxic.
TOXIC_SCORE = 0.3

INSULTS = """
idiot idiots moron morons stupid loser losers pathetic worthless trash scum disgusting clown dumb dumbass
imbecile jerk bastard bitch asshole shit crap retard freak pig filth vermin scumbag
idiota imbécil estúpido basura idiot arschloch dumm trottel abschaum connard imbécile stupide
""".split()

SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted vosotros".split()

# Bytes that stand in for letters in disguised words.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

NEAR_WORDS = 5
STEM_BYTES = (4, 5, 6, 7, 8)

# A word or stem is learned if at least so many toxic texts have it, its texts are toxic
# several times as often as others, and by more than so many standard deviations.
MIN_TOXIC_TEXTS = 5
MIN_LIFT = 4
MIN_DEVIATIONS = 6

FEATURES = [
    "log_words", "insults", "learned_words", "learned_stems", "log_hits", "second_person", "insults_near_second_person",
    "capitals", "exclamation", "symbols", "broken_words", "disguised_insults",
]

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_ALNUM = _LETTER | byte_set(b"0123456789")


def _hashed(words: list[str]) -> np.ndarray:
    data = [w.encode() for w in dict.fromkeys(words)]
    ends = np.cumsum([len(w) for w in data])
    return np.sort(Texts(np.frombuffer(b"".join(data), np.uint8), np.array([0, ends[-1]])).hashes(ends - [len(w) for w in data], ends))


def _among(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(members):
        return np.zeros(len(values), bool)
    return members[np.minimum(np.searchsorted(members, values), len(members) - 1)] == values


def _words(texts: Texts) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hashes of the words, of their stems of each length, and each text's first word."""
    lowered = texts.mapped(LOWER)
    starts, ends, first = lowered.spans(_LETTER[lowered.data])
    every = np.concatenate([ends, *(np.minimum(starts + size, ends) for size in STEM_BYTES)])
    hashes = np.split(lowered.hashes(np.tile(starts, 1 + len(STEM_BYTES)), every), 1 + len(STEM_BYTES))
    stems = [np.where(ends - starts > size, mix(h + np.uint64(size)), np.uint64(0)) for size, h in zip(STEM_BYTES, hashes[1:], strict=True)]
    return hashes[0], stems, first


def _unmasked(texts: Texts) -> Texts:
    """The texts with look-alikes turned into letters and other signs inside words dropped."""
    table = LOWER.copy()
    for sign, letter in LOOKALIKES.items():
        table[ord(sign)] = ord(letter)
    data = table[texts.data]
    keep = _LETTER[data] | IS_SPACE[data]
    return Texts(data[keep], np.append(0, np.cumsum(texts.count(keep))))


@dataclass
class Lexicon:
    """Sorted hashes of given insults, of learned words and of learned stems."""

    insults: np.ndarray
    words: np.ndarray
    stems: np.ndarray
    second_person: np.ndarray

    def features(self, texts: Texts) -> np.ndarray:
        words, stems, first = _words(texts)
        insult, learned = _among(words, self.insults), _among(words, self.words)
        stem = np.any([_among(s, self.stems) for s in stems], axis=0)
        hit, you = insult | learned | stem, _among(words, self.second_person)
        near = np.zeros(len(words), bool)
        at = np.flatnonzero(you)
        for step in range(-NEAR_WORDS, NEAR_WORDS + 1):
            near[np.clip(at + step, 0, max(len(words) - 1, 0))] = True

        unmasked = _unmasked(texts)
        starts, ends, own = unmasked.spans(_LETTER[unmasked.data])
        disguised = _among(unmasked.hashes(starts, ends), self.insults)

        def runs(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))

        data = texts.data
        inner = np.zeros(len(data), bool)
        inner[1:-1] = _LETTER[data[:-2]] & _LETTER[data[2:]] & ~IS_SPACE[data[1:-1]] & ~byte_set(b"'-.,")[data[1:-1]] & ~_LETTER[data[1:-1]]
        n_words = np.diff(first)
        per_word = 100 / np.maximum(n_words, 1)
        letters, hits = np.maximum(texts.count(_LETTER[data]), 1), runs(hit, first)
        return np.column_stack([
            np.log1p(n_words), runs(insult, first) * per_word, runs(learned, first) * per_word, runs(stem, first) * per_word, np.log1p(hits),
            runs(you, first) * per_word, runs(hit & near, first) * per_word, texts.count((data >= 65) & (data <= 90)) / letters,
            texts.count(byte_set(b"!?")[data]) * per_word, texts.count(~_ALNUM[data] & ~IS_SPACE[data] & ~byte_set(b".,;:!?'\"()-")[data]) / letters,
            texts.count(inner) * per_word, np.maximum(runs(disguised, own) - runs(insult, first), 0) * per_word,
        ])


def _occurrences(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a block each word and stem stands."""
    for rows, texts in text_blocks(batches, text):
        words, stems, first = _words(texts)
        owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
        toxic = rows.column("toxic").to_numpy(zero_copy_only=False) == 1
        for kind, keys in ((0, words), *((1, s) for s in stems)):
            pairs = np.unique(np.rec.fromarrays([keys, owner]))
            pairs = pairs[pairs.f0 != 0]
            distinct, at = np.unique(pairs.f0, return_inverse=True)
            bad = np.bincount(at, weights=toxic[pairs.f1.astype(np.int64)], minlength=len(distinct)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(distinct), kind)), pa.array(distinct.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(distinct)))],
                ["kind", "key", "toxic", "texts"])


def _featured(batches: Iterator[pa.RecordBatch], text: str, shared) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches, text):
        features = list_array(shared.value.features(texts), pa.float64())
        yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in rows.schema.names if c != text), features], [*(c for c in rows.schema.names if c != text), "features"])


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit on documents labelled 1 (toxic) or 0; the caller bounds their number.

    A hash of the text splits them three ways: the lexicon is learned on one
    half, the trees on a third, the calibration on the rest, so that each step
    sees texts the one before has not fitted.  Copies of a text fall in the same
    part and count once.  If a part has only one label, every text gets the
    share of toxic texts as its score.
    """
    rows = labelled.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("toxic"))
    rows = saved(
        rows.where("text is not null and toxic is not null").dropDuplicates(["text", "toxic"])
        .withColumn("part", F.pmod(F.xxhash64("text"), F.lit(12)).cast("int")), "toxicity-sample")
    counted = rows.where("part < 6").select("toxic", "text").mapInArrow(partial(_occurrences, text="text"), "kind bigint, key bigint, toxic bigint, texts bigint")
    usual = float(rows.agg(F.avg("toxic")).first()[0] or 0)
    expected = F.col("texts") * usual
    learned = (
        counted.groupBy("kind", "key").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .where((F.col("toxic") >= MIN_TOXIC_TEXTS) & (F.col("toxic") >= MIN_LIFT * expected))
        .where(F.col("toxic") - expected >= MIN_DEVIATIONS * F.sqrt(expected * (1 - usual))).select("kind", "key").toPandas())
    words, stems = (np.sort(learned.key[learned.kind == kind].to_numpy(np.int64).view(np.uint64)) for kind in (0, 1))
    lexicon = Lexicon(_hashed(INSULTS), words, stems, _hashed(SECOND_PERSON))

    fitted = saved(features(rows.where("part >= 6"), lexicon, ["toxic", "part"]), "toxicity-features").coalesce(4)
    seen = {(r["trees"], r["toxic"]) for r in fitted.select((F.col("part") < 10).alias("trees"), "toxic").distinct().collect()}
    if len(seen) < 4:
        return ToxicityModel(lexicon, None, None, usual)
    fitted = fitted.withColumn("vector", array_to_vector("features"))
    trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(fitted.where("part < 10"))
    raw = trees.transform(fitted.where("part >= 10")).select(F.col("toxic").cast("double"), vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(raw), 0.0)


def features(docs: DataFrame, lexicon: Lexicon, columns: list[str]) -> DataFrame:
    """The features of every whole text, beside the named columns."""
    docs = docs.select(*columns, "text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    return docs.mapInArrow(partial(_featured, text="text", shared=shared), f"{schema}, features array<double>")


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text; returns doc_id and score (0 to 1), one row per input row.

    A null or empty text has no features but its length, and gets a low score.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    if model.trees is None:
        return docs.select("doc_id", F.lit(model.share).alias("score"))
    featured = features(docs, model.lexicon, ["doc_id"]).withColumn("vector", array_to_vector("features"))
    raw = model.trees.transform(featured).select("doc_id", vector_to_array("probability")[1].alias("raw"))
    # The calibrated steps are flat; a little of the raw probability keeps their order.
    return model.calibration.transform(raw).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.98 * F.col("calibrated") + 0.02 * F.col("raw"))).alias("score"))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Documents with their toxic label; at most ``limit`` of them, chosen by a hash of the id."""
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
