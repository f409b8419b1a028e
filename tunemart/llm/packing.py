"""Packing documents into as few training sequences of a fixed length as possible.

A plan is worked out from the number of pieces of each length alone, so its cost
does not depend on the size of the corpus.  Long pieces are sorted into groups of
equal size and rounded up to the longest of their group.  That leaves few sizes,
for which the best mix of configurations is found; the pieces themselves then take
the places of their group, and short ones fill the gaps, each where it fits best.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunemart.llm.shared import saved

# Pieces up to this share of a sequence fill gaps instead of shaping configurations.
SHORT = 1 / 3
GROUPS = 400
# Configurations are improved until they need at most so much more than the least possible number of sequences.
CLOSE = 1e-4
# A length and a rank share one 64-bit key: up to 2**40 pieces of each length, of up to 2**22 tokens.
RANK_BITS = 40


def best_configuration(sizes: np.ndarray, values: np.ndarray, limit: int) -> np.ndarray:
    """How many pieces of each size to put into one sequence for the greatest total value."""
    stages = np.zeros((len(sizes) + 1, limit + 1))
    for k, (size, value) in enumerate(zip(sizes, values, strict=True), 1):
        best = stages[k]
        best[:] = stages[k - 1]
        if value > 0:
            for _ in range(limit // size):
                best[size:] = np.maximum(best[size:], best[:-size] + value)
    taken, room = np.zeros(len(sizes), np.int64), limit
    for k in range(len(sizes), 0, -1):
        while room >= sizes[k - 1] and stages[k, room] > stages[k - 1, room]:
            taken[k - 1] += 1
            room -= sizes[k - 1]
    return taken


def configurations(sizes: np.ndarray, counts: np.ndarray, limit: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, for nearly all of the given pieces.

    This solves the linear programme over all configurations by generating them as
    they are needed.  Rounding down leaves less than one sequence per size.
    """
    chosen = np.diag(limit // sizes).astype(np.float64)
    inverse = np.diag(1 / np.diag(chosen))
    used = inverse @ counts
    while True:
        prices = inverse.sum(axis=0)
        new = best_configuration(sizes, prices, limit).astype(np.float64)
        worth = prices @ new
        if worth <= 1 + CLOSE:
            break
        change = inverse @ new
        with np.errstate(divide="ignore", invalid="ignore"):
            leaving = int(np.where(change > 1e-9, used / change, np.inf).argmin())
        step = used[leaving] / change[leaving]
        used = np.maximum(used - step * change, 0)
        used[leaving] = step
        chosen[:, leaving] = new
        inverse[leaving] /= change[leaving]
        others = np.arange(len(sizes)) != leaving
        inverse[others] -= np.outer(change[others], inverse[leaving])
    return [(chosen[:, k].astype(np.int64), int(used[k] + 1e-6)) for k in range(len(sizes)) if used[k] + 1e-6 >= 1]


class Plan:
    """Where the pieces of each length go.

    Piece number ``rank`` of a length belongs to the run with the greatest ``first``
    up to it; it stands in sequence ``sequence + rank - first`` at ``offset``.
    """

    def __init__(self, limit: int):
        self.limit, self.sequences = limit, 0
        self.runs: list[tuple[int, int, int, int]] = []
        self.placed = np.zeros(limit + 1, np.int64)
        # Ranges of sequences by the room that is left in them.
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(limit + 1)]

    def put(self, length: int, sequence: int, count: int, offset: int) -> None:
        """Place the next ``count`` pieces of a length, one in each of as many sequences."""
        self.runs.append((length, int(self.placed[length]), sequence, offset))
        self.placed[length] += count

    def fill(self, sequence: int, count: int, offset: int, places: list[deque]) -> None:
        """Give a range of sequences one piece from each queue of (length, count) in turn."""
        ranges = [(sequence, count, offset)]
        for queue in places:
            following = []
            for start, size, used in ranges:
                while size:
                    length, waiting = queue.popleft()
                    some = min(size, waiting)
                    if waiting > some:
                        queue.appendleft((length, waiting - some))
                    self.put(length, start, some, used)
                    following.append((start, some, used + length))
                    start, size = start + some, size - some
            ranges = following
        for start, size, used in ranges:
            self.open[self.limit - used].append((start, size))

    def best_fit(self, length: int, count: int) -> None:
        """Put pieces of one length where they leave the least room, then into new sequences."""
        room = length
        while count and room <= self.limit:
            if not self.open[room]:
                room += 1
                continue
            start, size = self.open[room].pop()
            each = min(room // length, count)
            some = min(size, count // each)
            if size > some:
                self.open[room].append((start + some, size - some))
            for k in range(each):
                self.put(length, start, some, self.limit - room + k * length)
            self.open[room - each * length].append((start, some))
            count -= some * each
        if count:
            each = min(self.limit // length, count)
            self.open[self.limit].append((self.sequences, -(-count // each)))
            self.sequences += -(-count // each)
            self.best_fit(length, count)


def plan(counts: np.ndarray, limit: int, groups: int = GROUPS) -> Plan:
    """Plan the packing of counts[n] pieces of each length n from 1 to ``limit``."""
    made = Plan(limit)
    lengths = [(n, int(counts[n])) for n in range(limit, 0, -1) if counts[n]]
    long = deque((n, c) for n, c in lengths if n > limit * SHORT)
    share = max(1, -(-sum(c for _, c in long) // groups))
    queues: dict[int, deque] = {}
    while long:
        size, room = long[0][0], share
        queue = queues.setdefault(size, deque())
        while long and room:
            length, waiting = long.popleft()
            some = min(room, waiting)
            if waiting > some:
                long.appendleft((length, waiting - some))
            queue.append((length, some))
            room -= some
    sizes = np.array([*queues], np.int64)
    if len(sizes):
        for configuration, times in configurations(sizes, np.array([sum(c for _, c in q) for q in queues.values()]), limit):
            # A size may be covered more than once by the last configurations; then fewer sequences take it.
            places = [queues[size] for size, n in zip(sizes.tolist(), configuration.tolist(), strict=True) for _ in range(n)]
            need = {size: n for size, n in zip(sizes.tolist(), configuration.tolist(), strict=True) if n}
            times = min([times, *(sum(c for _, c in queues[size]) // n for size, n in need.items())])
            if times:
                made.fill(made.sequences, times, 0, places)
                made.sequences += times
    rest = np.zeros(limit + 1, np.int64)
    for length, count in [*(item for queue in queues.values() for item in queue), *((n, c) for n, c in lengths if n <= limit * SHORT)]:
        rest[length] += count
    for length in range(limit, 0, -1):
        if rest[length]:
            made.best_fit(length, int(rest[length]))
    return made


def _numbered(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within this task."""
    task, seen = TaskContext.get().partitionId(), np.zeros(limit + 1, np.int64)
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        order = np.argsort(lengths, kind="stable")
        counts = np.bincount(lengths, minlength=limit + 1)
        places = np.empty(len(lengths), np.int64)
        places[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
        seen += counts
        columns = [*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(places)]
        yield pa.RecordBatch.from_arrays(columns, ["row", "length", "task", "place"])


def _seated(batches: Iterator[pa.RecordBatch], runs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Look up the sequence and offset of pieces that are numbered within their length."""
    keys = runs[:, 0] << RANK_BITS | runs[:, 1]
    for batch in batches:
        lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
        at = np.searchsorted(keys, lengths << RANK_BITS | ranks, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(runs[at, 2] + ranks - runs[at, 1]), pa.array(runs[at, 3])], ["row", "sequence_id", "offset"])


def pieces(encoded: DataFrame, limit: int, end_token: int | None = None) -> DataFrame:
    """Cut encoded documents into pieces of at most ``limit`` tokens.

    ``encoded`` has doc_id and tokens (little-endian unsigned 32-bit ids); null
    tokens count as none.  An end token closes each document.  Documents that fit
    stay whole; of a longer one every piece but the first is full.  Returns doc_id,
    piece (from 0), start (tokens of the document before it), length and tokens.  A
    document without any token gives no piece.
    """
    end = b"" if end_token is None else end_token.to_bytes(4, "little")
    whole = encoded.select("doc_id", F.concat(F.coalesce("tokens", F.lit(b"")), F.lit(end)).alias("whole")).withColumn("n", (F.octet_length("whole") / 4).cast("bigint"))
    cut = whole.where("n > 0").withColumn("piece", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("n") / limit) - 1).cast("int"))))
    stop = F.col("n") - limit * (F.ceil(F.col("n") / limit) - 1 - F.col("piece"))
    start = F.greatest(stop - limit, F.lit(0))
    placed = cut.select("doc_id", "piece", start.cast("bigint").alias("start"), (stop - start).cast("bigint").alias("length"), "whole")
    tokens: Column = F.col("whole").substr((4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return placed.select("doc_id", "piece", "start", "length", tokens.alias("tokens"))


def pack(lengths: DataFrame, limit: int) -> DataFrame:
    """Seat every row in a sequence of at most ``limit`` tokens, using as few sequences as it can.

    ``lengths`` has the column length, from 1 to ``limit``, and any others; a row
    with another length or none raises an error, as no sequence can hold it.
    Returns all rows with two more columns: sequence_id and offset, the row's place
    there.  Rows of a sequence follow each other without a gap.  Columns of these
    names that the input has are replaced.  Equal rows are seated one by one.

    Only the number of rows per length and the plan, a few thousand ranges, pass
    through the driver.  Rows are numbered where they are written, so that a length
    that most rows share is never gathered in one place.
    """
    spark = lengths.sparkSession
    fits = F.when(F.col("length").between(1, limit), F.col("length")).otherwise(F.raise_error(F.lit(f"a length is not from 1 to {limit}")).cast("bigint"))
    rows = lengths.drop("sequence_id", "offset")
    wrapped = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), fits.cast("bigint").alias("length"))
    kind = T.StructType([wrapped.schema["row"], T.StructField("length", T.LongType())])
    numbered = saved(wrapped.mapInArrow(partial(_numbered, limit=limit), T.StructType([*kind, T.StructField("task", T.IntegerType()), T.StructField("place", T.LongType())])), "numbered-pieces")
    tasks = numbered.groupBy("length", "task").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = saved(tasks.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))), "pieces-by-task")
    counts = np.zeros(limit + 1, np.int64)
    for length, n in tasks.groupBy("length").agg(F.sum("rows")).collect():
        counts[length] = n
    runs = np.array(sorted(plan(counts, limit).runs), np.int64).reshape(-1, 4)
    ranked = numbered.join(tasks.drop("rows"), ["length", "task"]).select("row", "length", (F.col("before") + F.col("place")).alias("rank"))
    seated = ranked.mapInArrow(partial(_seated, runs=runs), T.StructType([kind["row"], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
    return seated.select("row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The tokens of each packed sequence, in order: sequence_id and tokens."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(ordered, F.lit(b""), lambda tokens, part: F.concat(tokens, part["tokens"]))
    return packed.groupBy("sequence_id").agg(joined.alias("tokens"))
