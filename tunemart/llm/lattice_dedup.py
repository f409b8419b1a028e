"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected at random onto eight dimensions and rounded to the
nearest point of the E8 lattice, the densest packing there.  Close vectors fall
on the same or a neighbouring point; several independent tables make it very
likely that every close pair meets in one.  Pairs that meet are compared by
their exact cosine.

The more vectors there are, the more unlike ones share a point.  Larger tables
therefore join the points of several projections into one cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.llm.components import connected_components, local_roots
from tunemart.llm.shared import saved
from tunemart.llm.text import list_array, mix

MIN_COSINE = 0.98

PROBES = 6
# Length of a projected unit vector's components, in lattice units.
SCALE = 0.8
# Joined projections, the tables needed to miss a pair at cosine 0.98 once in ten thousand
# times, and the vectors of one label up to which each meets about ten unlike ones.
SETTINGS = [(1, 4, 2_000), (2, 10, 1_500_000), (3, 24, 2_500_000_000), (4, 60, None)]

# A bucket is compared in blocks of about so many vectors, each pair of blocks in one place.
BLOCK = 500
# About so many bucket entries are handed to a task at once.
BUNDLE = 4_000


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row, doubled so that it is whole.

    E8 is D8 (whole coordinates with an even sum) and D8 moved by one half in
    every coordinate; the nearer of the two candidates is the answer.
    """
    best, least = None, None
    for shift in (0.0, 0.5):
        moved = points - shift
        rounded = np.rint(moved)
        off = moved - rounded
        odd = np.flatnonzero(rounded.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        rounded[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        distance = ((moved - rounded) ** 2).sum(axis=1)
        candidate = 2 * rounded + 2 * shift
        if best is None:
            best, least = candidate, distance
        else:
            best = np.where((distance < least)[:, None], candidate, best)
    return best


def e8_neighbours() -> np.ndarray:
    """The 240 shortest lattice vectors, doubled: two coordinates of 2, or all of 1 with an even number of minus signs."""
    units = np.eye(8)
    pairs = [2 * (a * units[i] + b * units[j]) for i in range(8) for j in range(i) for a, b in product((1, -1), repeat=2)]
    halves = [signs for signs in product((1.0, -1.0), repeat=8) if np.prod(signs) > 0]
    return np.array([*pairs, *halves])


def _cells(points: np.ndarray, salts: np.ndarray) -> np.ndarray:
    total = salts.copy()
    for column in points.T:
        total = mix(total ^ column.astype(np.int64).view(np.uint64))
    return total


def settings(largest_label: int) -> tuple[int, int]:
    """How many projections to join, and how many tables to keep, for so many vectors of one label."""
    return next((joined, tables) for joined, tables, most in SETTINGS if most is None or largest_label <= most)


def lattice_cells(vectors: np.ndarray, labels: np.ndarray, joined: int, tables: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The hashed home cell of each unit vector in every table, and its nearest neighbouring cells.

    Labels enter the hash, so only vectors of one label meet.
    """
    random, around = np.random.default_rng(seed), np.kron(np.eye(joined), e8_neighbours())
    homes, probes = [], []
    for table in range(tables):
        points = vectors @ random.normal(0, SCALE, (vectors.shape[1], 8 * joined)) + random.uniform(0, 2, 8 * joined)
        home = np.hstack([nearest_e8(part) for part in np.split(points, joined, axis=1)])
        salts = mix(labels.astype(np.int64).view(np.uint64) * np.uint64(tables) + np.uint64(table))
        nearest = np.argpartition(-(points - home / 2) @ around.T, PROBES, axis=1)[:, :PROBES]
        homes.append(_cells(home, salts))
        probes.append(np.stack([_cells(home + around[nearest[:, k]], salts) for k in range(PROBES)], axis=1))
    return np.stack(homes, axis=1), np.stack(probes, axis=1)


def _hashed(batches: Iterator[pa.RecordBatch], joined: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Cells of the usable vectors: of some length, with finite components only."""
    for batch in batches:
        groups: dict[int, list[int]] = {}
        for i, vector in enumerate(batch.column("vector")):
            if vector.is_valid and len(vector) and not vector.values.null_count:
                groups.setdefault(len(vector), []).append(i)
        for size, chosen in groups.items():
            rows = batch.take(pa.array(chosen))
            vectors = rows.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            with np.errstate(all="ignore"):
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            usable = np.isfinite(vectors).all(axis=1)
            rows, vectors = rows.filter(pa.array(usable)), vectors[usable]
            if not len(rows):
                continue
            homes, probes = lattice_cells(vectors, rows.column("label").to_numpy(), joined, tables)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), list_array(vectors, pa.float64()), list_array(homes.view(np.int64), pa.int64()),
                 list_array(probes.reshape(len(rows), -1).view(np.int64), pa.int64())],
                ["vec_id", "unit", "homes", "probes"])


def _meets(x: np.ndarray, y: np.ndarray, homes: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """For each pair and table, whether one vector's home is the other's home or among its probes."""
    hx, hy = homes[x], homes[y]
    return (hx == hy) | (probes[x] == hy[:, :, None]).any(axis=2) | (probes[y] == hx[:, :, None]).any(axis=2)


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Count the links within the buckets of a bundle, and tie each vector to one it is connected with there.

    Two vectors may meet in several buckets; the pair counts in the smallest
    bucket of the first table in which it meets.
    """
    rows = rows.sort_values(["cell", "share_a", "share_b"], ignore_index=True)
    group = rows.groupby(["cell", "share_a", "share_b"], sort=False).ngroup().to_numpy()
    ids, at_home, share = rows.vec_id.to_numpy(), rows.at_home.to_numpy(), rows.share.to_numpy()
    between = (rows.share_a != rows.share_b).to_numpy()
    cell = rows.cell.to_numpy()
    counts, pairs = np.zeros(len(rows), np.int64), [np.zeros((2, 0), np.int64)]
    sizes = rows.unit.map(len).to_numpy()
    for size in np.unique(sizes):
        members = np.flatnonzero(sizes == size)
        units = np.stack(rows.unit.to_numpy()[members])
        homes = np.stack(rows.homes.to_numpy()[members])
        probes = np.stack(rows.probes.to_numpy()[members]).reshape(len(members), -1, PROBES)
        for step in range(1, len(members)):
            x = np.flatnonzero(group[members[:-step]] == group[members[step:]])
            if not len(x):
                break
            y = x + step
            a, b = members[x], members[y]
            fit = (at_home[a] | at_home[b]) & ~(between[a] & (share[a] == share[b])) & (ids[a] != ids[b])
            x, y = x[fit], y[fit]
            close = np.einsum("ij,ij->i", units[x], units[y]) >= MIN_COSINE
            x, y = x[close], y[close]
            if not len(x):
                continue
            first = _meets(x, y, homes, probes).argmax(axis=1)
            hx, hy = homes[x, first], homes[y, first]
            seen_x = (hx == hy) | (probes[y, first] == hx[:, None]).any(axis=1)
            seen_y = (hx == hy) | (probes[x, first] == hy[:, None]).any(axis=1)
            chosen = np.where(seen_x & seen_y, np.minimum(hx, hy), np.where(seen_x, hx, hy))
            here = chosen == cell[members[x]]
            a, b = members[x[here]], members[y[here]]
            np.add.at(counts, a, 1)
            np.add.at(counts, b, 1)
            pairs.append(np.stack([a, b]))
    roots = local_roots(len(rows), *np.concatenate(pairs, axis=1))
    found = counts > 0
    return pd.DataFrame({"vec_id": ids[found], "links": counts[found], "tied_to": ids[roots[found]]})


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is 0.98 or more, and group them.

    Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest id reachable by links) and kept (whether it is that
    one).  A vector links with nothing if it or its label is null, or if it is
    empty, zero or holds a null or non-finite component.  Vectors of different
    length never link.  Ids are expected to be unique; rows that repeat an id
    are no links of each other and share one result.

    Only cells in which vectors meet are looked at again.  A crowded cell is cut
    into blocks whose pairs are spread over tasks; tasks return counts and one
    tie per vector, never the pairs.
    """
    vectors = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).alias("vector"), F.col(label_column).cast("bigint").alias("label"))
    usable = vectors.where("vec_id is not null and label is not null and vector is not null")
    largest = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    joined, tables = settings(largest)
    hashed = saved(usable.mapInArrow(partial(_hashed, joined=joined, tables=tables), "vec_id bigint, unit array<double>, homes array<bigint>, probes array<bigint>").dropDuplicates(["vec_id"]), "cells")
    entries = hashed.select("vec_id", F.explode("homes").alias("cell"), F.lit(True).alias("at_home")).union(
        hashed.select("vec_id", F.explode("probes"), F.lit(False)))
    crowded = entries.groupBy("cell").agg(F.count("*").alias("size"), F.max("at_home").alias("lived_in")).where("size > 1 and lived_in")
    shares = saved(crowded.select("cell", F.ceil(F.col("size") / BLOCK).cast("int").alias("shares")), "crowded-cells")
    placed = (
        entries.join(shares, "cell").withColumn("share", F.pmod(F.xxhash64("vec_id"), "shares").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .select("vec_id", "cell", "at_home", "share", F.least("share", "other").alias("share_a"), F.greatest("share", "other").alias("share_b")))
    placed = saved(placed, "cell-entries")
    bundles = max(1, placed.count() // BUNDLE)
    bundled = placed.join(hashed, "vec_id").withColumn("bundle", F.pmod(F.xxhash64("cell", "share_a", "share_b"), F.lit(bundles)))
    links = saved(bundled.groupBy("bundle").applyInPandas(_links, "vec_id bigint, links bigint, tied_to bigint"), "vector-links")
    found = connected_components(links.select(F.col("vec_id").alias("a"), F.col("tied_to").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (
        vectors.select("vec_id").join(counts, "vec_id", "left").join(found.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))

