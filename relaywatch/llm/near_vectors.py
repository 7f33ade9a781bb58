"""Groups of near-equal embeddings by an epsilon grid order join.

Vectors of length one whose cosine is at least ``t`` lie within
``eps = sqrt(2 - 2t)`` of each other, and so do their projections on any
orthogonal directions.  Vectors are sorted by the cells of a grid of width
``eps`` on their leading principal directions and cut into blocks.  Two
blocks are joined only if the boxes around their projections are within
``eps``; the join halves the blocks again and again, skips halves that are too
far apart, and computes cosines, in double precision, for what is left.

Equal vectors are one class, so copies cost one row, and of the links in a
pair of blocks only each vector's count and its group's first member are
kept, not all pairs.  The directions are fitted to a sample of about
``SAMPLE`` vectors; they decide only how much can be skipped, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.llm.components import components, smallest_linked
from relaywatch.session import shared_dir

MIN_COSINE = 0.93
DIRECTIONS = 8
SAMPLE = 4096
#: Vectors in a block, and in the parts whose cosines are computed at once.
BLOCK = 512
PART = 64
#: Room for rounding when distances are used to skip blocks.
_SLACK = 1e-6


def _unit(packed: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, space, vector): packed doubles, null for vectors that link with nothing.

    Only vectors of one space, which have the same label and length, are compared.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists(values, lambda x: x != 0)
    space = F.concat_ws("/", F.size(values), F.col("label").cast("string"))

    def pack(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            vectors = [None if v.as_py() is None else np.array(v.as_py(), "<f8").tobytes() for v in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(vectors, pa.binary())], ["vec_id", "space", "vector"])

    rows = embeddings.select(F.col("vec_id").cast("long"), space.alias("space"), F.when(usable, values).alias("vector"))
    return rows.mapInArrow(pack, "vec_id long, space string, vector binary")


def _directions(classes: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal directions as columns, by vector length in bytes."""
    share = SAMPLE / max(1, classes.count())
    picked = classes.where(F.pmod(F.xxhash64("first_id"), F.lit(1_000_000)) < share * 1_000_000)
    by_length: dict[int, list[bytes]] = {}
    for (vector,) in picked.select("vector").collect():  # about SAMPLE rows
        by_length.setdefault(len(vector), []).append(bytes(vector))
    return {n: np.linalg.eigh(np.cov(_unit(rows).T, ddof=0).reshape(n // 8, -1))[1][:, ::-1][:, :DIRECTIONS] for n, rows in by_length.items()}


def _project(rows: np.ndarray, directions: dict[int, np.ndarray]) -> np.ndarray:
    """Projections of rows, padded with zeros; without fitted directions on the first axes."""
    along = directions.get(8 * rows.shape[1], np.eye(rows.shape[1])[:, :DIRECTIONS])
    return np.pad(rows @ along, ((0, 0), (0, DIRECTIONS - along.shape[1])))


def _blocks(classes: DataFrame, directions: dict[int, np.ndarray], eps: float) -> DataFrame:
    """Classes in grid order, cut into blocks with the box around their projections."""

    def place(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            cells = [
                (np.floor(_project(_unit([vector.as_py()]), directions)[0] / eps).clip(-128, 127) + 128).astype(np.uint8).tobytes()
                for vector in batch.column("vector")
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.binary())], [*batch.schema.names, "cell"])

    def block(space: str, rows: list[tuple]) -> dict:
        ids, sizes, vectors = zip(*rows)
        along = _project(_unit(vectors), directions)
        return {
            "space": space,
            "block": ids[0],
            "low": along.min(axis=0).tolist(),
            "high": along.max(axis=0).tolist(),
            "ids": np.array(ids, "<i8").tobytes(),
            "sizes": np.array(sizes, "<i8").tobytes(),
            "vectors": b"".join(vectors),
        }

    kinds = [("space", pa.string()), ("block", pa.int64()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]
    kinds = pa.schema([*kinds, ("ids", pa.binary()), ("sizes", pa.binary()), ("vectors", pa.binary())])

    def cut(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, rows = None, []
        for batch in stream:
            for name, *row in zip(*(batch.column(c).to_pylist() for c in ("space", "first_id", "size", "vector"))):
                if rows and (name != space or len(rows) == BLOCK):
                    yield pa.RecordBatch.from_pylist([block(space, rows)], kinds)
                    rows = []
                space = name
                rows.append(row)
        if rows:
            yield pa.RecordBatch.from_pylist([block(space, rows)], kinds)

    schema = "space string, first_id long, size long, vector binary"
    order = ["space", "cell", "first_id"]
    placed = classes.select("space", "first_id", "size", "vector").mapInArrow(place, schema + ", cell binary")
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    names = "space string, block long, low array<double>, high array<double>, ids binary, sizes binary, vectors binary"
    return placed.mapInArrow(cut, names)


def _near_blocks(blocks: DataFrame, eps: float) -> DataFrame:
    """(a, b) of every two blocks of a space, a <= b, whose boxes lie within ``eps``."""
    reach = eps + _SLACK

    def cells(side: int) -> Column:
        first, last = (F.floor(F.col(name)[0] / reach) for name in ("low", "high"))
        return F.explode(F.sequence(first - side, last + side)).alias("cell")

    boxes = blocks.select("space", "block", "low", "high")
    left = boxes.select("space", cells(0), F.col("block").alias("a"), F.struct("low", "high").alias("one"))
    right = boxes.select("space", cells(1), F.col("block").alias("b"), F.struct("low", "high").alias("two"))
    gaps = F.zip_with(
        F.zip_with("one.low", "two.high", lambda low, high: low - high),
        F.zip_with("two.low", "one.high", lambda low, high: low - high),
        lambda x, y: F.greatest(x, y, F.lit(0.0)),
    )
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    return left.join(right, ["space", "cell"]).where((F.col("a") <= F.col("b")) & (apart <= reach * reach)).select("a", "b").distinct()


def near_pairs(one: tuple, two: tuple, eps: float, min_cosine: float, at: tuple = (0, 0)) -> Iterator[tuple]:
    """Positions of near vectors in two sequences, each given as (unit rows, projections)."""
    (rows, along), (others, beside) = one, two
    gap = np.maximum(np.maximum(along.min(0) - beside.max(0), beside.min(0) - along.max(0)), 0)
    if gap @ gap > (eps + _SLACK) ** 2:
        return
    if max(len(rows), len(others)) <= PART:
        i, j = np.nonzero(rows @ others.T >= min_cosine)
        yield i + at[0], j + at[1]
    elif len(rows) >= len(others):
        half = len(rows) // 2
        yield from near_pairs((rows[:half], along[:half]), two, eps, min_cosine, at)
        yield from near_pairs((rows[half:], along[half:]), two, eps, min_cosine, (at[0] + half, at[1]))
    else:
        half = len(others) // 2
        yield from near_pairs(one, (others[:half], beside[:half]), eps, min_cosine, at)
        yield from near_pairs(one, (others[half:], beside[half:]), eps, min_cosine, (at[0], at[1] + half))


def _links(row: dict, directions: dict[int, np.ndarray], eps: float, min_cosine: float) -> pa.RecordBatch:
    """Of two blocks' vectors that have links: how many, and the first member of their group."""
    ids, sizes, sides = [], [], []
    for side in ("a", "b"):
        ids.append(np.frombuffer(row[f"{side}_ids"], "<i8"))
        sizes.append(np.frombuffer(row[f"{side}_sizes"], "<i8"))
        width = len(row[f"{side}_vectors"]) // len(ids[-1])
        unit = _unit([row[f"{side}_vectors"][k : k + width] for k in range(0, len(row[f"{side}_vectors"]), width)])
        sides.append((unit, _project(unit, directions)))
    found = [*near_pairs(*sides, eps, min_cosine), (np.empty(0, int), np.empty(0, int))]
    i, j = (np.concatenate(places) for places in zip(*found))
    if row["a"] == row["b"]:
        i, j = i[i < j], j[i < j]
        ids, sizes = ids[0], sizes[0]
    else:
        j = j + len(ids[0])
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, i, sizes[j])
    np.add.at(links, j, sizes[i])
    some = np.flatnonzero(links)
    first = smallest_linked(len(ids), i, j)
    return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[first[some]]), pa.array(links[some])], ["a", "b", "links"])


def near_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of ``embeddings`` (vec_id, embedding, label) its links and group.

    Two vectors are linked if their labels are equal and their cosine is at
    least ``min_cosine``.  Returns vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id that links reach) and kept
    (vec_id is component_id).  Null and zero vectors, vectors with null or
    non-finite values and those without label link with nothing.
    """
    shared_dir(embeddings.sparkSession)
    eps = float(np.sqrt(2 - 2 * min_cosine))
    vectors = _usable(embeddings).checkpoint()
    classes = vectors.where("vector is not null and vec_id is not null").groupBy("space", "vector")
    classes = classes.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("size"))
    # A number of its own for each class, as one vec_id may stand on several vectors.
    classes = classes.withColumn("first_id", F.monotonically_increasing_id()).checkpoint()
    directions = _directions(classes)
    blocks = _blocks(classes, directions, eps).checkpoint()

    def link(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for at in range(batch.num_rows):
                yield _links(batch.slice(at, 1).to_pylist()[0], directions, eps, min_cosine)

    def side(name: str) -> DataFrame:
        return blocks.select(F.col("block").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("ids", "sizes", "vectors")))

    pairs = _near_blocks(blocks, eps).join(side("a"), "a").join(side("b"), "b")
    found = pairs.mapInArrow(link, "a long, b long, links long").checkpoint()
    counted = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b")).withColumnRenamed("node", "first_id")
    named = classes.join(groups, "first_id").groupBy("component").agg(F.min("vec_id").alias("name"))
    groups = groups.join(named, "component").select("first_id", "name")
    known = classes.join(counted, "first_id", "left").join(groups, "first_id", "left")
    known = known.select(
        "space",
        "vector",
        (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("name", "vec_id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return vectors.join(known, ["space", "vector"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of near copies of every embedding."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
