"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label are scaled to unit length and turned so that the directions of largest spread come
first. A grid with cells as wide as the largest distance of a link is laid over these leading directions,
and the vectors are sorted by cell. The sequence is cut into intervals; two intervals are compared only if
the boxes around them come close enough. Inside a task, pairs of intervals are halved again and again, and
halves that are provably too far apart are skipped.

Equal vectors are compared once and counted as often as they occur. The turn is fitted to a bounded sample. It affects speed alone: turning keeps all distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.near_dedup import spanning_links
from eventlens.llm.staging import staged

COSINE = 0.93
#: Leading directions that carry the grid, and vectors that their fit reads at most.
DIRECTIONS, FIT_ROWS = 6, 5000
#: Of these, the directions in whose cells intervals meet.
CELL_DIRECTIONS = 3
#: Vectors in an interval, and in a piece that is compared without further halving.
INTERVAL, PIECE = 2048, 256
#: Room for rounding in distances between boxes, which are compared in another basis than the cosines.
SLACK = 1e-9


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles of length one, filled up with zeros to ``width`` components."""
    rows = np.zeros((len(column), width))
    for row, vector in zip(rows, column):
        row[: len(vector.values)] = vector.values.to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(table: DataFrame) -> DataFrame:
    """The different vectors of each label that can have links: node, label, embedding and copies."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.filter(table["label"].isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return usable.groupBy("label", "embedding").agg(F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id())


def leading_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal directions of largest spread among at most FIT_ROWS vectors."""
    sample = unit_rows(vectors.select("embedding").limit(FIT_ROWS).toArrow()["embedding"].combine_chunks(), width)
    _, turned = np.linalg.eigh(sample.T @ sample - len(sample) * np.outer(sample.mean(axis=0), sample.mean(axis=0)))
    return turned[:, ::-1][:, :DIRECTIONS]


def grid_intervals(vectors: DataFrame, turn: np.ndarray, reach: float) -> DataFrame:
    """Sort the vectors by label, number of components and grid cell, and cut them into intervals.

    Each row is an interval: its vectors' nodes, copies and components, and the box around them.
    """
    width = len(turn)
    label = vectors.schema["label"].dataType.simpleString()

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = np.floor(unit_rows(batch["embedding"], width) @ turn / reach).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([*cells], pa.list_(pa.int32()))], [*batch.schema.names, "cell"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = list(zip(batch["label"].to_pylist(), batch["size"].to_pylist()))
            start = 0
            for end in range(1, len(group) + 1):
                if end == len(group) or group[end] != group[start] or end - start == INTERVAL:
                    part = batch.slice(start, end - start)
                    rows = unit_rows(part["embedding"], width)
                    places = rows @ turn
                    box = [{"low": low, "high": high} for low, high in zip(places.min(axis=0), places.max(axis=0))]
                    row = {"label": group[start][0], "size": group[start][1], "nodes": part["node"].to_pylist(), "copies": part["copies"].to_pylist(), "rows": rows.tobytes(), "box": box}
                    yield pa.RecordBatch.from_pylist([row], interval)
                    start = end

    box_type = pa.list_(pa.struct([("low", pa.float64()), ("high", pa.float64())]))
    longs = pa.list_(pa.int64())
    celled = vectors.select("node", "copies", "label", F.size("embedding").alias("size"), "embedding")
    schema = f"node long, copies long, label {label}, size int, embedding {vectors.schema['embedding'].dataType.simpleString()}, cell array<int>"
    order = ["label", "size", "cell", "node"]
    interval = pa.schema([("label", pa.from_numpy_dtype(np.int64)), ("size", pa.int32()), ("nodes", longs), ("copies", longs), ("rows", pa.binary()), ("box", box_type)])
    placed = celled.mapInArrow(locate, schema).withColumn("label", F.col("label").cast("long"))
    sequence = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return sequence.mapInArrow(cut, "label long, size int, nodes array<long>, copies array<long>, rows binary, box array<struct<low: double, high: double>>")


def close_pairs(intervals: DataFrame, reach: float, directions: int) -> DataFrame:
    """Pairs of intervals (a, b) of one label whose boxes are no further apart than ``reach``.

    Intervals meet in the grid cells that their boxes cover in the first ``directions``, of one side with the
    cells around them, so those of distant cells are never paired.
    """

    def in_cells(side: str, margin: float) -> DataFrame:
        rows = intervals.select("label", "size", F.col("interval").alias(side), F.col("box").alias(f"box_{side}"))
        for n in range(directions):
            ends = F.col(f"box_{side}")[n]
            first = F.floor((ends["low"] - margin) / reach)
            rows = rows.select("*", first.alias(f"first_{side}{n}"), F.explode(F.sequence(first, F.floor((ends["high"] + margin) / reach))).alias(f"cell{n}"))
        return rows

    gaps = F.zip_with("box_a", "box_b", lambda x, y: F.pow(F.greatest(F.lit(0.0), x["low"] - y["high"], y["low"] - x["high"]), F.lit(2.0)))
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)
    cells = [f"cell{n}" for n in range(directions)]
    met = in_cells("a", 0.0).join(in_cells("b", reach * (1 + SLACK) + SLACK), ["label", "size", *cells]).filter("a <= b")
    for n in range(directions):  # of the cells that two intervals share, the first one pairs them
        met = met.filter(F.col(f"cell{n}") == F.greatest(f"first_a{n}", f"first_b{n}"))
    return met.filter(distance <= reach * reach + SLACK).select("a", "b")


def join_sequences(first: np.ndarray, second: np.ndarray, turn: np.ndarray, reach: float, cosine: float) -> np.ndarray:
    """Which rows of two sequences are linked, halving the sequences while their boxes are close."""
    near = np.zeros((len(first), len(second)), bool)
    places = first @ turn, second @ turn
    waiting = [(0, len(first), 0, len(second))]
    while waiting:
        a, b, c, d = waiting.pop()
        x, y = places[0][a:b], places[1][c:d]
        gap = np.maximum(0, np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)))
        if gap @ gap > reach * reach + SLACK:
            continue
        if max(b - a, d - c) <= PIECE:
            near[a:b, c:d] = first[a:b] @ second[c:d].T >= cosine
        elif b - a >= d - c:
            waiting += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            waiting += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]
    return near


def vector_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Per node and pair of intervals: ``n`` vectors linked to it there, and links (u, v) that join them."""
    width = vectors.agg(F.max(F.size("embedding"))).first()[0]
    reach = sqrt(2 - 2 * cosine)
    turn = leading_directions(vectors, width)
    intervals = staged(grid_intervals(vectors, turn, reach).withColumn("interval", F.monotonically_increasing_id()), "intervals")
    pairs = staged(close_pairs(intervals, reach, min(CELL_DIRECTIONS, turn.shape[1])), "interval_pairs")
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("interval"))

    def compare(group: pa.Table) -> pa.Table:
        sides_ = [(np.array(r["nodes"]), np.array(r["copies"]), np.frombuffer(r["rows"]).reshape(-1, width)) for r in group.select(["nodes", "copies", "rows"]).to_pylist()]
        nodes, copies = (np.concatenate([side[k] for side in sides_]) for k in (0, 1))
        cut = len(sides_[0][0])
        near = np.zeros((len(nodes), len(nodes)), bool)
        if len(sides_) == 1:
            near[:] = join_sequences(sides_[0][2], sides_[0][2], turn, reach, cosine)
            np.fill_diagonal(near, False)
        else:
            near[:cut, cut:] = join_sequences(sides_[0][2], sides_[1][2], turn, reach, cosine)
            near[cut:, :cut] = near[:cut, cut:].T
        joined = np.arange(len(nodes))
        for at, found in spanning_links(near):
            joined[found] = at
        linked = near.any(axis=1)
        return pa.table({"u": nodes[linked], "v": nodes[joined[linked]], "n": (near[linked] @ copies).astype(np.int64)})

    return intervals.select("interval", "nodes", "copies", "rows").join(sides, "interval").groupBy("a", "b").applyInArrow(compare, "u long, v long, n long")


def near_vector_groups(table: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of one label whose cosine is at least ``cosine``.

    Returns one row per vector: vec_id, n_links (other vectors linked with it), component_id (the smallest
    vec_id that links lead to, itself included) and kept. Vectors that are null or zero, or that hold null or
    non-finite components, have no links, nor do those without a label; vectors of different lengths are not
    linked with each other. A null vec_id ranks after all others. An empty table gives an empty result.
    """
    listed = staged(table.select("vec_id", "label", "embedding").withColumn("row", F.monotonically_increasing_id()), "vectors")
    vectors = staged(distinct_vectors(listed), "distinct_vectors")
    of_row = listed.join(vectors, ["label", "embedding"], "left").select("row", "vec_id", "node", "copies")
    if vectors.isEmpty():
        links = vectors.select(F.col("node").alias("u"), F.col("node").alias("v"), F.col("copies").alias("n"))
    else:
        links = staged(vector_links(vectors, cosine), "vector_links")
    others = links.groupBy(F.col("u").alias("node")).agg(F.sum("n").alias("others"))
    facts = staged(others.join(connected_components(links.select("u", "v")), "node", "full"), "linked_vectors")
    part = F.coalesce("component", "node", -1 - F.col("row"))
    count = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("others", F.lit(0))
    placed = staged(of_row.join(facts, "node", "left").select("row", "vec_id", part.alias("part"), count.alias("n_links")), "placed_vectors")
    rank = F.struct(F.col("vec_id").isNull().alias("last"), "vec_id", "row")
    first = staged(placed.groupBy("part").agg(F.min(rank).alias("first")), "vector_groups")
    return placed.join(first, "part").select("vec_id", "n_links", F.col("first.vec_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all vectors of a folder's ``embeddings`` table."""
    return near_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
