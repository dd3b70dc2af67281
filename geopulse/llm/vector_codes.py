"""Compressing vectors to short codes with learned codebooks.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in that part's codebook.  Codebooks are learned by Lloyd's rounds: assign all parts,
then move each entry to the mean of its parts.

The rounds do not compare every part with every entry.  Each task first arranges its vectors
in cover trees, one for each part: a node's ball holds its whole subtree, children's balls
have half the radius, and a subtree's parts lie side by side, so that their sum is a difference
of two cumulative sums.  By the triangle inequality a node far nearer to one entry than to
all others hands it the whole subtree; only ambiguous nodes pass on to their children and, at
the leaves, to exact comparisons.  Trees are built once and staged; what the rounds exchange
are sums for each entry, whose number does not grow with the data.

All arithmetic is on integers: components are scaled and rounded down first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from geopulse.tables import stage_table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
# Vectors in one tree, and most vectors of a leaf.
TREE_VECTORS, LEAF = 4096, 8
NODE = np.dtype([("center", "i4"), ("start", "i4"), ("end", "i4"), ("child", "i4"), ("children", "i4"), ("radius", "f8")])


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points from all entries."""
    bound = 4.0 * points.shape[1] * max(float(np.abs(points).max(initial=0)), float(np.abs(entries).max(initial=0))) ** 2
    kind = np.float64 if bound < 2**53 else np.int64  # floats are exact below that, and much faster
    points, entries = points.astype(kind), entries.astype(kind)
    return (points**2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(1)


class CoverTree:
    """Points in nested balls; ``order`` puts each ball's points side by side."""

    def __init__(self, points: np.ndarray, order: np.ndarray, nodes: np.ndarray):
        self.points, self.order, self.nodes = points[order], order, nodes
        self.sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(self.points, axis=0)])

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        order, near = np.arange(len(points), dtype=np.int32), points.astype(np.float64)
        nodes, at = [(0, len(points))], 0
        made = []
        while at < len(nodes):
            start, end = nodes[at]
            rest = order[start:end]
            center = rest[0]
            radius = np.sqrt(((near[rest] - near[center]) ** 2).sum(1).max())
            child, groups = len(nodes), []
            if radius > 0 and end - start > LEAF:
                while len(rest):
                    inside = ((near[rest] - near[rest[0]]) ** 2).sum(1) <= (radius / 2) ** 2
                    groups.append(rest[inside])
                    rest = rest[~inside]
                order[start:end] = np.concatenate(groups)
                cuts = start + np.cumsum([0, *map(len, groups)])
                nodes.extend(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
            made.append((start, start, end, child, len(groups), radius))
            at += 1
        return cls(points, order, np.array(made, NODE))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each point's nearest entry (ties to the lower number), and the entries' sums and counts of points."""
        nearest = np.empty(len(self.points), np.int32)
        sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
        nodes = self.nodes[:1]
        while len(nodes):
            distance = np.sqrt(squared_distances(self.points[nodes["center"]], entries).astype(np.float64))
            best = distance.argmin(1)
            reach = distance[np.arange(len(nodes)), best] + 2 * nodes["radius"]
            # The margin covers rounding; equal points share the center's exact answer.
            alone = (distance <= (reach * (1 + 1e-9) + 1e-9)[:, None]).sum(1) == 1
            whole, open_ = nodes[alone], nodes[~alone]
            np.add.at(sums, best[alone], self.sums[whole["end"]] - self.sums[whole["start"]])
            np.add.at(counts, best[alone], whole["end"] - whole["start"])
            nearest[ranges(whole["start"], whole["end"])] = np.repeat(best[alone], whole["end"] - whole["start"])
            leaves = open_[open_["children"] == 0]
            at = ranges(leaves["start"], leaves["end"])
            exact = squared_distances(self.points[at], entries).argmin(1)
            nearest[at] = exact
            np.add.at(sums, exact, self.points[at])
            np.add.at(counts, exact, 1)
            inner = open_[open_["children"] > 0]
            nodes = self.nodes[ranges(inner["child"], inner["child"] + inner["children"])]
        out = np.empty_like(nearest)
        out[self.order] = nearest
        return out, sums, counts


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, one range after the other."""
    lengths = (ends - starts).astype(np.int64)
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of scaled integers, zeros after the end of shorter ones."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return out


def usable(embedding: str) -> F.Column:
    """Whether a vector is there and has neither null nor non-finite components."""
    x = F.col(embedding)
    return x.isNotNull() & F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)))


def plant_trees(vectors: DataFrame, embedding: str, width: int) -> DataFrame:
    """Staged chunks of vectors: ``rows`` (their other columns), ``points`` and one tree for each part."""
    others = [name for name in vectors.columns if name != embedding]
    rows = vectors.select(F.struct(*[vectors[name] for name in others]).alias("row"), F.col(embedding).alias("v"))
    schema = T.StructType([T.StructField("rows", T.ArrayType(rows.schema["row"].dataType)),
                           *T.StructType.fromDDL("points binary, orders array<binary>, nodes array<binary>")])
    arrow = to_arrow_schema(schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TREE_VECTORS):
                part = batch.slice(start, TREE_VECTORS)
                points = whole_numbers(part.column("v"), width)
                trees = [CoverTree.build(p) for p in np.split(points, PARTS, axis=1)]
                kind = arrow.field("rows").type
                kept = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("row").cast(kind.value_type)).cast(kind)
                yield pa.RecordBatch.from_arrays([kept, pa.array([points.tobytes()], pa.binary()), *(
                    pa.array([[a.tobytes() for a in arrays]], pa.list_(pa.binary())) for arrays in ([t.order for t in trees], [t.nodes for t in trees])
                )], schema=arrow)

    return stage_table(rows.mapInArrow(build, schema), "cover-trees")


def read_trees(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, np.ndarray, list[CoverTree]]]:
    for i in range(len(batch)):
        points = np.frombuffer(batch.column("points")[i].as_py(), np.int64).reshape(-1, width)
        arrays = zip(np.split(points, PARTS, axis=1), batch.column("orders")[i].as_py(), batch.column("nodes")[i].as_py(), strict=True)
        yield batch.column("rows")[i].values, points, [CoverTree(p, np.frombuffer(o, np.int32), np.frombuffer(n, NODE)) for p, o, n in arrays]


def improved(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry moved to the mean of its parts, rounded down; unused ones stay."""
    width = codebooks.shape[0] * codebooks.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for _, _, grown in read_trees(batch, width):
                for part, tree in enumerate(grown):
                    _, more, n = tree.assign(codebooks[part])
                    sums[part] += more
                    counts[part] += n
        part, entry = np.nonzero(counts)
        yield pa.record_batch({"part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": counts[part, entry],
                               "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    sums = trees.select("rows", "points", "orders", "nodes").mapInArrow(add_up, "part int, entry int, n long, sums array<long>")
    total = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(codebooks.shape[2])]).alias("sums"))
    out = codebooks.copy()
    for row in total.collect():  # at most one row for each entry
        out[row.part, row.entry] = np.array(row.sums, np.int64) // row.n
    return out


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``row, codes, error`` of every usable vector, and the codebooks (part, entry, component).

    Leaves out null vectors and those with a null or non-finite component.  The codebooks
    start as the parts of the vectors with the ``ENTRIES`` smallest ids (fewer, if there are
    fewer) and have ``ROUNDS`` rounds.  ``codes`` holds one byte for each part, ``error`` the
    squared distance to what they stand for; ``row`` has the other columns.  Shorter vectors,
    and lengths that do not split evenly, count as padded with zeros.  Equal distances go to
    the lower entry.  Squared distances must fit in 64 bits.
    """
    kept = vectors.where(usable(embedding))
    longest = kept.agg(F.max(F.size(embedding))).first()[0] or 0
    width = PARTS * max(1, -(-longest // PARTS))
    first = kept.orderBy(vec_id, embedding).select(embedding).limit(ENTRIES).toArrow().column(0).combine_chunks()
    codebooks = np.stack(np.split(whole_numbers(first, width), PARTS, axis=1))
    trees = plant_trees(kept, embedding, width)
    if codebooks.size:
        for _ in range(ROUNDS):
            codebooks = improved(trees, codebooks)
    schema = T.StructType([T.StructField("row", trees.schema["rows"].dataType.elementType), *T.StructType.fromDDL("codes binary, error long")])
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, points, grown in read_trees(batch, width):
                codes = np.stack([tree.assign(codebooks[part])[0] for part, tree in enumerate(grown)], axis=1)
                stands_for = np.concatenate([codebooks[part][codes[:, part]] for part in range(PARTS)], axis=1)
                yield pa.RecordBatch.from_arrays([
                    rows.cast(arrow.field("row").type), pa.array([code.tobytes() for code in codes.astype(np.uint8)], pa.binary()),
                    pa.array(((points - stands_for) ** 2).sum(1)),
                ], schema=arrow)

    return trees.mapInArrow(encode, schema), codebooks
