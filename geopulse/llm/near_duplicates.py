"""Near-duplicate texts by circulant MinHash and exact Jaccard similarity.

A text is its set of word shingles.  Texts with equal sets form one class; only one
text per class is compared further.  Two permutations of the shingle space give the
whole signature: the first scatters the shingles, the second ranks them, shifted
round by one more place for every coordinate, and each coordinate is the smallest
rank.  Classes that agree in all coordinates of a band are candidates, and every
link is confirmed on the full shingle sets.

Only a spanning forest of each band's likely links is kept, never all its pairs: the
forests of all bands tie together whatever any likely pair does.  Each tree is a group
outside which none of its texts has a link, so every text travels once to where its
group is compared exactly, and what comes back ties together what true links do.

Large bands and groups are cut into blocks for different tasks.  Every block also gets the
group's first text, and whatever a block ties to that text needs no other block.  Only
the others travel to all blocks, so a group of many copies costs little more than its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.arrow_batches import map_texts, pack_rows
from geopulse.llm.words import MULTIPLIER, name_windows, name_words, scramble, split_words
from geopulse.operators.components import connected_components
from geopulse.tables import stage_table

SHINGLE_WORDS = 5
# Links need 100 * |A and B| >= 75 * |A or B|.
SIMILAR_PERCENT = 75
# 24 bands of 3 coordinates miss a pair at the threshold about twice in a million.
BANDS, ROWS = 24, 3
COORDINATES = BANDS * ROWS
# Pairs agreeing in fewer coordinates are below the threshold (5 standard deviations away).
LEAST_EQUAL = 36
# Texts of one band, and of one group, that make a block.
BAND_BLOCK, GROUP_BLOCK = 500, 1000
BLOCK_SHINGLES = 1_500_000


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted names of a text's distinct shingles, A-Z in lower case.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    words = split_words(text)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words).lower())] if words else [], np.uint64)
    return np.unique(name_windows(name_words(b" ".join(words).lower().split(b" ")), SHINGLE_WORDS))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Circulant MinHash coordinates of non-empty shingle sets, one row per set."""
    scattered = (scramble(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), COORDINATES), np.uint32)
    for shift in range(COORDINATES):
        x = scattered + np.uint32(shift)
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        out[:, shift] = np.minimum.reduceat(x, starts)
    return out


def band_names(coordinates: np.ndarray) -> np.ndarray:
    """One name per band, equal only for equal coordinates of the same band."""
    rows = coordinates.astype(np.uint64).reshape(len(coordinates), BANDS, ROWS)
    name = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for row in range(ROWS):
        name = scramble(name * MULTIPLIER + rows[:, :, row])
    return name.view(np.int64)


def sketch_texts(texts: list[str | None]) -> list[list]:
    """Per text: set size, digest of the set, band names, and the low byte of every coordinate."""
    sets = [shingle_set(text) for text in texts]
    full = [i for i, found in enumerate(sets) if len(found)]
    digests, bands, marks = [None] * len(sets), [None] * len(sets), [None] * len(sets)
    if full:
        coordinates = signatures([sets[i] for i in full])
        for i, names, low in zip(full, band_names(coordinates), coordinates.astype(np.uint8), strict=True):
            digests[i], bands[i], marks[i] = xxhash.xxh3_128_digest(sets[i].tobytes()), names, low.tobytes()
    return [list(map(len, sets)), digests, bands, marks]


def crowded_bands(classes: DataFrame) -> DataFrame:
    """Staged members of bands that several classes share: ``group, blocks, id``."""
    slots = classes.select("id", F.explode("bands").alias("group"))
    crowded = stage_table(
        slots.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        .select("group", F.ceil(F.col("n") / BAND_BLOCK).alias("blocks")), "crowded-bands"
    )
    return stage_table(slots.join(crowded, "group").select("group", "blocks", "id"), "band-members")


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of equal ``keys``, which the input holds side by side, as one batch each."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        columns = [batch.column(name).to_numpy() for name in keys]
        changes = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
        rest = batch.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest


def equal_coordinates(marks: np.ndarray) -> np.ndarray:
    """For every pair of members in how many coordinates they agree."""
    out = np.zeros((len(marks), len(marks)), np.uint8)
    for column in marks.T:
        out += column[:, None] == column
    return out


def likely_forest(equal: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that tie together whatever pairs with ``LEAST_EQUAL`` agreeing coordinates do."""
    n = len(equal)
    best, parent, left = np.zeros(n, np.int16), np.zeros(n, np.int64), np.ones(n, bool)
    child, above = [], []
    for _ in range(n):
        at = int(np.where(left, best, -1).argmax())
        if best[at] >= LEAST_EQUAL:
            child.append(at)
            above.append(int(parent[at]))
        left[at] = False
        closer = equal[at] > best
        best[closer], parent[closer] = equal[at][closer], at
    return child, above


def exact_forest(sets: list[np.ndarray]) -> tuple[list[int], list[int]]:
    """Links between similar sets that tie together whatever all similar pairs do."""
    sizes = np.array(list(map(len, sets)))
    starts = np.cumsum(sizes) - sizes
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    component, inside = np.arange(len(sets)), np.zeros(len(names), bool)
    left, right = [], []
    for at, own in enumerate(np.split(codes, starts[1:])):
        if (component == component[at]).all():
            break
        inside[own] = True
        both = np.add.reduceat(inside[codes], starts, dtype=np.int64)
        inside[own] = False
        similar = 100 * both >= SIMILAR_PERCENT * (sizes[at] + sizes - both)
        others = np.flatnonzero(similar & (component != component[at]))
        merged, first = np.unique(component[others], return_index=True)
        left.extend([at] * len(merged))
        right.extend(others[first].tolist())
        component[np.isin(component, merged)] = component[at]
    return left, right


def tie_to_smallest(ids: np.ndarray, left: list[int], right: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id of every linked set with each other id there; links are positions in ``ids``."""
    above = list(range(len(ids)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    for a, b in zip(left, right, strict=True):
        a, b = top(a), top(b)
        if ids[a] > ids[b]:
            a, b = b, a
        above[b] = a
    roots = ids[[top(i) for i in range(len(ids))]]
    tied = roots != ids
    return roots[tied], ids[tied]


def links_in_groups(rows: DataFrame, keys: list[str], value: str, link: Callable[[list], tuple[list[int], list[int]]]) -> DataFrame:
    """Distinct ``a, b``: each id tied to the smallest that ``link`` connects it with among ``value``s of equal ``keys``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, keys):
            if len(group) > 1:
                a, b = tie_to_smallest(group.column("id").to_numpy(), *link(group.column(value).to_pylist()))
                yield pa.record_batch({"a": a, "b": b})

    ordered = rows.select(*keys, "id", value).repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(run, "a long, b long").distinct()


def every(number: str, name: str) -> Column:
    """One row for each number from 0 up to column ``number``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1)).alias(name)


def links_of_members(members: DataFrame, values: DataFrame, value: str, link: Callable[[list], tuple[list[int], list[int]]], purpose: str) -> DataFrame:
    """Staged ``a, b`` that tie together what ``link`` does within each group.

    ``members`` (``group, blocks, id``) says into how many blocks each group is cut and
    ``values`` has the ``id`` and ``value`` of at least every member.  Who meets where is
    staged before the values join, so that they travel only to their blocks.
    """
    members = members.withColumn("block", F.pmod(F.hash("id"), "blocks"))
    cut = members.where("blocks > 1")
    first = cut.groupBy("group", "blocks").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    seen = stage_table(members.select("group", "block", "id").unionByName(
        first.select("group", every("blocks", "block"), F.col("first").alias("id"))
    ).distinct(), f"{purpose}-blocks")
    links = stage_table(links_in_groups(seen.join(values, "id"), ["group", "block"], value, link), purpose)
    apart = stage_table(
        cut.join(first.select("group", "first", "n"), "group").where("id != first")
        .join(links.toDF("first", "id"), ["first", "id"], "left_anti").select("group", "blocks", "n", "id"), f"{purpose}-apart"
    )
    if apart.isEmpty():
        return links
    # Those not tied to the first text meet all others, part by part in blocks of the usual size.
    parts = apart.groupBy("group").agg(F.ceil(F.count(F.lit(1)) * F.first("blocks") / F.first("n")).alias("parts"))
    homes = cut.join(parts, "group").select("group", "block", every("parts", "part"), "id")
    guests = apart.join(parts, "group").select("group", every("blocks", "block"), F.pmod(F.hash("id"), "parts").alias("part"), "id")
    met = stage_table(homes.unionByName(guests).distinct(), f"{purpose}-parts").join(values, "id")
    return links.unionByName(stage_table(links_in_groups(met, ["group", "block", "part"], value, link), purpose)).distinct()


def likely_links(marks: list[bytes]) -> tuple[list[int], list[int]]:
    return likely_forest(equal_coordinates(np.frombuffer(b"".join(marks), np.uint8).reshape(len(marks), COORDINATES)))


def exact_links(texts: list[str]) -> tuple[list[int], list[int]]:
    return exact_forest(list(map(shingle_set, texts)))


def likely_groups(classes: DataFrame, likely: DataFrame) -> DataFrame:
    """Texts tied by likely links: ``group, blocks, id``."""
    nodes = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    groups = connected_components(nodes, likely.toDF("src", "dst")).withColumnRenamed("label", "group")
    sized = groups.join(classes.select("id", "n_shingles"), "id")
    blocks = sized.groupBy("group").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / GROUP_BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    return groups.join(blocks, "group").select("group", "blocks", "id")


def mark_copies(rows: DataFrame) -> DataFrame:
    """``number, doc_id, n_shingles, component_id, kept`` of staged ``number, doc_id, text`` with unique numbers.

    A component keeps its first row by id (none comes last), text and number.
    """
    sketches = stage_table(
        map_texts(rows.withColumn("text_name", F.xxhash64("text")), "text", sketch_texts,
                  "n_shingles long, digest binary, bands array<long>, marks binary"),
        "text-sketches",
    )
    # Texts without words are copies only if they share an id.
    wordless = F.encode(F.concat(F.lit("no words, id "), F.col("doc_id").cast("string")), "utf-8")
    sketches = sketches.withColumn("digest", F.coalesce("digest", wordless))
    place = F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text_name", "number"
    ).alias("place")
    classes = stage_table(
        sketches.where("digest IS NOT NULL").groupBy("digest").agg(F.min(F.struct(place, "n_shingles", "bands", "marks")).alias("first"))
        .select("digest", F.col("first.place.number").alias("id"), "first.*"),
        "shingle-classes",
    )
    likely = links_of_members(crowded_bands(classes), classes.select("id", "marks"), "marks", likely_links, "likely-links")
    groups = stage_table(likely_groups(classes, likely), "likely-groups")
    links = links_of_members(groups, rows.select(F.col("number").alias("id"), "text"), "text", exact_links, "links")
    places = groups.select("id").join(classes.select("id", "place"), "id")
    labels = connected_components(places, links.toDF("src", "dst"), label_of=lambda _: F.col("place"))
    first = classes.select("digest", "id", "place").join(labels, "id", "left").select(
        "digest", F.coalesce("label", "place").alias("first")
    )
    return sketches.select("number", "doc_id", "n_shingles", "digest").join(first, "digest", "left").select(
        "number", "doc_id", "n_shingles", F.when(~F.col("first.no_id"), F.col("first.doc_id")).alias("component_id"),
        F.coalesce(F.col("first.number") == F.col("number"), F.lit(True)).alias("kept"),
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Texts are linked from ``SIMILAR_PERCENT`` on; ``component_id`` is the smallest id
    reachable over links (null if no text there has one), and ``kept`` marks one row with
    that id.  Rows are linked by their texts alone, so ids may repeat or be null.  Null
    texts and texts without words have no shingles and stand alone, but of those with
    the same id one is kept.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("number"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return mark_copies(stage_table(rows, "numbered-texts")).drop("number")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that ``near_duplicates`` does not keep, with all their columns."""
    rows = stage_table(pack_rows(docs).withColumn("number", F.monotonically_increasing_id()), "numbered-documents")
    texts = rows.select("number", F.col("row")[doc_id].cast("long").alias("doc_id"), F.col("row")[text].alias("text"))
    dropped = stage_table(mark_copies(texts).where("NOT kept").select("number"), "dropped-copies")
    return rows.join(dropped, "number", "left_anti").select("row.*")
