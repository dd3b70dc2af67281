"""Packing documents into training sequences of several lengths.

Documents are routed to tiers by length: a document opens a window of its tier, the
smallest that holds it, and longer documents fill whole windows of the longest tier
first.  The longest documents go first, and what is left of their windows is filled
with the largest documents of shorter tiers that fit; a last gap takes a piece cut
from a short document.  So windows of every tier come out full, and short documents
that are not needed as filling keep short windows of their own.  Finally sequences are
dealt to training steps of equal token counts.

Each group of documents is packed on its own, about four million tokens per group, and
any number of groups at a time.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from geopulse.llm.arrow_batches import map_texts
from geopulse.llm.tokenization import Vocabulary

TIERS = (512, 1024, 2048)
LONGEST = TIERS[-1]
STEP_TOKENS = 64 * LONGEST
# Bytes of text whose documents are packed together.
GROUP_BYTES = 12_000_000

Placement = tuple[int, int, int]  # document piece, first token in it, number of tokens


def fill_windows(lengths: list[int]) -> list[list[Placement]]:
    """Full windows from pieces of at most ``LONGEST`` tokens; every token is placed once.

    Only the last window can stay short; it is cut into full ones of smaller powers of two.
    """
    pool = sorted((length, piece, 0) for piece, length in enumerate(lengths))
    windows = []
    while pool:
        length, piece, start = pool.pop()
        window, gap = [(piece, start, length)], next(tier for tier in TIERS if tier >= length) - length
        while gap and pool:
            at = bisect_right(pool, (gap, len(lengths), 0)) - 1
            length, piece, start = pool.pop(max(at, 0))
            if length > gap:
                insort(pool, (length - gap, piece, start + gap))
                length = gap
            window.append((piece, start, length))
            gap -= length
        windows.extend([window] if not gap else cut_to_powers(window))
    return windows


def cut_to_powers(window: list[Placement]) -> list[list[Placement]]:
    """A short window cut into windows whose lengths are powers of two."""
    left = sum(length for _, _, length in window)
    out, rest = [], window[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out.append([])
        while room:
            piece, start, length = rest.pop()
            if length > room:
                rest.append((piece, start + room, length - room))
                length = room
            out[-1].append((piece, start, length))
            room -= length
    return out


def deal_to_steps(lengths: list[int]) -> list[int]:
    """A step for each sequence, so that steps hold about ``STEP_TOKENS`` and differ little."""
    steps = [(0, step) for step in range(max(1, round(sum(lengths) / STEP_TOKENS)))]
    out = [0] * len(lengths)
    for at in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        held, out[at] = steps[0]
        heapq.heapreplace(steps, (held + lengths[at], out[at]))
    return out


def tokenize_pieces(docs: DataFrame, vocabulary: Vocabulary, end_id: int, text: str) -> DataFrame:
    """One row per document and stretch of at most ``LONGEST`` tokens: ``start, ids, doc_tokens, spread``."""
    width = vocabulary.id_type()

    def encode(texts: list[str | None]) -> list[list]:
        encoder, pieces = vocabulary.encoder(), []
        for value in texts:
            ids = np.append(encoder.ids(value), end_id).astype(width)
            starts = range(0, len(ids), LONGEST)
            cut = [ids[start:start + LONGEST].tobytes() for start in starts]
            pieces.append([(start, part, len(ids), zlib.crc32(part)) for start, part in zip(starts, cut, strict=True)])
        return [pieces]

    columns = "pieces array<struct<start: long, ids: binary, doc_tokens: long, spread: long>>"
    rows = map_texts(docs, text, encode, columns)
    return rows.select(*[name for name in rows.columns if name != "pieces"], F.inline("pieces"))


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents placed in sequences of at most ``LONGEST`` tokens.

    A document is the ids of its whole text (null: none) and ``end_id``; each id lies in
    one piece.  Returns ``doc_id, start, length, doc_tokens, ids`` (little-endian unsigned
    32-bit numbers), ``sequence_id, offset, sequence_tokens, step``.  Repeated rows and
    null ids are packed like any other document.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    n_bytes = source.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    groups = 1 + ((n_bytes[0] or 0) + n_bytes[1]) // GROUP_BYTES
    width = vocabulary.id_type()
    schema = T.StructType([T.StructField("doc_id", source.schema["doc_id"].dataType), *T.StructType.fromDDL(
        "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, sequence_tokens long, step long")])
    arrow = to_arrow_schema(schema)

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("spread", "ascending")])
        ids = [np.frombuffer(part, width) for part in table.column("ids").to_pylist()]
        starts, group = table.column("start").to_numpy(), table.column("group")[0].as_py()
        windows = fill_windows(list(map(len, ids)))
        sizes = [sum(length for _, _, length in window) for window in windows]
        steps, at, rows = deal_to_steps(sizes), [], []
        for number, (window, size, step) in enumerate(zip(windows, sizes, steps, strict=True)):
            offset = 0
            for piece, start, length in window:
                at.append(piece)
                rows.append((starts[piece] + start, length, ids[piece][start:start + length].astype("<u4").tobytes(),
                             (group << 32) + number, offset, size, (group << 32) + step))
                offset += length
        start, length, part, sequence, offset, size, step = zip(*rows, strict=True)
        taken = table.select(["doc_id", "doc_tokens"]).take(at)
        columns = [taken.column("doc_id"), start, length, taken.column("doc_tokens"), part, sequence, offset, size, step]
        return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    pieces = tokenize_pieces(source, vocabulary, end_id, "text")
    group = F.pmod(F.xxhash64("doc_id", "start", "spread"), F.lit(groups)).cast("long")
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(pack_group, schema)
