"""Removing passages that occur more than once in a corpus, by recompression.

Comparing every window of words with every other would ship a name for each word.
Recompression finds the few windows that can repeat first.  Rounds of naming shrink
the texts: a run of equal symbols becomes one symbol, then some neighbouring pairs
become one.  What gets merged depends only on the symbols themselves, so equal
passages get equal symbols everywhere except near their ends.  After a few rounds a
passage long enough to matter holds a few high-level symbols, and it can occur twice
only if each of them does.

So Spark exchanges names twice: the high-level symbols of all texts, which are a third
as many as the words, and then the names of the windows whose symbols all repeat, which
verifies them.  Texts are kept in a bucketed table of blocks, so both answers (one bit
per name) come back to the texts without moving the texts again.
"""

from __future__ import annotations

import uuid
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from geopulse.llm.arrow_batches import column_at
from geopulse.llm.words import MULTIPLIER, covered_words, name_windows, name_words, occurs_twice, scramble, split_words
from geopulse.tables import scratch_folder, stage_table

WINDOW_WORDS = 35
ROUNDS = 4
# Bytes of text in a block, and names that one task compares.
BLOCK_BYTES = 8_000_000
PART_NAMES = 3_000_000
MOST_BUCKETS = 20_000
# What an exchange compares.
SYMBOLS, WINDOWS = 0, 1
NAMES = "level int, part long, block long, names binary"
SHARED = "level int, part long, block long, shared binary"


def merge_runs(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name each run of equal symbols within a text.

    Returns the names, the texts they stand in, and for every old symbol its run's number.
    """
    starts = np.ones(len(symbols), bool)
    starts[1:] = (symbols[1:] != symbols[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(starts)
    length = np.diff(np.append(at, len(symbols))).astype(np.uint64)
    names = symbols[at]
    long = length > 1
    names[long] = scramble(names[long] * MULTIPLIER + length[long])
    return names, text[at], np.cumsum(starts) - 1


def merge_pairs(symbols: np.ndarray, text: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name each pair of an opening symbol and a closing one after it; returns as ``merge_runs`` does."""
    at = np.flatnonzero(opens[:-1] & ~opens[1:] & (text[1:] == text[:-1]))
    names = symbols.copy()
    names[at] = scramble(symbols[at] * MULTIPLIER + symbols[at + 1])
    stays = np.ones(len(symbols), bool)
    stays[at + 1] = False
    return names[stays], text[stays], np.cumsum(stays) - 1


def recompress(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """High-level symbols of texts laid end to end, and which of them each window decides.

    ``symbols`` are word names and ``text`` the number of their text.  Also returns, for
    the window starting at each word, the first and last symbol that follow from the
    window's words alone, whatever stands around it (last < first: none does).
    """
    first = np.arange(len(symbols))
    last = np.minimum(first + WINDOW_WORDS - 1, len(symbols) - 1)
    none = np.zeros(len(symbols), bool)
    for round_number in range(ROUNDS):
        # A run at the window's edge may go on outside it.
        symbols, text, number = merge_runs(symbols, text)
        first, last = number[first] + 1, number[last] - 1
        none |= first > last
        first[none] = last[none] = 0
        # So may a pair: a closing first symbol or an opening last one is undecided.
        opens = (scramble(symbols + np.uint64(round_number)) & np.uint64(1)).astype(bool)
        first, last = first + ~opens[first], last - opens[last]
        none |= first > last
        first[none] = last[none] = 0
        symbols, text, number = merge_pairs(symbols, text, opens)
        first, last = number[first], number[last]
    last[none] = first[none] - 1
    return symbols, first, last


class NameExchange:
    """A block's distinct names, split into the parts that compare them with other blocks' names.

    The order of the names follows from the names alone, so an answer of one bit per
    name can be read back by whoever has the block.
    """

    def __init__(self, names: np.ndarray, parts: int):
        self.parts = parts
        self.distinct, self.number, self.count = np.unique(names, return_inverse=True, return_counts=True)
        part = (self.distinct % np.uint64(parts)).astype(np.int64)
        self.order = np.argsort(part, kind="stable")
        self.cuts = np.searchsorted(part[self.order], np.arange(parts + 1))

    def messages(self, level: int, block: int) -> pa.Table:
        """One row per part.  Symbols only choose candidates, so 32 bits of their names are enough."""
        filled = np.flatnonzero(np.diff(self.cuts))
        names = [self.distinct[self.order[self.cuts[p]:self.cuts[p + 1]]] for p in filled]
        if level == SYMBOLS:
            names = [(some // np.uint64(self.parts)).astype(np.uint32) for some in names]
        return pa.table({
            "level": pa.array(np.full(len(filled), level), pa.int32()), "part": pa.array(filled, pa.int64()),
            "block": pa.array(np.full(len(filled), block), pa.int64()), "names": pa.array([n.tobytes() for n in names], pa.binary()),
        })

    def repeats(self, answers: pa.Table, level: int) -> np.ndarray:
        """Which of the names given at first occur again, in this block or another."""
        again = self.count > 1
        for at, part, shared in zip(*(answers.column(c).to_pylist() for c in ("level", "part", "shared")), strict=True):
            if at == level:
                members = self.order[self.cuts[part]:self.cuts[part + 1]]
                again[members] |= np.unpackbits(np.frombuffer(shared, np.uint8), count=len(members)).astype(bool)
        return again[self.number]


def compare_part(messages: pa.Table) -> pa.Table:
    """For the names that all blocks sent to one part: which occur in more than one block."""
    level = messages.column("level")[0].as_py()
    names = [np.frombuffer(some, np.uint32 if level == SYMBOLS else np.uint64) for some in messages.column("names").to_pylist()]
    shared = np.split(occurs_twice(np.concatenate(names)), np.cumsum([len(some) for some in names[:-1]]))
    return messages.drop_columns(["names"]).append_column("shared", pa.array([np.packbits(bits).tobytes() for bits in shared], pa.binary()))


class Block:
    """The texts of one block: word names, symbols and windows."""

    def __init__(self, texts: pa.Array, parts: tuple[int, int]):
        named = [name_words(split_words(text.as_py())) for text in texts]
        self.lengths = np.array([len(names) for names in named], np.int64)
        self.words = np.concatenate([np.empty(0, np.uint64), *named])
        self.parts = parts
        symbols, self.first, self.last = recompress(self.words, np.repeat(np.arange(len(named)), self.lengths))
        self.symbols = NameExchange(symbols, parts[SYMBOLS])

    def candidates(self, answers: pa.Table) -> tuple[np.ndarray, NameExchange]:
        """Starts and names of the windows whose symbols all occur again."""
        before = np.concatenate([[0], np.cumsum(~self.symbols.repeats(answers, SYMBOLS))])
        ends = np.repeat(np.cumsum(self.lengths), self.lengths)
        inside = np.arange(len(self.words)) + WINDOW_WORDS <= ends
        starts = np.flatnonzero(inside & (before[self.last + 1] == before[self.first]))
        windows = name_windows(self.words, WINDOW_WORDS)
        return starts, NameExchange(windows[starts] if len(starts) else self.words[:0], self.parts[WINDOWS])

    def removed(self, answers: pa.Table) -> list[np.ndarray]:
        """For each text which of its words lie in a window that starts anywhere else too."""
        starts, windows = self.candidates(answers)
        repeated = np.zeros(len(self.words), bool)
        repeated[starts[windows.repeats(answers, WINDOWS)]] = True
        return np.split(covered_words(repeated, WINDOW_WORDS, len(self.words)), np.cumsum(self.lengths)[:-1])


def block_table(docs: DataFrame, blocks: int) -> DataFrame:
    """``docs`` as ``row, block`` in a bucketed table, so that grouping by block moves no text again.

    The files stay in the scratch folder; the catalog entry goes as soon as the table is read.
    """
    spark = docs.sparkSession
    nested = (T.MapType, T.ArrayType, T.StructType, T.VariantType)
    # All plain columns take part, so that many copies of one text spread over the blocks.
    block = F.pmod(F.xxhash64(*[docs[f.name] for f in docs.schema if not isinstance(f.dataType, nested)]), F.lit(blocks))
    rows = docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("row"), block.cast("long").alias("block"))
    buckets, name = min(blocks, MOST_BUCKETS), f"text_blocks_{uuid.uuid4().hex}"
    rows.repartition(buckets, "block").write.bucketBy(buckets, "block").options(
        path=scratch_folder(spark, "text-blocks"), compression="zstd"
    ).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def remove_repeats(docs: DataFrame, text: str = "text", only_words: bool = False) -> DataFrame:
    """``row, n_words, n_removed``: ``docs`` as structs whose text has lost its repeated passages.

    A word goes if it lies in a window of ``WINDOW_WORDS`` words that also starts anywhere
    else, in the same text or another; windows are judged on the texts as given.  The words
    that stay are joined by one space.  Texts that lose nothing stay as they are, unless
    ``only_words``.  Null texts have no words and stay null; all copies of a repeated text
    of at least a window's length lose all words.
    """
    n_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # At most one name per word or window, and words take six bytes on average; symbols are a third as many.
    parts = (1 + n_bytes // 18 // PART_NAMES, 1 + n_bytes // 6 // PART_NAMES)
    texts = block_table(docs, 1 + n_bytes // BLOCK_BYTES)
    schema = T.StructType([texts.schema["row"], *T.StructType.fromDDL("n_words long, n_removed long")])
    arrow = to_arrow_schema(schema)

    def texts_of(table: pa.Table) -> pa.Array:
        return column_at(table.combine_chunks().to_batches()[0], f"row.{text}")

    def send_symbols(table: pa.Table) -> pa.Table:
        return Block(texts_of(table), parts).symbols.messages(SYMBOLS, table.column("block")[0].as_py())

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, windows = Block(texts_of(table), parts).candidates(answers)
        return windows.messages(WINDOWS, table.column("block")[0].as_py())

    def cut_texts(table: pa.Table, answers: pa.Table) -> pa.Table:
        old = texts_of(table)
        removed = Block(old, parts).removed(answers)
        new = [value.as_py() if value.as_py() is None or not (only_words or gone.any()) else
               b" ".join(compress(split_words(value.as_py()), (~gone).tolist())).decode("utf-8")
               for value, gone in zip(old, removed, strict=True)]
        row = table.column("row").combine_chunks()
        row = row.chunk(0) if isinstance(row, pa.ChunkedArray) else row
        kind = arrow.field("row").type
        fields = [pa.array(new, f.type) if f.name == text else row.field(f.name).cast(f.type) for f in kind]
        return pa.table([pa.StructArray.from_arrays(fields, fields=list(kind)), pa.array([len(gone) for gone in removed], pa.int64()),
                         pa.array([int(gone.sum()) for gone in removed], pa.int64())], schema=arrow)

    def answer(messages: DataFrame, purpose: str) -> DataFrame:
        return stage_table(messages.groupBy("level", "part").applyInArrow(compare_part, SHARED), purpose)

    blocks = texts.groupBy("block")
    symbols = answer(blocks.applyInArrow(send_symbols, NAMES), "shared-symbols")
    windows = answer(blocks.cogroup(symbols.groupBy("block")).applyInArrow(send_windows, NAMES), "shared-windows")
    return blocks.cogroup(symbols.unionByName(windows).groupBy("block")).applyInArrow(cut_texts, schema)


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all their columns and without repeated passages in their texts."""
    return remove_repeats(docs, text).select("row.*")
