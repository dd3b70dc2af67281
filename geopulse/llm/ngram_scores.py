"""Log-probabilities of texts under an n-gram model kept as an Elias-Fano trie.

A word's probability mixes what followed its context while learning with the next
shorter context's estimate: ``p = n(context word) / (n(context) + K) + K / (n(context) + K)
* p_shorter``, down to smoothed word frequencies.  So probabilities always sum to one (or
a little less, as the stored ones are rounded down).

The model grows with the corpus, so no task and no machine holds it whole.  Texts stand in
a bucketed table of blocks.  Level by level, every block sends its distinct n-grams, with
how often its learning texts have them, to the shards that own them.  A shard builds its
piece of the trie in memory-mapped arrays: contexts, monotone pointers to their successors,
the successors' word numbers, and one-byte probabilities.  It answers the blocks from it by
searching among a context's successors only.  A frequent context is cut over many shards by
its successors.  An n-gram's answer names it, and that name is its context on the next level.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from geopulse.llm.arrow_batches import column_at
from geopulse.llm.elias_fano import MonotoneSequence, memory_mapped
from geopulse.llm.repeated_passages import block_table
from geopulse.llm.words import name_words, scramble, split_words
from geopulse.tables import stage_table

# Words of the longest n-grams.
ORDER = 2
# How many times a context must occur to weigh as much as the shorter one, for contexts of 1, 2, ... words.
TRUST = (500, 20, 10, 5)
# Added to each word's count.
ADDED = 0.1
BLOCK_BYTES = 8_000_000
# N-grams that a shard gets, and occurrences of a context from which it is cut.
SHARD_NAMES, CONTEXT_CUT = 2_000_000, 2_000_000
# Words hold no white space, so these are none.
START, END = name_words([b" start", b" end"])
# Code c > 0 stands for probability 10^((c - 255) / STEPS): down to 10^-10, in steps of 9%.
STEPS = 25.4
MESSAGE = "level int, shard long, block long, arrays array<binary>"
ANSWER = MESSAGE + ", seen long, tokens long"
MESSAGE_ARROW = pa.schema([("level", pa.int32()), ("shard", pa.int64()), ("block", pa.int64()), ("arrays", pa.list_(pa.binary()))])
ANSWER_ARROW = pa.schema([*MESSAGE_ARROW, ("seen", pa.int64()), ("tokens", pa.int64())])


def pack(numbers: np.ndarray) -> bytes:
    """Non-negative integers as compressed bytes."""
    size = np.min_scalar_type(int(numbers.max(initial=0))).itemsize
    data = numbers.astype(f"<u{size}").tobytes()
    return struct.pack("<BQ", size, len(data)) + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    size, length = struct.unpack_from("<BQ", data)
    return np.frombuffer(pa.decompress(data[9:], length, "zstd", asbytes=True), f"<u{size}").astype(kind)


def encode(probability: np.ndarray) -> np.ndarray:
    """One-byte codes of probabilities, rounded down (0: none)."""
    codes = np.floor(255 + STEPS * np.log10(np.maximum(probability, 1e-300)))
    return np.where(probability > 0, np.clip(codes, 1, 255), 0).astype(np.uint8)


def decode(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** ((codes.astype(float) - 255) / STEPS), 0.0)


class TrieLevel:
    """The successors of some contexts and their probabilities.

    ``context`` and ``word`` number each n-gram's two parts, in ascending order.
    """

    def __init__(self, context: np.ndarray, word: np.ndarray, codes: np.ndarray):
        starts = np.flatnonzero(np.diff(context, prepend=-1))
        ends = np.append(starts[1:], len(context))
        # Each context's word numbers begin where the last context's ended, so that all together rise.
        offset = np.concatenate([[0], np.cumsum(word[ends - 1] + 1)])[:len(starts)] if len(starts) else starts
        self.contexts = MonotoneSequence(context[starts])
        self.pointers = MonotoneSequence(np.append(starts, len(context)))
        self.words = MonotoneSequence(word + np.repeat(offset, ends - starts))
        self.codes = codes
        self.room = memory_mapped([self.contexts, self.pointers, self.words])

    def find(self, context: np.ndarray, lengths: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Positions of n-grams (-1: not there), given as contexts with the number of ``word``s asked of each."""
        if not self.words.count:
            return np.full(len(word), -1)
        at = np.minimum(self.contexts.successor(context), self.contexts.count - 1)
        known = self.contexts.at(at) == context
        first, end = self.pointers.at(at), self.pointers.at(at + 1)
        offset = np.where(first > 0, self.words.at(np.maximum(first - 1, 0)) + 1, 0)
        wanted = word + np.repeat(offset, lengths)
        found = np.minimum(self.words.successor(wanted), self.words.count - 1)
        there = np.repeat(known, lengths) & (found < np.repeat(end, lengths)) & (self.words.at(found) == wanted)
        return np.where(there, found, -1)


def sum_equal(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in ascending order (the first key leads) and the sum of their counts."""
    order = np.lexsort(keys[::-1])
    keys, counts = [key[order] for key in keys], counts[order]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(new)
    return [key[starts] for key in keys], np.add.reduceat(counts, starts) if len(starts) else counts


def count_words(messages: list[list[bytes]], number: np.ndarray) -> tuple[list[list[bytes]], int, int]:
    """Answers with each word's number and count; also how many words and tokens there are to learn from."""
    names, counts = [unpack(m[0], np.uint64) for m in messages], [unpack(m[1]) for m in messages]
    (distinct,), total = sum_equal([np.concatenate(names)], np.concatenate(counts))
    # Frequent words get small numbers, which compress well.
    rank = np.empty(len(distinct), np.int64)
    rank[np.argsort(-total, kind="stable")] = np.arange(len(distinct))
    numbers = np.where(total > 0, number(rank), 0)
    at = [np.searchsorted(distinct, some) for some in names]
    words = (total > 0) & (distinct != START)
    return [[pack(numbers[i]), pack(total[i])] for i in at], int(words.sum()), int(total[words].sum())


def count_ngrams(messages: list[list[bytes]], number: np.ndarray, trust: int, last: bool) -> list[list[bytes]]:
    """Answers with each n-gram's probability code and, unless this is the last level, its number and count."""
    contexts, lengths, totals, words, counts = ([unpack(m[i]) for m in messages] for i in range(5))
    asked = np.concatenate(contexts), np.concatenate(lengths), np.concatenate(words)
    long_contexts, count = np.repeat(asked[0], asked[1]), np.concatenate(counts)
    learned = count > 0
    total = np.repeat(np.concatenate(totals), asked[1])[learned]
    # Equal n-grams have equal totals, which so do not part them.
    (context, word, total), count = sum_equal([long_contexts[learned], asked[2][learned], total], count[learned])
    trie = TrieLevel(context, word, encode(count / (total + trust)))
    found = trie.find(*asked)
    answers = [np.where(found >= 0, trie.codes[found] if len(trie.codes) else 0, 0)]
    if not last:
        answers += [np.where(found >= 0, number(found), 0), np.where(found >= 0, count[found] if len(count) else 0, 0)]
    cuts = np.cumsum([len(some) for some in words])[:-1]
    return [[pack(a) for a in parts] for parts in zip(*(np.split(a, cuts) for a in answers), strict=True)]


class NgramExchange:
    """The distinct pairs of context and word of one block, ordered by shard, context and word."""

    def __init__(self, context: np.ndarray, total: np.ndarray, word: np.ndarray, learn: np.ndarray, shards: int):
        self.sent = np.flatnonzero((context > 0) & (word > 0))
        context, total, word = context[self.sent], total[self.sent], word[self.sent]
        mixed = scramble(word.astype(np.uint64)) % (total // CONTEXT_CUT + 1).astype(np.uint64)
        shard = (scramble(context.astype(np.uint64) + (mixed << np.uint64(40))) % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((word, context, shard))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(context[order]) != 0) | (np.diff(word[order]) != 0)
        starts = np.flatnonzero(new)
        self.number = np.empty(len(order), np.int64)
        self.number[order] = np.cumsum(new) - 1
        first = order[starts]
        self.columns = context[first], total[first], word[first]
        self.counts = np.add.reduceat(learn[self.sent][order], starts, dtype=np.int64) if len(starts) else starts
        self.cuts = np.searchsorted(shard[first], np.arange(shards + 1))

    def messages(self) -> dict[int, list[bytes]]:
        """By shard: contexts, how many words each has, how often it occurs, the words, and their counts."""
        out = {}
        for shard in np.flatnonzero(np.diff(self.cuts)).tolist():
            part = slice(self.cuts[shard], self.cuts[shard + 1])
            context, total, word = (column[part] for column in self.columns)
            starts = np.flatnonzero(np.diff(context, prepend=-1))
            lengths = np.diff(np.append(starts, len(context)))
            out[shard] = [pack(a) for a in (context[starts], lengths, total[starts], word, self.counts[part])]
        return out

    def answered(self, answers: dict[int, list[bytes]], size: int) -> list[np.ndarray]:
        """The shards' answers for each position in the block's tokens (0: not asked)."""
        columns = [np.concatenate(parts) for parts in zip(*([unpack(a) for a in answers[s]] for s in sorted(answers)), strict=True)]
        out = [np.zeros(size, np.int64) for _ in columns]
        for column, full in zip(columns, out, strict=True):
            full[self.sent] = column[self.number]
        return out


class Block:
    """The tokens of one block's texts, each text between a start and an end."""

    def __init__(self, texts: pa.Array, learn: pa.Array, shards: int):
        named = [np.concatenate([[START], name_words([w.lower() for w in split_words(text.as_py())]), [END]]) for text in texts]
        self.lengths, self.shards = np.array([len(names) for names in named]), shards
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.learn = np.repeat(np.array([bool(flag.as_py()) for flag in learn]), self.lengths)
        self.distinct, self.token = np.unique(np.concatenate(named), return_inverse=True)
        shard = (self.distinct % np.uint64(shards)).astype(np.int64)
        self.order = np.argsort(shard, kind="stable")
        self.cuts = np.searchsorted(shard[self.order], np.arange(shards + 1))

    def word_messages(self) -> dict[int, list[bytes]]:
        counts = np.bincount(self.token, self.learn, len(self.distinct)).astype(np.int64)
        parts = {s: self.order[self.cuts[s]:self.cuts[s + 1]] for s in np.flatnonzero(np.diff(self.cuts)).tolist()}
        return {s: [pack(self.distinct[part]), pack(counts[part])] for s, part in parts.items()}

    def follow(self, answers: dict[int, dict[int, list[bytes]]], order: int):
        """Words' counts, each level's codes and context counts, and the exchange of the next level, if one is left."""
        numbers, counts = np.zeros(len(self.distinct), np.int64), np.zeros(len(self.distinct), np.int64)
        for shard, (some, count) in answers[1].items():
            at = self.order[self.cuts[shard]:self.cuts[shard + 1]]
            numbers[at], counts[at] = unpack(some), unpack(count)
        word, levels = numbers[self.token], []
        own, n = word, counts[self.token]
        for level in range(2, order + 1):
            # The n-gram that ends one token earlier is the context; a text's start has none.
            context, total = np.roll(own, 1), np.roll(n, 1)
            context[self.starts] = total[self.starts] = 0
            exchange = NgramExchange(context, total, word, self.learn, self.shards)
            if level not in answers:
                return counts[self.token], levels, exchange
            codes, *rest = exchange.answered(answers[level], len(word)) if answers[level] else [np.zeros(len(word), np.int64)] * 3
            levels.append((codes, total))
            own, n = rest if rest else (None, None)
        return counts[self.token], levels, None

    def scores(self, answers: dict[int, dict[int, list[bytes]]], order: int, seen: int, tokens: int) -> list[np.ndarray]:
        """Per text: tokens, known tokens, and its log10 probability by word frequencies and by the model."""
        counts, levels, _ = self.follow(answers, order)
        predicted = np.ones(len(counts), bool)
        predicted[self.starts] = False
        p = (counts + ADDED) / (tokens + ADDED * (seen + 1))
        base = np.where(predicted, np.log10(p), 0.0)
        for (codes, total), trust in zip(levels, TRUST):
            p = decode(codes) + trust / (total + trust) * p
        model = np.where(predicted, np.log10(p), 0.0)
        return [self.lengths - 1, *(np.add.reduceat(x, self.starts) for x in ((predicted & (counts > 0)).astype(np.int64), base, model))]


def by_level(answers: pa.Table, order: int) -> dict[int, dict[int, list[bytes]]]:
    """Arrays by level and shard; levels that nothing was asked of are empty."""
    out: dict[int, dict[int, list[bytes]]] = {level: {} for level in range(1, order + 1)}
    for row in answers.select(["level", "shard", "arrays"]).to_pylist():
        out[row["level"]][row["shard"]] = row["arrays"]
    return out


def score_texts(docs: DataFrame, learn: str, text: str = "text", order: int = ORDER) -> DataFrame:
    """``row, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from the rows whose boolean column ``learn`` is true (null: false) and
    scores all.  Tokens are words with A-Z in lower case, and one end per text; a null text
    has only the end.  ``score`` is the model's log10 probability of the text, ``base_score``
    that of its words by frequency alone, ``n_known`` counts tokens that the model has
    learned and ``train_tokens`` all it has learned from.  Repeated rows count each time.
    Without rows to learn from every token is unknown.  ``row`` holds the columns of ``docs``.
    """
    if not 2 <= order <= len(TRUST) + 1:
        raise ValueError(f"order {order} is not from 2 to {len(TRUST) + 1}")
    n_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = 1 + n_bytes // 6 // SHARD_NAMES
    texts = block_table(docs, 1 + n_bytes // BLOCK_BYTES)
    blocks = texts.groupBy("block")

    def read_block(table: pa.Table) -> Block:
        batch = table.combine_chunks().to_batches()[0]
        return Block(column_at(batch, f"row.{text}"), column_at(batch, f"row.{learn}"), shards)

    def rows_of(level: int, table: pa.Table, messages: dict[int, list[bytes]]) -> pa.Table:
        block = table.column("block")[0].as_py()
        return pa.table([[level] * len(messages), list(messages), [block] * len(messages), list(messages.values())], schema=MESSAGE_ARROW)

    def answer(level: int, messages: DataFrame) -> DataFrame:
        def of_shard(table: pa.Table) -> pa.Table:
            shard, arrays = table.column("shard")[0].as_py(), table.column("arrays").to_pylist()
            seen = tokens = 0
            number = lambda rank: rank * shards + shard + 1
            if level == 1:
                out, seen, tokens = count_words(arrays, number)
            else:
                out = count_ngrams(arrays, number, TRUST[level - 2], level == order)
            rest = [0] * (len(out) - 1)
            return pa.table([*(table.column(c) for c in ("level", "shard", "block")), out, [seen, *rest], [tokens, *rest]], schema=ANSWER_ARROW)

        return stage_table(messages.groupBy("shard").applyInArrow(of_shard, ANSWER), f"ngram-answers-{level}")

    def send_words(table: pa.Table) -> pa.Table:
        return rows_of(1, table, read_block(table).word_messages())

    answers = answer(1, blocks.applyInArrow(send_words, MESSAGE))
    seen, tokens = answers.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    def ngrams_of(level: int):
        def send(table: pa.Table, known: pa.Table) -> pa.Table:
            _, _, exchange = read_block(table).follow(by_level(known, level - 1), level)
            return rows_of(level, table, exchange.messages())

        return blocks.cogroup(answers.groupBy("block")).applyInArrow(send, MESSAGE)

    for level in range(2, order + 1):
        answers = answers.unionByName(answer(level, ngrams_of(level)))

    schema = T.StructType([texts.schema["row"], *T.StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double")])
    arrow = to_arrow_schema(schema)

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        n_tokens, n_known, base, model = read_block(table).scores(by_level(known, order), order, seen, tokens)
        return pa.table([table.column("row").cast(arrow.field("row").type), n_tokens, n_known, np.full(len(base), tokens), base, model], schema=arrow)

    return blocks.cogroup(answers.groupBy("block")).applyInArrow(score, schema)
