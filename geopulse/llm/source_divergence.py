"""Which sources use a language differently from others, and in which words.

Each group of texts with one language and source gets a smoothed distribution over the
language's terms, as whole parts of a thousand million, so all results are exact.  Two
groups are compared by ``sum((p - q)^2 / q)`` over all terms of the language; the terms that a
source uses more than the language as a whole are ranked by the same measure.

Terms are runs of letters: one ``bytes.translate`` lowers A-Z and blanks everything else in
ASCII, ``split`` cuts, and a ``Counter`` for each document gives its terms' frequencies.  What
crosses the network is one row for each task, language, source and term.  Comparisons touch
only counts that are there: a term that neither group has adds the same amount each time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.tables import stage_table

WHOLE = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# A-Z in lower case, a-z and all bytes of other letters as they are, a space for the rest.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Terms that a task counts before it passes them on.
HELD_TERMS = 400_000
# Counts compared at a time.
BLOCK_CELLS = 2_000_000
COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(LETTERS).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs`` of ``lang, source, text``: occurrences and documents, summed within each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in found.items():
                terms = pa.array([term.decode() for term in n], pa.string())
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(pa.scalar(lang, pa.string()), len(n)), pa.repeat(pa.scalar(source, pa.string()), len(n)), terms,
                    pa.array(n.values(), pa.int64()), pa.array(docs.values(), pa.int64()),
                ], schema=COUNTED)
            found.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(name) for name in ("lang", "source", "text")), strict=True):
                frequency = Counter(terms_of(text.as_py()))
                n, documents = found[lang.as_py(), source.as_py()]
                before = len(n)
                # Both counters get their terms in the same order.
                n.update(frequency)
                documents.update(frequency.keys())
                held += len(n) - before
                if held >= HELD_TERMS:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(WHOLE * (count + 1) / total)``, exactly, for totals up to 2^48."""
    # The product could pass 64 bits, so the division goes in two steps.
    high, rest = np.divmod(31_250 * (count + 1), total)
    return 1 + high * 32_000 + 32_000 * rest // total


def share_column(count: str, total: str) -> F.Column:
    """``share`` as a column."""
    return F.expr(f"1 + cast({count} + 1 as decimal(20, 0)) * {WHOLE} div {total}")


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far ``p`` parts from ``q``, rounded down."""
    return (p - q) ** 2 // q


def difference_column(p: str, q: str) -> F.Column:
    """``difference`` as a column."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def within_terms(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of entries of one term, in slices; ``lengths`` counts each term's entries."""
    partners = np.repeat(lengths, lengths)
    ends = np.cumsum(partners)
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    start = 0
    while start < len(partners):
        done = ends[start] - partners[start]
        end = max(start + 1, int(np.searchsorted(ends, done + BLOCK_CELLS)))
        left = np.repeat(np.arange(start, end), partners[start:end])
        right = np.arange(done, ends[end - 1]) - np.repeat(ends[start:end] - partners[start:end] - first[start:end], partners[start:end])
        yield left, right
        start = end


def compare_sources(source: np.ndarray, count: np.ndarray, lengths: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For all pairs of sources by how much their summed difference exceeds that of sources without any term.

    ``source`` and ``count`` are the entries of one term after the other, ``totals`` what each source's shares are of.
    """
    absent = share(np.zeros_like(totals), totals)
    nothing = difference(absent[:, None], absent)
    out = np.zeros_like(nothing)
    # Entries alone: equal counts of a source differ equally from an absent term.
    (own, n), times = np.unique(np.stack([source, count]), axis=1, return_counts=True)
    p = share(n, totals[own])[:, None]
    np.add.at(out, own, times[:, None] * (difference(p, absent) - nothing[own]))
    np.add.at(out.T, own, times[:, None] * (difference(absent, p) - nothing[:, own].T))
    # Terms that both sources have.
    p = share(count, totals[source])
    for left, right in within_terms(lengths):
        a, b = source[left], source[right]
        more = difference(p[left], p[right]) - difference(p[left], absent[b]) - difference(absent[a], p[right]) + nothing[a, b]
        np.add.at(out, (a, b), more)
    return out


def kept_terms(docs: DataFrame) -> DataFrame:
    """Staged ``lang, term, uses`` (each source that has the term, and how often) of terms in enough documents."""
    # Sorted out by term once: both groupings then work in place.
    counted = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counted.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("docs").alias("docs"))
    return stage_table(terms.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), "kept-terms")


def group_totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Staged ``lang, source, n_terms, source_total, lang_total`` of every language and source that occur together."""
    used = terms.select("lang", F.explode("uses").alias("use")).groupBy("lang", F.col("use.source").alias("source")).agg(F.sum("use.n").alias("n"))
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["n", "n_terms"])
    whole = F.sum("n").over(Window.partitionBy("lang"))
    return stage_table(groups.select("lang", "source", "n_terms", (F.col("n") + F.col("n_terms")).alias("source_total"),
                                     (whole + F.col("n_terms")).alias("lang_total")), "source-totals")


def pair_differences(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: every source of a language against every other."""
    # As long as one side of the result, which has a row for each pair.
    table = groups.orderBy("lang", "source").toArrow()
    totals = {lang: table.filter(pc.equal(table["lang"], lang)) for lang in table["lang"].unique().to_pylist()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                uses = batch.column("uses").filter(pc.equal(langs.indices, number))
                entries, lengths = uses.flatten(), np.diff(uses.offsets.to_numpy())
                source = pc.index_in(entries.field("source"), totals[lang]["source"].combine_chunks()).to_numpy().astype(np.int64)
                more = compare_sources(source, entries.field("n").to_numpy(), lengths, totals[lang]["source_total"].to_numpy())
                sums[lang] = sums[lang] + more if lang in sums else more
        for lang, values in sums.items():
            names = totals[lang]["source"].to_numpy()
            yield pa.record_batch({"lang": pa.array([lang] * values.size), "source": np.repeat(names, len(names)),
                                   "item": np.tile(names, len(names)), "more": values.ravel()})

    more = terms.select("lang", "uses").mapInArrow(run, "lang string, source string, item string, more long")
    more = more.groupBy("lang", "source", "item").agg(F.sum("more").alias("more"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("source_total").alias("item_total"))
    pairs = groups.join(others, "lang").where("source != item").join(more, ["lang", "source", "item"], "left")
    absent = pairs.withColumn("none", F.lit(0).cast("long")).where("n_terms > 0").withColumns(
        {"p": share_column("none", "source_total"), "q": share_column("none", "item_total")}
    ).withColumn("value", F.coalesce("more", F.lit(0)) + F.col("n_terms") * difference_column("p", "q"))
    without = pairs.where("n_terms = 0").withColumn("value", F.lit(0).cast("long"))
    columns = ["lang", "source", "item", "value"]
    return absent.select(columns).unionByName(without.select(columns))


def term_differences(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: terms that a source uses more than its language does."""
    uses = terms.select("lang", F.col("term").alias("item"), F.aggregate("uses", F.lit(0).cast("long"), lambda n, use: n + use["n"]).alias("whole"),
                        F.explode("uses").alias("use")).select("lang", "item", "whole", "use.*")
    shares = uses.join(groups, ["lang", "source"]).withColumns({"p": share_column("n", "source_total"), "q": share_column("whole", "lang_total")})
    return shares.where("p > q").select("lang", "source", "item", difference_column("p", "q").alias("value"))


def source_differences(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language differs.

    Part ``pair`` has every other source of the language; part ``term`` the ``TOP_TERMS``
    terms that the source uses more than the language as a whole does.  Ranks go by value,
    then item.  Only terms in ``LEAST_DOCUMENTS`` documents of the language count.  Null
    texts, languages and sources are read as empty; a source without terms is compared as
    one that uses all alike.  Repeated rows count each time.
    """
    rows = docs.select(*[F.coalesce(F.col(column), F.lit("")).alias(name) for column, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    terms = kept_terms(rows)
    groups = group_totals(rows, terms)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
              for part, found in (("pair", pair_differences(terms, groups)), ("term", term_differences(terms, groups)))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= TOP_TERMS))
