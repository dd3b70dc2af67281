"""Quality rules judged with the record of the host that published a text.

Every text is measured by a few rules.  Two of them are plain enough to decide
alone (too short, mostly repetition).  The others misfire now and then, so a host's
record decides whether to believe them: the share of the host's texts that fail a
rule is pulled towards the share usual among hosts (a beta prior fitted to all
hosts), which keeps one odd page from condemning a small host.  A text that fails
a rule goes if its host fails that rule often; a host that mostly publishes failing
texts goes whole.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.arrow_batches import map_texts, pack_rows
from geopulse.llm.words import covered_words, name_windows, name_words, occurs_twice, split_words
from geopulse.tables import stage_table

SYMBOLS = "#*$%&|<>"
WORD_BREAKS = " \t\n\v\f\r"
REPEAT_WINDOW = 8
MEASURES = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")

# Share of a host's texts that fail a rule, from which its failing texts are rejected.
BELIEVED_RATE = 0.02
# Share of a host's texts that fail any rule, from which all its texts are rejected.
REJECTED_HOST_RATE = 0.5
# Hosts with a verdict against them that are broadcast; with more, they are joined by shuffle.
MOST_BROADCAST_HOSTS = 200_000


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The rule measures of one text, in the order of ``MEASURES``; all zero for null."""
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if line.strip(WORD_BREAKS)]
    repeated = occurs_twice(name_windows(name_words(words), REPEAT_WINDOW)) if len(words) > REPEAT_WINDOW else None
    return (
        len(words),
        len(text) - sum(map(text.count, WORD_BREAKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        0 if repeated is None else int(covered_words(repeated, REPEAT_WINDOW, len(words)).sum()),
    )


def measure_texts(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with the ``MEASURES`` columns in place of the text column."""
    return map_texts(rows, text, lambda texts: list(zip(*map(measure_text, texts), strict=True)), MEASURES)


def base_failed() -> Column:
    """Too short, or more than three tenths of the words in runs that come again."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def host_rules() -> dict[str, Column]:
    """Rules believed only with the host's record; each is true for a failing text."""
    return {
        "symbols": 4 * F.col("n_symbols") > F.col("n_words"),
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
        "dup_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
    }


def host_verdicts(measured: DataFrame) -> DataFrame:
    """Hosts with a verdict against them: ``host, rejected`` and per rule whether its failures count.

    ``measured`` has ``host`` and the ``MEASURES`` columns; texts without a host build no record.
    """
    failed = host_rules()
    failed["any"] = reduce(or_, failed.values(), base_failed())
    counts = stage_table(
        measured.where(F.col("host").isNotNull()).groupBy("host").agg(
            F.count(F.lit(1)).alias("n"), *[F.count_if(rule).alias(f"k_{name}") for name, rule in failed.items()]
        ),
        "host-records",
    )
    # One row: how much failure rates differ between hosts, from which the priors follow.
    spread = counts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n"), F.sum(1 / F.col("n")).alias("inverse"),
        *[F.sum(f"k_{name}").alias(f"k_{name}") for name in failed],
        *[F.var_pop(F.col(f"k_{name}") / F.col("n")).alias(f"v_{name}") for name in failed],
    ).first()
    rates = {}
    for name in failed:
        a, b = beta_prior(spread["hosts"], spread["n"] or 0, spread["inverse"] or 0.0,
                          spread[f"k_{name}"] or 0, spread[f"v_{name}"] or 0.0)
        rates[name] = (F.col(f"k_{name}") + a) / (F.col("n") + a + b)
    believed = {f"counts_{name}": rates[name] >= BELIEVED_RATE for name in host_rules()}
    rejected = rates["any"] > REJECTED_HOST_RATE
    return counts.where(reduce(or_, believed.values(), rejected)).select(
        "host", rejected.alias("rejected"), *[rule.alias(name) for name, rule in believed.items()]
    )


def beta_prior(hosts: int, n: int, inverse: float, failures: int, variance: float) -> tuple[float, float]:
    """Beta parameters whose mean and spread match the failure rates of all hosts.

    The spread that chance alone gives hosts of these sizes is taken off first.
    The prior weighs at least as much as one text and at most as much as 1,000.
    """
    mean = min(max(failures / n if n else 0.0, 1e-6), 1 - 1e-6)
    own = variance - mean * (1 - mean) * inverse / max(hosts, 1)
    weight = mean * (1 - mean) / own - 1 if own > 0 else 1000.0
    weight = min(max(weight, 1.0), 1000.0)
    return mean * weight, (1 - mean) * weight


def judge_texts(measured: DataFrame) -> DataFrame:
    """``measured`` (``host`` and ``MEASURES``) with ``base_failed`` and ``kept``.

    A text is kept unless it fails a base rule, fails a rule that its host fails
    often, or comes from a rejected host.  Texts without a host (null) face the
    base rules only.
    """
    verdicts = host_verdicts(measured)
    if verdicts.limit(MOST_BROADCAST_HOSTS + 1).count() <= MOST_BROADCAST_HOSTS:
        verdicts = F.broadcast(verdicts)
    against = F.col("rejected")
    for name, rule in host_rules().items():
        against = against | (F.col(f"counts_{name}") & rule)
    joined = measured.join(verdicts, "host", "left").withColumn("base_failed", base_failed())
    kept = ~F.col("base_failed") & ~F.coalesce(against, F.lit(False))
    return joined.withColumn("kept", kept).drop(*[c for c in verdicts.columns if c != "host"])


def keep_good_texts(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` whose text is kept by ``judge_texts``, with all their columns.

    Null and empty texts fail the base rules and go.  Repeated rows are judged one by one.
    """
    measured = measure_texts(pack_rows(docs).withColumn("host", F.col(f"row.{host}")), f"row.{text}")
    return judge_texts(measured).where("kept").select("row.*")
