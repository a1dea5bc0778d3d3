"""Quality rules judged per host.

Every document is counted once (words, symbols, repeated lines and phrases).
The share of documents that break a rule is then estimated per host, shrunk
toward the rate of the whole corpus by a beta prior fitted to all hosts, so
a host with three documents is not condemned by one of them.  The host's
verdict goes back to its documents: on a trusted host a document may break
one soft rule, on a distrusted host none.

Rows with a null text count as empty texts; rows with a null host share one
unnamed host; repeated rows are judged each by itself.  An empty table gives
an empty result.  Input columns are carried through untouched, except that
``judge`` adds the columns of ``COUNTS_TYPE`` and ``VERDICT`` inside one
struct column, so columns of any name may be present.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
# Words in phrases repeated within the same ``STRETCH_WORDS`` words: unlike ``n_repeat_words``, their share does not
# grow with the length of ordinary prose.
CLOSE_REPEATS = "n_close_repeat_words"
STRETCH_WORDS = 1000
COUNTS_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in (*COUNTS, CLOSE_REPEATS)])

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
DISTRUSTED_FAILURE_RATE = 0.5


def words_in_repeats(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words covered by windows of ``size`` words that occur at least twice."""
    windows = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    text = text or ""
    words = text.encode().split()  # bytes split at exactly the six ASCII white-space characters
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(text.count(c) for c in WHITE_SPACE),
        sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        words_in_repeats(words),
        len(lines),
    )


def close_repeats(text: str | None) -> int:
    """Words in repeats, counted in each stretch of ``STRETCH_WORDS`` words by itself."""
    words = (text or "").encode().split()
    return sum(words_in_repeats(words[i:i + STRETCH_WORDS]) for i in range(0, len(words), STRETCH_WORDS))


@F.pandas_udf(COUNTS_TYPE)
def count_text(texts: pd.Series) -> pd.DataFrame:
    rows = [(*text_counts(t), close_repeats(t)) for t in texts]
    return pd.DataFrame(rows, columns=COUNTS_TYPE.names, dtype="int64")


def fails_base(counts: Column) -> Column:
    """Too short, or mostly repeated phrases: rejected on every host."""
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]))


def soft_failures(counts: Column) -> Column:
    """How many soft rules a document breaks: symbol noise, repeated lines, repeated phrases, odd words."""
    broken = [
        10 * counts["n_symbols"] > 3 * counts["n_words"],
        10 * counts["n_dup_lines"] > 3 * counts["n_lines"],
        100 * counts[CLOSE_REPEATS] > 20 * counts["n_words"],
        ~(counts["word_chars"] / F.greatest(counts["n_words"], F.lit(1))).between(2, 15),
    ]
    return sum((rule.cast("int") for rule in broken), F.lit(0))


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """Per host: documents, failing documents and the shrunk failure rate.

    ``judged`` has the columns ``host`` and ``failed``.  The prior is fitted by
    moments: ``strength`` is the number of documents it is worth, small when
    hosts differ much from each other and large when they are alike.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    total = hosts.agg(
        F.sum("n_failed").alias("failed"), F.sum("n_docs").alias("docs"), F.count("*").alias("hosts"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("squares"),
        F.sum(F.col("n_docs").cast("double") * F.col("n_docs")).alias("docs_squared")).first()
    mean, strength = beta_prior(total["hosts"], total["docs"] or 0, total["failed"] or 0,
                                total["squares"] or 0.0, total["docs_squared"] or 0.0)
    return hosts.withColumn(
        "failure_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def beta_prior(hosts: int, docs: int, failed: int, squares: float, docs_squared: float,
               least: float = 1.0, most: float = 1000.0) -> tuple[float, float]:
    """Mean and strength of the beta prior whose moments match the hosts' rates.

    ``squares`` is the sum of failed²/docs over hosts.  The spread between
    hosts is what exceeds the spread that chance alone gives hosts with equal
    rates.  With one host, or with no such excess, the prior has its greatest
    strength.
    """
    if not docs:
        return 0.0, most
    mean = failed / docs
    chance = mean * (1 - mean)
    spread = squares - docs * mean * mean
    weight = docs - docs_squared / docs
    between = (spread - (hosts - 1) * chance) / weight if weight > 0 else 0.0
    if between <= 0:
        return mean, most
    return mean, min(most, max(least, chance / between - 1))


def judge(docs: DataFrame, counts: str = "_counts", host: str = "source") -> DataFrame:
    """Add a struct column ``_verdict`` (base_failed, kept, failure_rate) to counted documents.

    ``docs`` has the struct column ``counts`` names, made by ``count_text``.  It is read
    twice, so pass a written table.  Only one row per host meets the documents
    in a join; a host with a large share of all rows is split by adaptive
    execution when the host table is too large to broadcast.
    """
    base, broken = fails_base(F.col(counts)), soft_failures(F.col(counts))
    rates = host_failure_rates(docs.select(
        F.col(host).alias("host"), (base | (broken > 0)).alias("failed")))
    allowed = F.when(F.col("rates.failure_rate") > DISTRUSTED_FAILURE_RATE, 0).otherwise(1)
    verdict = F.struct(base.alias("base_failed"), (~base & (broken <= allowed)).alias("kept"),
                       F.col("rates.failure_rate").alias("failure_rate"))
    joined = docs.alias("docs").join(
        rates.alias("rates"), F.col(f"docs.{host}").eqNullSafe(F.col("rates.host")), "left")
    return joined.select("docs.*", verdict.alias("_verdict"))
