"""Text quality by a sparse ensemble of rules over text statistics.

Small decision trees are boosted on the statistics of labelled texts.  Every
path in them is a rule: a few comparisons that must all hold.  A logistic
regression with an absolute penalty keeps the rules that matter, and the
remaining ones become plain column expressions, so scoring needs no Python.

The trees are grown in numpy on the statistics (never the texts) of at most
``MAX_ROWS_PER_LABEL`` labelled documents of each label.

A null text counts as empty; empty and very long texts are scored like any
other, always whole.  Repeated rows are scored each by itself, and an empty
table gives an empty result.  With no labelled rows, or rows of one label
only, every text gets that label's smoothed share as its score.  Columns of any
name are carried through, except that one called like the score is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.3
MAX_ROWS_PER_LABEL = 5000
TREES = 40
DEPTH = 3
LEAST_SHARE = 0.005
CUTS = 24
PENALTIES = (0.03, 0.01, 0.003, 0.001)

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>{}[]~^=_\\/@"
DIGITS = "0123456789"
SENTENCE_ENDS = ".?"

STATISTICS = {
    "log_words": lambda t: F.log1p(t["n_words"]),
    "word_chars": lambda t: t["n_letters"] / t["n"],
    "symbols": lambda t: t["n_symbols"] / t["n"],
    "exclamations": lambda t: t["n_exclamations"] / t["n"],
    "digits": lambda t: t["n_digits"] / t["n"],
    "capitals": lambda t: t["n_capitals"] / t["n"],
    "sentence_ends": lambda t: t["n_sentence_ends"] / t["n"],
    "variety": lambda t: F.log1p(t["n_distinct_words"]) / F.log1p(t["n"]),  # unlike a share, about equal at any length
    "repeated_neighbours": lambda t: t["n_repeated_neighbours"] / t["n"],
    "distinct_lines": lambda t: t["n_distinct_lines"] / F.greatest(t["n_lines"], F.lit(1)),
    "words_per_line": lambda t: t["n_words"] / F.greatest(t["n_lines"], F.lit(1)),
}


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Two columns: ``row`` holds the columns of ``docs``, ``statistics`` the values of ``STATISTICS``."""
    whole = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"))
    whole = whole.withColumn("text", F.coalesce(F.col(f"row.`{text}`"), F.lit("")))
    text = F.col("text")
    parts = whole.select("row", "text", F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
                         F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "").alias("lines"))
    words, lines = F.col("words"), F.col("lines")
    neighbours = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: a == b)
    counts = parts.select("row", F.struct(
        F.size(words).alias("n_words"), F.greatest(F.size(words), F.lit(1)).alias("n"),
        F.length(F.array_join(words, "")).alias("n_letters"),
        _count_of(text, SYMBOLS).alias("n_symbols"), _count_of(text, "!").alias("n_exclamations"),
        _count_of(text, DIGITS).alias("n_digits"), _count_of(text, SENTENCE_ENDS).alias("n_sentence_ends"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.size(F.array_distinct(words)).alias("n_distinct_words"),
        F.size(F.filter(neighbours, lambda same: same)).alias("n_repeated_neighbours"),
        F.size(lines).alias("n_lines"), F.size(F.array_distinct(lines)).alias("n_distinct_lines")).alias("counts"))
    return counts.select("row", F.struct(
        *[value(F.col("counts")).cast("double").alias(name) for name, value in STATISTICS.items()]).alias("statistics"))


@dataclass(frozen=True)
class Rule:
    """Holds where every (statistic, above, bound) does: greater than the bound if ``above``, else at most it."""

    terms: tuple[tuple[int, bool, float], ...]

    def holds(self, values: np.ndarray) -> np.ndarray:
        return np.all([(values[:, i] > bound) == above for i, above, bound in self.terms], axis=0)

    def column(self, statistics: Column) -> Column:
        names, holds = list(STATISTICS), F.lit(True)
        for i, above, bound in self.terms:
            value = statistics[names[i]]
            holds = holds & (value > bound if above else value <= bound)
        return holds


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    bias: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        logit = self.bias + sum((w * r.holds(values) for r, w in zip(self.rules, self.weights)), np.zeros(len(values)))
        return 1 / (1 + np.exp(-logit))

    def column(self, statistics: Column) -> Column:
        """The score as an expression over a ``statistics`` column."""
        logit = F.lit(self.bias)
        for rule, weight in zip(self.rules, self.weights):
            logit = logit + F.when(rule.column(statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def _best_split(values: np.ndarray, target: np.ndarray, cuts: list[np.ndarray], least: int) -> tuple[int, float] | None:
    """The statistic and bound that reduce the squared error of ``target`` most."""
    best, found = target.sum() ** 2 / len(target) + 1e-9, None
    for i, bounds in enumerate(cuts):
        place = np.searchsorted(bounds, values[:, i])  # values up to bounds[k] have a place of at most k
        n = np.cumsum(np.bincount(place, minlength=len(bounds) + 1))[:-1]
        total = np.cumsum(np.bincount(place, target, len(bounds) + 1))[:-1]
        allowed = (n >= least) & (len(target) - n >= least)
        gain = np.where(allowed, total**2 / np.maximum(n, 1) + (target.sum() - total) ** 2 / np.maximum(len(target) - n, 1), 0)
        if len(gain) and gain.max() > best:
            best, found = gain.max(), (i, float(bounds[gain.argmax()]))
    return found


def grow_rules(values: np.ndarray, labels: np.ndarray, seed: int = 3) -> list[Rule]:
    """The paths of boosted trees, each grown on half of the rows and fitted to what is left to explain."""
    rng = np.random.default_rng(seed)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 1)[:-1])) for column in values.T]
    least = max(3, int(LEAST_SHARE * len(labels)))
    logit, rules = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean()))), {}
    for _ in range(TREES):
        half = rng.permutation(len(labels))[:max(2 * least, len(labels) // 2)]
        chance = 1 / (1 + np.exp(-logit))
        rest = labels - chance
        leaves = [((), half, np.arange(len(labels)))]
        for _ in range(DEPTH):
            grown = []
            for terms, rows, reach in leaves:
                split = _best_split(values[rows], rest[rows], cuts, least) if len(rows) >= 2 * least else None
                if not split:
                    grown.append((terms, rows, reach))
                    continue
                i, bound = split
                for above in (False, True):
                    own = (*terms, (i, above, bound))
                    rules[Rule(own)] = None
                    grown.append((own, rows[(values[rows, i] > bound) == above], reach[(values[reach, i] > bound) == above]))
            leaves = grown
        for _, rows, reach in leaves:
            if len(rows):
                logit[reach] += 0.3 * rest[rows].sum() / ((chance[rows] * (1 - chance[rows])).sum() + 1)
    return list(rules)


def fit_weights(holds: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with an absolute penalty on the weights, by accelerated proximal steps."""
    n = len(labels)
    rows = np.column_stack([holds, np.ones(n)]).astype(np.float64)
    vector = np.random.default_rng(0).random(rows.shape[1])
    for _ in range(20):  # the greatest curvature, by power iteration
        vector = rows.T @ (rows @ vector)
        vector /= np.linalg.norm(vector)
    step = 3.5 * n / np.linalg.norm(rows @ vector) ** 2
    weights = ahead = np.zeros(rows.shape[1])
    pace = 1.0
    for _ in range(steps):
        slope = rows.T @ (1 / (1 + np.exp(-rows @ ahead)) - labels) / n
        moved = ahead - step * slope
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * penalty, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, weights, pace = moved + (pace - 1) / next_pace * (moved - weights), moved, next_pace
    return weights[:-1], float(weights[-1])


def train(values: np.ndarray, labels: np.ndarray, seed: int = 3) -> RuleEnsemble:
    """Grow rules on four fifths of the rows, choose the penalty on the last fifth, then fit all rows."""
    share = float((labels.sum() + 0.5) / (len(labels) + 1))
    prior = RuleEnsemble((), (), float(np.log(share / (1 - share))))
    if len(set(labels)) < 2:
        return prior
    order = np.random.default_rng(seed).permutation(len(labels))
    fit, rest = order[len(order) // 5:], order[:len(order) // 5]
    if len(set(labels[fit])) < 2:
        return prior
    rules = grow_rules(values[fit], labels[fit], seed)
    if not rules:
        return prior
    holds = np.column_stack([rule.holds(values) for rule in rules])

    def loss(penalty: float) -> float:
        weights, bias = fit_weights(holds[fit], labels[fit], penalty)
        return float(np.logaddexp(0, (1 - 2 * labels[rest]) * (holds[rest] @ weights + bias)).sum())

    weights, bias = fit_weights(holds, labels, min(PENALTIES, key=loss))
    kept = np.flatnonzero(np.abs(weights) > 1e-4)
    return RuleEnsemble(tuple(rules[i] for i in kept), tuple(float(weights[i]) for i in kept), bias)


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS_PER_LABEL) -> RuleEnsemble:
    """Train on the documents that ``labels`` (doc_id, quality) names; rows where either is null are left out."""
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    order = F.xxhash64("doc_id", F.lit(2)), "doc_id"
    chosen = known.where("quality = 1").orderBy(*order).limit(max_rows).union(
        known.where("quality = 0").orderBy(*order).limit(max_rows))
    sample = with_statistics(docs.select("doc_id", "text").join(chosen, "doc_id"))
    rows = sample.select("row.doc_id", "row.quality", "statistics.*").toPandas().sort_values(["doc_id", *STATISTICS])
    return train(rows[list(STATISTICS)].to_numpy(np.float64), rows["quality"].to_numpy(np.int64))


def score_texts(docs: DataFrame, ensemble: RuleEnsemble, score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``, from 0 to 1: how likely the text is good."""
    carried = [F.col(f"row.`{name}`") for name in docs.columns if name != score]
    return with_statistics(docs).select(*carried, ensemble.column(F.col("statistics")).alias(score))
