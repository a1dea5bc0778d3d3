"""Toxicity scores by a small convolutional text classifier.

Words are hashed into a fixed table of embeddings.  Filters one, two and
three words wide slide over the whole text, each keeps its greatest value,
and a logistic layer turns those into a probability.  The network is trained
on all labelled texts: Spark adds up over them how each parameter should move.
Embeddings start from how much more often a word occurs in toxic texts, so a
few dozen labels suffice, and words that few labelled texts have share one
embedding, so they cannot be learnt by heart.

Scores are calibrated by language, which is told from the text's own function
words: texts at the language's best threshold score exactly ``THRESHOLD``.

A null text counts as empty and gets the score of a text without known words.
With no labelled rows, or rows of one label only, every text gets that
label's smoothed share as its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webdelta.llm.storage import written

THRESHOLD = 0.7
BUCKETS = 1 << 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
LEAST_TEXTS = 3
STEPS = 12
RATE = 0.1
GRAIN = 2.0**-24
WORDS_AT_ONCE = 1 << 16
OTHER_SIZES = [*(width * DIMENSIONS * FILTERS for width in WIDTHS), *2 * [len(WIDTHS) * FILTERS], 1]
OTHER_ROWS = -(-sum(OTHER_SIZES) // DIMENSIONS)

# Frequent function words that tell the language of a text.
FUNCTION_WORDS = {
    "en": "the of and to in is that it was for with on are by this be from",
    "de": "der die und das von den mit dem nicht ein eine sich auf ist im zu",
    "fr": "le les et des du un une que qui dans pour par est sur pas au",
    "es": "el los y que del las una por con para se es lo como al no",
}
LANGUAGES = tuple(FUNCTION_WORDS)


def word_ids(text: Column) -> Column:
    """The text's words, lower-cased, as bucket numbers of the embedding table."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def _views(parameters: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Embeddings, filters by width, their offsets, their weights and the bias, all kept in one table of numbers."""
    embeddings, rest = parameters[:-OTHER_ROWS], parameters[-OTHER_ROWS:].reshape(-1)
    *filters, offsets, weights, bias, _ = np.split(rest, np.cumsum(OTHER_SIZES))
    return embeddings, [f.reshape(w, DIMENSIONS, FILTERS) for w, f in zip(WIDTHS, filters)], offsets, weights, bias


class ConvolutionalModel:
    """``slots`` maps buckets to embeddings; slot 0 is shared by all words rare in the labelled texts."""

    def __init__(self, slots: np.ndarray, parameters: np.ndarray, language_of: np.ndarray, importance: np.ndarray):
        self.slots, self.parameters, self.language_of, self.importance = slots, parameters, language_of, importance
        self.embeddings, self.filters, self.offsets, self.weights, self.bias = _views(parameters.astype(np.float32))
        self.shifts = np.zeros(len(LANGUAGES) + 1)

    def pooled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greatest value of every filter over the text, and where it was reached."""
        best = np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32)
        where = np.full(best.shape, -1)
        for start in range(0, len(ids), WORDS_AT_ONCE):
            piece = self.embeddings[self.slots[ids[start:start + WORDS_AT_ONCE + max(WIDTHS) - 1]]]
            for k, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
                n = len(piece) - width + 1
                if n < 1:
                    continue
                value = sum(piece[j:j + n] @ filters[j] for j in range(width))
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                at = value.argmax(axis=0)
                top = value[at, np.arange(FILTERS)] + self.offsets[own]
                better = top > best[own]
                best[own] = np.where(better, top, best[own])
                where[own] = np.where(better, at + start, where[own])
        return best, where

    def language(self, ids: np.ndarray) -> int:
        """Number of the language whose function words are most frequent; 0 if there are none."""
        counts = np.bincount(self.language_of[ids], minlength=len(LANGUAGES) + 1)[1:]
        return int(counts.argmax()) + 1 if counts.any() else 0

    def logit(self, ids: np.ndarray) -> float:
        return float(self.pooled(ids)[0] @ self.weights + self.bias[0])

    def score(self, ids: np.ndarray) -> float:
        return float(_sigmoid(self.logit(ids) + self.shifts[self.language(ids)]))

    def add_slopes(self, sums: np.ndarray, ids: np.ndarray, toxic: int) -> None:
        """Add to ``sums`` how the loss of one text changes with each parameter.

        What is added is rounded to multiples of ``GRAIN``, which makes sums
        exact: they are the same in whatever order texts are read.
        """
        embeddings, filters, offsets, weights, bias = _views(sums)
        exact = lambda slope: np.round(slope / GRAIN) * GRAIN
        value, where = self.pooled(ids)
        error = float((_sigmoid(value @ self.weights + self.bias[0]) - toxic) * self.importance[toxic])
        back = error * self.weights * (value > 0)
        weights += exact(error * value)
        offsets += exact(back)
        bias += exact(error)
        for k, width in enumerate(WIDTHS):
            used = np.flatnonzero(back[k * FILTERS:(k + 1) * FILTERS])
            own = used + k * FILTERS
            slots = self.slots[ids[where[own][:, None] + np.arange(width)]]
            filters[k][:, :, used] += exact(self.embeddings[slots].transpose(1, 2, 0) * back[own])
            np.add.at(embeddings, slots, exact(self.filters[k][:, :, used].transpose(2, 0, 1) * back[own][:, None, None]))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _language_table() -> np.ndarray:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    table = np.zeros(BUCKETS, dtype=np.int8)
    rows = spark.range(1).select(*[word_ids(F.lit(words)) for words in FUNCTION_WORDS.values()]).first()
    for number, ids in enumerate(rows, 1):
        table[ids] = number
    return table


def _start(words: pd.DataFrame, texts: np.ndarray, seed: int = 7) -> ConvolutionalModel:
    """A network whose embeddings begin with each word's smoothed log-odds of being in a toxic text.

    ``words`` has, for each frequent word, its bucket and the number of clean
    and of toxic texts with it; ``texts`` holds the numbers of clean and toxic texts.
    """
    rng = np.random.default_rng(seed)
    slots = np.zeros(BUCKETS, dtype=np.int32)
    slots[words["id"]] = np.arange(1, len(words) + 1)
    parameters = np.zeros((len(words) + 1 + OTHER_ROWS, DIMENSIONS))
    embeddings, filters, _, weights, bias = _views(parameters)
    embeddings[:] = rng.normal(0, 0.05, embeddings.shape)
    embeddings[1:, 0] += (np.log((words["toxic"] + 0.5) / (texts[1] + 1)) - np.log((words["clean"] + 0.5) / (texts[0] + 1)))
    for own in filters:
        own[:] = rng.normal(0, 0.05, own.shape)
        own[:, 0, :] += 1 / len(own)
    weights[:] = 1 / len(weights)
    bias[:] = -2.0
    return ConvolutionalModel(slots, parameters, _language_table(), texts.sum() / (2 * texts))


def _summed_slopes(texts: DataFrame, model: ConvolutionalModel) -> np.ndarray:
    """How the loss of all texts changes with each parameter; tasks add up their own texts first."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = [f"slope_{i}" for i in range(DIMENSIONS)]

    def slopes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(shared.value.parameters.shape)
        for batch in batches:
            for ids, toxic in zip(batch["ids"], batch["toxic"]):
                shared.value.add_slopes(sums, ids, toxic)
        rows = np.flatnonzero(sums.any(axis=1))
        yield pd.DataFrame(sums[rows], columns=names).assign(row=rows)

    parts = texts.mapInPandas(slopes, ", ".join(f"{name} double" for name in names) + ", row long")
    found = parts.groupBy("row").agg(*[F.sum(name).alias(name) for name in names]).toPandas()
    shared.unpersist()
    total = np.zeros(model.parameters.shape)
    total[found["row"]] = found[names]
    return total


def train(texts: DataFrame, n_texts: np.ndarray) -> ConvolutionalModel:
    """Fit the network to all ``texts`` (ids, toxic), of which ``n_texts`` are clean and toxic, then calibrate it.

    Each of the ``STEPS`` descents follows the slope over all texts.  The driver
    gets sums by word and by parameter only, however many texts there are.
    """
    label = F.col("toxic")
    words = (texts.select("toxic", F.explode(F.array_distinct("ids")).alias("id")).groupBy("id")
             .agg(F.count_if(label == 0).alias("clean"), F.count_if(label == 1).alias("toxic"))
             .where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS).toPandas().sort_values("id", ignore_index=True))
    model = _start(words, n_texts)
    squares = np.full(model.parameters.shape, 1e-6)
    for _ in range(STEPS):
        slope = _summed_slopes(texts, model) / n_texts.sum()
        squares += slope * slope
        model = ConvolutionalModel(model.slots, model.parameters - RATE * slope / np.sqrt(squares),
                                   model.language_of, model.importance)
    model.shifts = _calibrated(texts, model)
    return model


def _best_threshold(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float | None:
    """The middle of the gap in the ascending logits at which accuracy over both labels is greatest."""
    if not clean.sum() or not toxic.sum():
        return None
    if len(logits) == 1:
        return float(logits[0])
    right = np.cumsum(clean) / clean.sum() - np.cumsum(toxic) / toxic.sum()
    cut = int(right[:-1].argmax())
    return float(logits[cut] + logits[cut + 1]) / 2


def _calibrated(texts: DataFrame, model: ConvolutionalModel, least: int = 20) -> np.ndarray:
    """What to add to the logits of each language so that its threshold scores ``THRESHOLD``.

    All texts count, by their logit to a thousandth.  A language with fewer than
    ``least`` toxic or clean texts uses the threshold of all texts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def logits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"language": [shared.value.language(ids) for ids in batch["ids"]],
                                "logit": [round(1000 * shared.value.logit(ids)) for ids in batch["ids"]],
                                "toxic": batch["toxic"]})

    label = F.col("toxic")
    counts = (texts.mapInPandas(logits, "language int, logit long, toxic int").groupBy("language", "logit")
              .agg(F.count_if(label == 0).alias("clean"), F.count_if(label == 1).alias("toxic")).toPandas())
    shared.unpersist()

    def threshold(rows: pd.DataFrame) -> float | None:
        by_logit = rows.groupby("logit")[["clean", "toxic"]].sum()
        return _best_threshold(by_logit.index.to_numpy() / 1000, by_logit["clean"].to_numpy(), by_logit["toxic"].to_numpy())

    target = np.log(THRESHOLD / (1 - THRESHOLD))
    shifts = np.full(len(LANGUAGES) + 1, target - threshold(counts))
    for language in range(1, len(LANGUAGES) + 1):
        own = counts[counts["language"] == language]
        if min(own["clean"].sum(), own["toxic"].sum()) >= least:
            shifts[language] = target - threshold(own)
    return shifts


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled text, whole, as (doc_id, ids, toxic).

    ``labels`` has doc_id and toxic; rows where either is null are left out.
    There may be a label for every text, so labels are never gathered in one place.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    return (docs.select("doc_id", "text").join(known.hint("merge"), "doc_id")
            .select("doc_id", word_ids(F.col("text")).alias("ids"), "toxic"))


def toxicity_scorer(docs: DataFrame, labels: DataFrame):
    """Train on all labelled documents; returns a function from a text column to its score column.

    The words of the labelled texts are written once, as numbers, and read for each step of the training.
    """
    texts = written(training_sample(docs, labels).select("ids", "toxic"), "toxicity-texts")
    found = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_texts = np.array([found.get(0, 0), found.get(1, 0)])
    if not n_texts.all():
        share = float((n_texts[1] + 0.5) / (n_texts.sum() + 1)) if n_texts.any() else 0.0
        return lambda text: F.lit(share)
    model = docs.sparkSession.sparkContext.broadcast(train(texts, n_texts))

    @F.pandas_udf("double")
    def score(ids: pd.Series) -> pd.Series:
        return pd.Series([model.value.score(np.asarray(i, dtype=np.int64)) for i in ids], dtype="float64")

    return lambda text: score(word_ids(text))
