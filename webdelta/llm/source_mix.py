"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent, made to
sum to one.  Exponent one keeps the natural shares, zero makes all sources
equal.  The exponent is bisected to the greatest one whose weights reach a
target entropy; if those weights would repeat a small source more often than
allowed, it is raised until they do not.

Weights become token budgets, and budgets become documents: every source is
dealt into ``BLOCKS`` blocks by a hash of the document id.  Each epoch visits
the blocks in its own order.  A source whose budget exceeds its size is used
whole for as many epochs as fit, and the last epoch stops at the block, and
within it at the share of documents, where the budget is spent.

Documents without text hold no tokens; a source with no tokens at all gets no
weight.  A null source is a source of its own, repeated rows are drawn
independently of one another only by their id, and an empty table gives an
empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webdelta.llm.storage import written

BLOCKS = 1024
ENTROPY_SHARE = 0.98
MOST_REPEATS = 4.0
HALVINGS_AT_ONCE = 5
WORD = r"[^\x20\x09-\x0D]+"


def token_count(text: Column) -> Column:
    """White-space separated words, as a stand-in for tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _entropy_and_repeats(sources: DataFrame, total: int, budget: float, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent: entropy of the weights, and how often the most repeated source is used."""
    share = F.col("tokens") / F.lit(float(total))
    sums = [column for a in exponents for column in (
        F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share)))]
    least, *values = sources.agg(F.min(share), *sums).first()
    return [(math.log(z) - a * s / z, least ** (a - 1) / z * budget / total)
            for a, z, s in zip(exponents, values[::2], values[1::2])]


def _bisect(low: float, high: float, measure, holds, passes: int = 4) -> tuple[float, float]:
    """Narrow ``low`` (where ``holds`` is true) and ``high`` (where it is false) to the border between them.

    Each pass over the sources halves the interval ``HALVINGS_AT_ONCE`` times,
    as it measures every midpoint those halvings could ask for.
    """
    n = 2 ** HALVINGS_AT_ONCE
    for _ in range(passes):
        points = [low + (high - low) * i / n for i in range(n + 1)]
        true = [True, *map(holds, measure(points[1:-1])), False]
        border = true.index(False)
        low, high = points[border - 1], points[border]
    return low, high


def mixing_exponent(sources: DataFrame, budget_share: float = 1.0, entropy_share: float = ENTROPY_SHARE,
                    most_repeats: float = MOST_REPEATS) -> float:
    """The exponent that meets the targets, for ``sources`` with one row (source, tokens) each.

    ``entropy_share`` is the wanted entropy as a share of that of equal
    weights.  ``most_repeats`` wins over it.  If even natural shares repeat
    sources more often, because the budget is that large, they are used.
    """
    n, total = sources.agg(F.count("*"), F.sum("tokens")).first()
    if n < 2:
        return 1.0

    def measure(exponents: list[float]) -> list[tuple[float, float]]:
        return _entropy_and_repeats(sources, total, budget_share * total, exponents)

    target = entropy_share * math.log(n)
    (equal_entropy, equal_repeats), (natural_entropy, natural_repeats) = measure([0.0, 1.0])
    exponent = 1.0
    if natural_entropy < target:
        exponent = _bisect(0.0, 1.0, measure, lambda m: m[0] >= target)[0]
    if natural_repeats > most_repeats:
        return 1.0
    if equal_repeats > most_repeats and measure([exponent])[0][1] > most_repeats:
        exponent = _bisect(exponent, 1.0, measure, lambda m: m[1] > most_repeats)[1]
    return exponent


def _block(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(1)), F.lit(BLOCKS))


def _place(source: Column, epoch: Column, block: Column) -> Column:
    """Place of a block in an epoch's order: an odd factor and a shift permute the numbers below ``BLOCKS``."""
    factor = 2 * F.pmod(F.xxhash64(source, epoch, F.lit(2)), F.lit(BLOCKS // 2)) + 1
    shift = F.pmod(F.xxhash64(source, epoch, F.lit(3)), F.lit(BLOCKS))
    return F.pmod(factor * block + shift, F.lit(BLOCKS))


def mixing_plan(docs: DataFrame, budget_share: float = 1.0, entropy_share: float = ENTROPY_SHARE,
                most_repeats: float = MOST_REPEATS) -> DataFrame:
    """One row per source: tokens, weight, full epochs, and where the last epoch stops.

    ``budget_share`` is the size of the mix as a share of all tokens of
    ``docs`` (doc_id, text, source).  Tokens are first summed per source and
    block, so a source with a large part of all rows meets no single task,
    and a source never has more than ``BLOCKS`` rows in the running sum.
    """
    blocks = written(docs.groupBy("source", _block(F.col("doc_id")).alias("block")).agg(
        F.sum(token_count(F.col("text"))).alias("tokens")), "source-blocks")
    sources = written(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "sources")
    exponent = mixing_exponent(sources, budget_share, entropy_share, most_repeats)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    sums = sources.agg(F.sum("tokens"), F.sum(power)).first()
    budget, scale = budget_share * float(sums[0] or 0), float(sums[1] or 1)
    weighted = (sources.withColumn("weight", power / scale)
                .withColumn("use", F.col("weight") * budget / F.col("tokens"))
                .withColumn("full_epochs", F.floor("use").cast("int"))
                .withColumn("left_tokens", (F.col("use") - F.col("full_epochs")) * F.col("tokens")))
    placed = blocks.alias("b").join(weighted.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source"))).select(
        "s.*", F.col("b.tokens").alias("block_tokens"),
        _place(F.col("s.source"), F.col("full_epochs"), F.col("b.block")).alias("place"))
    running = placed.withColumn("before", F.expr(
        "coalesce(sum(block_tokens) over (partition by source order by place"
        " rows between unbounded preceding and 1 preceding), 0)"))
    open_block = F.col("before") <= F.col("left_tokens")
    last = F.max(F.when(open_block, F.struct("place", "before", "block_tokens")))
    return (running.groupBy("source", "tokens", "weight", "use", "full_epochs", "left_tokens").agg(last.alias("last"))
            .select("source", "tokens", "weight", "use", "full_epochs", F.col("last.place").alias("last_place"),
                    F.least(F.lit(1.0), (F.col("left_tokens") - F.col("last.before"))
                            / F.greatest("last.block_tokens", F.lit(1))).alias("last_share")))


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents as often as the plan uses them, with ``mix_epoch`` and ``mix_position``.

    Reading by ``mix_position``, from 0 to 1, meets all sources at their weights throughout.
    Input columns of these two names are replaced.
    """
    within = F.pmod(F.xxhash64("d.doc_id", F.lit(4)), F.lit(1 << 20)) / float(1 << 20)
    joined = (docs.drop("mix_epoch", "mix_position").alias("d")
              .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
              .select("d.*", F.struct("p.*").alias("_plan"), _block(F.col("d.doc_id")).alias("_block"),
                      within.alias("_within"),
                      F.explode(F.sequence(F.lit(0), F.col("p.full_epochs"))).alias("mix_epoch")))
    placed = joined.withColumn("_place", _place(F.col("_plan.source"), F.col("mix_epoch"), F.col("_block")))
    used = ((F.col("mix_epoch") < F.col("_plan.full_epochs")) | (F.col("_place") < F.col("_plan.last_place"))
            | ((F.col("_place") == F.col("_plan.last_place")) & (F.col("_within") < F.col("_plan.last_share"))))
    position = (F.col("mix_epoch") + (F.col("_place") + F.col("_within")) / BLOCKS) / F.col("_plan.use")
    return (placed.where(used).withColumn("mix_position", F.least(position, F.lit(1.0)))
            .drop("_plan", "_block", "_within", "_place"))
