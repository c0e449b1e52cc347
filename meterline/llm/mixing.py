"""Mixing corpus sources to target weights by temperature.

Source weights are token shares raised to a common exponent: 1 keeps the natural mix, 0 gives every source
the same weight. The exponent is found by bisection, and the weights are then realised as passes over the
sources: whole passes first, then a last one over a random part that uses up the source's token budget.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.shared import free_name, words_of
from meterline.sources.tables import stored

CELLS = 1 << 16


@dataclass(frozen=True)
class Mixture:
    exponent: float
    weights: dict


def temper(tokens: dict, exponent: float) -> dict:
    """Normalised weights of sources with the given token counts."""
    powers = {k: math.exp(exponent * math.log(v)) for k, v in tokens.items() if v > 0}
    return {k: v / sum(powers.values()) for k, v in powers.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log2(w) for w in weights.values() if w)


def find_mixture(tokens: dict, budget: float, max_passes: float = 4.0, target_entropy: float | None = None) -> Mixture:
    """The flattest mixture that repeats no source more than ``max_passes`` times and whose entropy in
    bits is at most ``target_entropy``.

    A budget over ``max_passes`` times all tokens cannot be met and raises ``ValueError``.
    """
    total = sum(tokens.values())
    if budget > max_passes * total:
        raise ValueError(f"{budget} tokens need more than {max_passes} passes over {total}")

    def allowed(exponent: float) -> bool:
        weights = temper(tokens, exponent)
        passes = max((w * budget / tokens[k] for k, w in weights.items()), default=0)
        return passes <= max_passes and (target_entropy is None or entropy(weights) <= target_entropy)

    low, high = 0.0, 1.0
    if allowed(low) or not total:
        return Mixture(low, temper(tokens, low))
    while target_entropy is not None and not allowed(high) and high < 64:
        high *= 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if allowed(middle) else (middle, high)
    return Mixture(high, temper(tokens, high))


def mix_sources(docs: DataFrame, budget_ratio: float = 1.0, max_passes: float = 4.0,
                target_entropy: float | None = None, block_tokens: int = 1_000_000, seed: int = 0) -> DataFrame:
    """Draw documents so that each source (null is one too) gets its tempered share of the token budget.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. The budget is ``budget_ratio`` times all tokens,
    counted as words. Every row comes back once per pass that includes it, with all its columns and
    ``pass`` (from 0), ``block`` and ``place``: blocks of about ``block_tokens`` tokens hold every source in
    proportion, and ``place`` orders a block at random. Rows without a word belong to the first pass of a
    source that has any. Equal rows are drawn together. One row per source comes to the driver. An empty table
    stays empty. Input columns come back unchanged: where one is called like a result, the result's name gets an
    underscore.
    """
    spark = docs.sparkSession
    draw = F.xxhash64("doc_id", "text", F.lit(seed))
    cell = F.pmod(draw, F.lit(CELLS))
    site = F.struct("source").alias("site")
    cells = stored(docs.groupBy(site, cell.alias("cell")).agg(F.sum(F.size(words_of(F.col("text")))).alias("tokens")),
                   "source-cells")
    tokens = {row["site"]["source"]: row["tokens"] for row in cells.groupBy("site").agg(F.sum("tokens").alias("tokens")).collect()}
    budget = budget_ratio * sum(tokens.values())
    weights = find_mixture(tokens, budget, max_passes, target_entropy).weights
    quotas = [((source,), *_passes(weights.get(source, 0) * budget, count)) for source, count in tokens.items()]
    quotas = spark.createDataFrame(quotas, f"site struct<source:{docs.schema['source'].dataType.simpleString()}>, "
                                           "passes int, rest double")
    cut = _last_draws(docs.select(site, cell.alias("cell"), draw.alias("draw"), "text"), cells, quotas)
    blocks = max(1, math.ceil(budget / block_tokens))
    drawn = docs.select(F.struct("*").alias("doc"), site, cell.alias("cell"), draw.alias("draw"))
    drawn = drawn.join(F.broadcast(cut), "site")  # one row per source
    extra = (F.col("cell") < F.col("last_cell")) | ((F.col("cell") == F.col("last_cell")) & (F.col("draw") <= F.col("last_draw")))
    times = F.col("passes") + F.coalesce(extra, F.lit(False)).cast("int")
    drawn = drawn.where(times > 0).withColumn("pass", F.explode(F.sequence(F.lit(0), times - 1)))
    place = F.xxhash64("draw", "pass")
    added = {"pass": F.col("pass"), "block": F.pmod(place, F.lit(blocks)), "place": place}
    return drawn.select("doc.*", *(column.alias(free_name(name, docs.columns)) for name, column in added.items()))


def _passes(quota: float, tokens: int) -> tuple[int, float]:
    """Whole passes over a source, and the tokens that are then left to draw."""
    if not tokens:
        return 1, 0.0
    whole = int(quota / tokens + 1e-9)
    return whole, max(0.0, quota - whole * tokens)


def _last_draws(docs: DataFrame, cells: DataFrame, quotas: DataFrame) -> DataFrame:
    """``quotas`` with the last cell, and the last draw in it, of each source's partial pass.

    Running sums go over at most ``CELLS`` cells per source and then over the rows of one cell.
    """
    running = F.sum("tokens").over(Window.partitionBy("site").orderBy("cell"))
    ends = (
        cells.withColumn("before", running - F.col("tokens")).join(quotas, "site").where("before < rest")
        .groupBy("site").agg(F.max(F.struct("cell", "before")).alias("last"), F.first("rest").alias("rest"))
        .select("site", F.col("last.cell").alias("cell"), "last.before", "rest")
    )
    rows = docs.join(F.broadcast(ends), ["site", "cell"]).groupBy("site", "cell", "before", "rest", "draw").agg(
        F.sum(F.size(words_of(F.col("text")))).alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy("site").orderBy("draw"))
    last = rows.withColumn("upto", upto).where("before + upto <= rest").groupBy("site").agg(F.max("draw").alias("last_draw"))
    ends = ends.select("site", F.col("cell").alias("last_cell")).join(last, "site", "left")
    return quotas.join(ends, "site", "left")
