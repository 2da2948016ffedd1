"""Mixing text sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 and 1. At 1
the mix is the corpus as it is, at 0 every source weighs the same. Bisection finds
the lowest exponent that keeps repetition within a limit, or the one that meets a
target entropy. The weights become token budgets, and each budget is spent in
passes over the source. A pass takes the source's blocks in an order of its own,
and the last one ends at the block that exhausts the budget.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunis.plans.session import require_checkpoint_dir

#: Blocks into which a source is dealt; budgets are met to within half a block.
BLOCKS = 1024
_STEPS = 30


def word_count(column: str) -> F.Column:
    """Words parted by ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\t-\r ]+")), F.lit(0)).cast("long")


def _bisect(fits, low: float = 0.0, high: float = 1.0) -> float:
    """The least exponent that fits, if every higher one does too."""
    if fits(low):
        return low
    for _ in range(_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def exponent_for_repeats(shares: DataFrame, most: float) -> float:
    """Least exponent at which no source is repeated more than ``most`` times as often as another."""
    least, largest = shares.agg(F.min("share"), F.max("share")).first()
    if least is None:
        return 1.0
    return _bisect(lambda a: (largest / least) ** (1 - a) <= most)


def exponent_for_entropy(shares: DataFrame, target: float) -> float:
    """Exponent at which the weights have an entropy of ``target`` nats, or the nearest there is."""

    def entropy(a: float) -> float:
        power = F.pow("share", F.lit(a))
        total, logs = shares.agg(F.sum(power), F.sum(power * F.log("share"))).first()
        return math.log(total) - a * logs / total if total else 0.0

    return _bisect(lambda a: entropy(a) <= target)


def source_weights(sized: DataFrame, *, most_repeats: float, entropy: float | None, tokens: int | None) -> DataFrame:
    """Weight and number of passes of each source: (source, tokens, weight, passes).

    Without a budget of ``tokens``, the least repeated source is passed exactly once,
    so that no document is left out. Sources without tokens are passed once.
    """
    require_checkpoint_dir(sized.sparkSession)
    totals = sized.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint(eager=True)
    filled = totals.where("tokens > 0")
    total = filled.agg(F.sum("tokens")).first()[0] or 1
    shares = filled.select((F.col("tokens") / total).alias("share"))
    exponent = exponent_for_repeats(shares, most_repeats) if entropy is None else exponent_for_entropy(shares, entropy)
    power = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / total, F.lit(exponent))).otherwise(0.0)
    scale, most = filled.agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    budget = float(tokens) if tokens is not None else (most or 0.0) * (scale or 0.0)
    return totals.withColumn("weight", power / F.lit(scale or 1.0)).withColumn(
        "passes", F.when(F.col("tokens") > 0, F.col("weight") * budget / F.col("tokens")).otherwise(1.0)
    )


def mix_sources(
    documents: DataFrame,
    *,
    most_repeats: float = 1.5,
    entropy: float | None = None,
    tokens: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """The documents as often as the mix takes them, with the pass and block they come in.

    ``documents`` has ``doc_id``, ``source`` and ``text``. All its columns are
    returned, then ``mix_pass`` (from 1) and ``mix_block`` (the block's place in the
    pass, from 0); columns that already have these names are replaced. Reading a
    source by ``mix_pass`` and ``mix_block`` gives its schedule.

    A null source is a source of its own. Null and empty texts have no tokens and
    come along with their block. Rows that repeat are taken each for itself.
    """
    packed = documents.drop("mix_pass", "mix_block")
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int")
    sized = packed.select("source", block.alias("block"), word_count("text").alias("tokens"))
    blocks = sized.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")).checkpoint(eager=True)
    weights = source_weights(blocks, most_repeats=most_repeats, entropy=entropy, tokens=tokens)

    goals = weights.select(F.col("source").alias("of"), F.col("tokens").alias("whole"), "passes")
    passes = F.sequence(F.lit(1), F.greatest(F.ceil(F.round("passes", 9)), F.lit(1)).cast("int"))
    drawn = (
        blocks.join(goals, F.col("source").eqNullSafe(F.col("of")))
        .select("source", "block", "tokens", "whole", "passes", F.explode(passes).alias("mix_pass"))
        .withColumn("drawn", F.xxhash64(F.lit(seed), "mix_pass", "source", "block"))
    )
    turn = "OVER (PARTITION BY source, mix_pass ORDER BY drawn, block)"  # at most BLOCKS rows each
    schedule = (
        drawn.selectExpr(
            "source AS of", "block AS dealt", "mix_pass", f"CAST(ROW_NUMBER() {turn} - 1 AS INT) AS mix_block",
            f"(mix_pass - 1) * whole + SUM(tokens) {turn} - tokens / 2 AS spent", "passes * whole AS budget", "whole",
        )
        # Without a budget of tokens every source is passed at least once, however its passes are rounded.
        .where(F.expr("whole = 0 OR spent <= budget") | (F.lit(tokens is None) & (F.col("mix_pass") == 1)))
        .select("of", "dealt", "mix_pass", "mix_block")
    )
    return packed.join(
        schedule, packed["source"].eqNullSafe(schedule["of"]) & (block == schedule["dealt"])
    ).select(*(packed[x] for x in packed.columns), schedule["mix_pass"], schedule["mix_block"])
