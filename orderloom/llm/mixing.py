"""Mixing sources by temperature: weights that flatten their shares, drawn as block permutations.

A source's weight is its share of all tokens raised to an exponent, and normalised. At 1 the mix is
the corpus as it is; at 0 all sources weigh the same.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)

from orderloom.llm.frames import quoted_col, join_summary, pack_row, row_key, unpack_row
from orderloom.llm.words import split_words
from orderloom.operators.columns import compute_once
from orderloom.operators.joins import lookup
from orderloom.session import checkpointed

# Without a target, the entropy goes this part of the way from the corpus's own to the greatest.
DEFAULT_FLATTENING = 0.75
# One job tries all exponents that the next six halvings could ask for.
_BISECTION_STEPS_PER_JOB = 6
_BISECTION_JOBS = 4
_TOLERANCE = 1e-12


def temperature_weights(
    sources: DataFrame,
    *,
    token_budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to a row per source with its positive ``tokens``.

    The exponent is bisected between 0 and 1 until the weights have ``target_entropy``, in bits, or
    until the smallest source would be read more than ``max_epochs`` times, whichever is nearer to
    1. A corpus that exceeds the target as it is keeps its shares. ``token_budget`` defaults to the
    corpus's size; one that ``max_epochs`` can't fill is refused.
    """
    sources = checkpointed(sources)
    count, total = sources.agg(F.count("*"), coalesce(F.sum("tokens"), lit(0))).first()
    budget = total if token_budget is None else token_budget
    exponent = scale = 1.0
    if count:
        if not 0 <= budget <= max_epochs * total:
            raise ValueError(
                f"{max_epochs} epochs of {total} tokens can't make {budget} tokens"
            )
        chosen = _bisect_exponent(sources, count, budget, target_entropy, max_epochs)
        exponent, scale = chosen.exponent, chosen.scale
    weight = F.pow("tokens", exponent) / scale
    return sources.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": floor(weight * budget + 0.5),
        }
    )


def mix_sources(
    docs: DataFrame,
    *,
    token_budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    seed: int = 0,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Draw documents so that each source fills its budget under :func:`temperature_weights`.

    A source of ``n`` documents is hashed into ``sqrt(n)`` blocks, so no task orders more than about
    that many rows. Each epoch reads the blocks in a new order, and reading stops at the document
    that brings the source nearest to its budget. Thus no document is drawn twice before all others
    of its source were drawn once.

    Returns a row of ``docs`` per draw, with ``n_tokens``, ``source_weight``, ``epoch`` (from 0) and
    ``mix_position``, between 0 and 1: in that order, every stretch of the mix has the target
    weights. ``tokens`` defaults to the number of words. Documents without tokens, such as null
    texts, are never drawn, and null is a source of its own. Rows equal in id, source, text and
    tokens are drawn together.
    """
    text = quoted_col(text_col)
    source = quoted_col(source_col)
    key = row_key(
        quoted_col(id_col), source, text, *([] if tokens is None else [tokens])
    )
    size = F.size(split_words(text)) if tokens is None else tokens
    sized = docs.select(
        key.alias("key"),
        struct(source.alias("name")).alias("source"),
        size.alias("size"),
    )
    items = checkpointed(
        compute_once(sized, n_tokens=col("size").cast("bigint"))
        .filter("n_tokens > 0")
        .groupBy("key", "source", "n_tokens")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    weights = temperature_weights(
        items.groupBy("source").agg(
            expr("sum(tokens) AS tokens"), expr("count(*) AS items")
        ),
        token_budget=token_budget,
        target_entropy=target_entropy,
        max_epochs=max_epochs,
    )
    drawn = lookup(
        pack_row(docs, key=key),
        _sample_documents(items, weights, seed),
        ["key"],
        "inner",
    )
    reported = ["n_tokens", "source_weight", "epoch", "mix_position"]
    return unpack_row(drawn, {name: name for name in reported})


def _bisect_exponent(
    sources: DataFrame, count: int, budget: int, target: float | None, max_epochs: float
) -> Row:
    """Find the lowest exponent that is neither too even nor too repetitive; both grow towards 0."""
    low, high, parts = 0.0, 1.0, 2**_BISECTION_STEPS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        trials = _evaluate_exponents(
            sources, [low + (high - low) * n / parts for n in range(parts + 1)]
        )
        if target is None:
            natural = trials[-1].entropy
            target = natural + DEFAULT_FLATTENING * (math.log2(count) - natural)
        allowed = (
            n
            for n, trial in enumerate(trials)
            if trial.entropy <= target + _TOLERANCE
            and trial.top_rate * budget <= max_epochs
        )
        first = next(allowed, parts)
        if first == 0:
            break
        low, high = trials[first - 1].exponent, trials[first].exponent
    return trials[first]


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """Per exponent: the normaliser, the entropy and the highest weight of any single token."""
    return sorted(
        sources.select("tokens", explode(lit(exponents)).alias("exponent"))
        .withColumn("raised", F.pow("tokens", "exponent"))
        .groupBy("exponent")
        .agg(
            expr("sum(raised) AS scale"),
            expr(
                "log2(sum(raised)) - sum(raised * log2(raised)) / sum(raised) AS entropy"
            ),
            expr("max(raised / tokens) / sum(raised) AS top_rate"),
        )
        .collect()
    )


def _sample_documents(items: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    def tokens_before(window: WindowSpec) -> Column:
        return F.sum("tokens").over(window) - col("tokens")

    plans = weights.selectExpr(
        "source",
        "weight AS source_weight",
        "budget",
        "ceil(sqrt(items)) AS blocks",
        "(budget + tokens - 1) div tokens AS epochs",
    )
    blocked = (
        join_summary(items, plans, ["source"])
        .filter("budget > 0")
        .withColumn("lot", xxhash64(lit(seed), "key"))
        .withColumn("block", pmod("lot", "blocks"))
    )
    permuted = Window.partitionBy("source").orderBy(
        "epoch", xxhash64(lit(seed), "source", "epoch", "block"), "block"
    )
    readings = (
        blocked.groupBy("source", "block", "epochs")
        .agg(F.sum("tokens").alias("tokens"))
        .selectExpr("*", "explode(sequence(0, int(epochs) - 1)) AS epoch")
        .select(
            "source", "block", "epoch", tokens_before(permuted).alias("block_start")
        )
    )
    within_block = Window.partitionBy("source", "block").orderBy("lot", "key")
    return (
        blocked.withColumn("start", tokens_before(within_block))
        .join(readings, ["source", "block"])
        .withColumn("mix_position", expr("(block_start + start + tokens / 2) / budget"))
        .filter("mix_position < 1")
        .select("key", "n_tokens", "source_weight", "epoch", "mix_position")
    )
