"""Suggest canonical statuses for unmapped raw statuses.

Two signals are combined. *Spelling*: a typo or a longer phrase shares character trigrams with a
known status word. *Context*: a new raw status appears between the same statuses in order histories
as its known synonyms. Histories are first aggregated to counts per raw status, so later steps
scale with the vocabulary rather than the log.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
)

from orderloom.functions.statuses import BUILT_IN_STATUSES, StatusMapping
from orderloom.functions.text import folded, map_literal_values
from orderloom.operators.joins import lookup
from orderloom.operators.sequences import collapse_runs
from orderloom.operators.status_words import (
    build_alias_catalog,
    apply_aliases,
    extract_raw_statuses,
)
from orderloom.rules import CANONICAL_STATUSES
from orderloom.session import checkpointed

# Log-odds added by an exact spelling match, large enough to outweigh any context score.
_SPELLING_WEIGHT = 10.0
# Similarity below this threshold is treated as chance overlap.
_BASELINE_SIMILARITY = 0.3
# Pseudocount that smooths every status and raw status toward the overall average.
_PRIOR_PSEUDOCOUNT = 10
_NEGATION_PATTERN = r"\A(no|not|sin)[ _]"
_RAW_STATUS_KEY = ["marketplace", "raw_status"]


def suggest_aliases(
    snapshots: DataFrame, aliases: DataFrame, mapping: StatusMapping = BUILT_IN_STATUSES
) -> DataFrame:
    """Return the most likely status for each raw status not in ``aliases`` or ``mapping``.

    ``confidence`` is the suggestion's score normalized over all nine statuses. For manual review,
    ``closest_word`` and ``spelling_similarity`` describe the matching known word, if any, and
    ``context_status`` is the prediction from order histories alone.
    """
    context_counts = checkpointed(_count_adjacent_statuses(snapshots, aliases, mapping))
    context_scores = _compute_context_scores(context_counts)
    unmapped_df = (
        context_counts.filter("status IS NULL").select("raw_status").distinct()
    )
    spelling_scores = _compute_spelling_scores(
        unmapped_df, _collect_known_words(aliases, mapping)
    )

    scaled_similarity = (col("similarity") - _BASELINE_SIMILARITY) / (
        1 - _BASELINE_SIMILARITY
    )
    evidence = exp(
        col("context") + _SPELLING_WEIGHT * coalesce(scaled_similarity, lit(0.0))
    )
    # Break ties in favour of the earliest status, matching the feed's default.
    tiebreaker = -array_position(lit(list(CANONICAL_STATUSES)), col("candidate"))
    ranking_key = struct(
        "evidence", tiebreaker, "candidate", "known_word", "similarity"
    )
    return (
        context_scores.join(spelling_scores, ["raw_status", "candidate"], "left")
        .withColumn("evidence", evidence)
        .groupBy(*_RAW_STATUS_KEY, "occurrences")
        .agg(
            F.max(ranking_key).alias("best"),
            F.max(struct("context", "candidate")).alias("by_context"),
            F.sum("evidence").alias("all_evidence"),
        )
        .selectExpr(
            *_RAW_STATUS_KEY,
            "occurrences",
            "best.candidate AS suggested_status",
            "round(best.evidence / all_evidence, 4) AS confidence",
            "best.known_word AS closest_word",
            "round(best.similarity, 4) AS spelling_similarity",
            "IF(by_context.context > 0, by_context.candidate, NULL) AS context_status",
        )
    )


def _count_adjacent_statuses(
    snapshots: DataFrame, aliases: DataFrame, mapping: StatusMapping
) -> DataFrame:
    """Count the statuses immediately before and after each raw status on the same item."""
    item_key = ["marketplace", "marketplace_order_id", "item_no"]
    observations = checkpointed(
        extract_raw_statuses(snapshots, keep=["marketplace_order_id", "processed_at"])
        .withColumnRenamed("position", "item_no")
        .groupBy(*item_key, "processed_at", folded("raw_status").alias("raw_status"))
        .agg(F.count("*").alias("occurrences"))
        .filter("raw_status NOT IN ('', 'null')")
    )
    totals = observations.groupBy(_RAW_STATUS_KEY).agg(
        F.sum("occurrences").alias("occurrences")
    )
    vocabulary = checkpointed(apply_aliases(totals, aliases, mapping)).selectExpr(
        *_RAW_STATUS_KEY,
        "occurrences",
        "IF(source = 'default', NULL, status) AS status",
    )
    histories = observations.dropna(subset=["marketplace_order_id", "processed_at"])
    neighbours = (
        collapse_runs(histories, item_key, ["processed_at", "raw_status"], "raw_status")
        .selectExpr(
            *_RAW_STATUS_KEY,
            "stack(2, 'after', previous.raw_status, 'before', following.raw_status)"
            " AS (side, other)",
        )
        .groupBy(*_RAW_STATUS_KEY, "side", "other")
        .count()
    )
    status_lookup = vocabulary.selectExpr(
        "marketplace", "raw_status AS other", "status AS other_status"
    )
    feature = expr(
        "side || ' ' || IF(other IS NULL, 'nothing', coalesce(other_status, 'unknown'))"
    )
    feature_counts = (
        lookup(neighbours, status_lookup, ["marketplace", "other"])
        .groupBy(*_RAW_STATUS_KEY, feature.alias("cue"))
        .agg(F.sum("count").alias("sightings"))
    )
    return vocabulary.join(feature_counts, _RAW_STATUS_KEY, "left")


def _compute_context_scores(context_counts: DataFrame) -> DataFrame:
    """Score candidates for each unmapped raw status by smoothed mean log-likelihood ratio."""
    # Safe to collect: at most 9 statuses x 22 context features.
    mapped_counts = (
        context_counts.dropna(subset=["status", "cue"])
        .groupBy("status", "cue")
        .sum("sightings")
    )
    weights = _build_log_ratio_exprs(
        Counter(
            {(status, feature): n for status, feature, n in mapped_counts.collect()}
        )
    )
    weight = map_literal_values(concat_ws(" ", "candidate", "cue"), weights).cast(
        "decimal(12, 6)"
    )
    feature_count = col("sightings")
    context_score = F.sum(feature_count * weight).cast("double") / (
        F.sum(feature_count) / 2 + _PRIOR_PSEUDOCOUNT
    )
    return (
        context_counts.filter("status IS NULL")
        .withColumn("candidate", explode(lit(list(CANONICAL_STATUSES))))
        .groupBy(*_RAW_STATUS_KEY, "occurrences", "candidate")
        .agg(coalesce(context_score, lit(0.0)).alias("context"))
    )


def _build_log_ratio_exprs(counts: Counter[tuple[str, str]]) -> dict[str, str]:
    status_totals = Counter()
    feature_totals = Counter()
    for (status, feature), count in counts.items():
        status_totals[status] += count
        feature_totals[feature] += count
    log_ratios = {}
    for status in CANONICAL_STATUSES:
        for feature, count in feature_totals.items():
            marginal_prob = count / counts.total()
            conditional_prob = (
                counts[status, feature] + _PRIOR_PSEUDOCOUNT * marginal_prob
            ) / (status_totals[status] + _PRIOR_PSEUDOCOUNT)
            # Statuses can be skipped or reordered, so bound the ratio to never rule one out.
            log_ratios[f"{status} {feature}"] = (
                f"{math.log(0.1 + 0.9 * conditional_prob / marginal_prob):.6f}"
            )
    return log_ratios


def _collect_known_words(aliases: DataFrame, mapping: StatusMapping) -> DataFrame:
    built_in_pairs = [[word, status] for _, word, status in mapping.entries]
    built_in_pairs += [[status, status] for status in CANONICAL_STATUSES]
    return (
        aliases.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(built_in_pairs)).alias("entry"))
        .selectExpr("entry[0] AS known_word", "entry[1] AS candidate")
        .union(build_alias_catalog(aliases).select("raw_status", "status").dropna())
        .distinct()
    )


def _compute_spelling_scores(unmapped_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Find the closest known word per raw status and candidate, by trigram Dice coefficient."""

    def explode_trigrams(df: DataFrame, word_col: str) -> DataFrame:
        return df.withColumn("triples", _char_trigrams(col(word_col))).select(
            *df.columns,
            array_size("triples").alias(f"{word_col}_size"),
            # Negation is part of the join key so that "no entregada" doesn't match "entregada".
            col(word_col).rlike(_NEGATION_PATTERN).alias("is_negated"),
            explode("triples").alias("triple"),
        )

    known_trigrams = explode_trigrams(known_df, "known_word")
    matches = lookup(
        explode_trigrams(unmapped_df, "raw_status"),
        known_trigrams,
        ["triple", "is_negated"],
        "inner",
    )
    return (
        matches.groupBy("raw_status", "candidate", "known_word")
        .agg(
            expr("2 * count(*) / max(raw_status_size + known_word_size) AS similarity")
        )
        .filter(col("similarity") > _BASELINE_SIMILARITY)
        .groupBy("raw_status", "candidate")
        .agg(F.max(struct("similarity", "known_word")).alias("closest"))
        .select("raw_status", "candidate", "closest.*")
    )


def _char_trigrams(word: Column) -> Column:
    normalized = regexp_replace(translate(word, "áéíóúüñ_", "aeiouun "), r"\p{M}", "")
    padded = concat(lit(" "), normalized, lit(" "))
    return array_distinct(regexp_extract_all(padded, lit("(?s)(?=(...))")))
