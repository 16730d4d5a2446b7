"""Quality rules with per-stratum cutoffs, calibrated to bound the false-rejection rate.

Each rule divides a text statistic by its standard threshold (most are from Rae et al., "Scaling
Language Models", 2021), and a document's *risk* is the maximum of these ratios. Each stratum's risk
cutoff is then calibrated on a labelled holdout set, following Angelopoulos et al., "Learn then
Test", 2021: every cutoff in a fixed grid gets an exact binomial test of its false-rejection rate.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from orderloom.llm.frames import (
    quoted_col,
    fingerprint,
    let,
    join_summary,
    pack_row,
    unpack_row,
)
from orderloom.llm.words import has_word, split_words
from orderloom.operators.columns import compute_once, alias_columns
from orderloom.operators.joins import lookup, build_prefilter
from orderloom.session import checkpointed

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

# SQL expressions over the text statistics. Each is 1 at its standard threshold; higher is worse.
RULES = {
    "symbols": "n_symbols / n_words / 0.1",
    "long_words": "word_chars / n_words / 10",
    "short_words": "3 * n_words / word_chars",
    "repeated_lines": "n_dup_lines / n_lines / 0.3",
    "repeated_words": "n_repeat_words / n_words / 0.3",
    "capitals": "n_capitals / word_chars / 0.25",
}
# Log-spaced grid with eight cutoffs per doubling, from 0.25x to 16x the standard thresholds.
CUTOFF_GRID = tuple(2 ** (step / 8) for step in range(-16, 33))

_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


def with_text_statistics(df: DataFrame, text: Column) -> DataFrame:
    """Add statistics columns computed over the full text; all are 0 for null or empty text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines containing a word,
    and ``n_dup_lines`` how many of those duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any word trigram that occurs more than once in the text.
    """
    stats_df = compute_once(
        pack_row(df, text=text), counts=_compute_text_statistics(col("text"))
    )
    return unpack_row(stats_df, {name: f"counts.{name}" for name in _STATISTIC_COLUMNS})


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, str] = RULES,
    grid: Sequence[float] = CUTOFF_GRID,
    counted: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
) -> DataFrame:
    """Calibrate each stratum's ``cutoff`` on documents that ``labels`` marks good (1) or bad (0).

    With probability ``confidence``, simultaneously across all strata, the cutoffs reject at most
    ``max_false_rejection`` of the good texts that pass the base rules. The significance level is
    split evenly across strata (Bonferroni). Within a stratum, cutoffs are tested from most lenient
    to strictest, stopping at the first failure (fixed-sequence testing). The certified cutoff with
    the fewest holdout errors is selected, taking the median on ties, so good texts are not rejected
    just because the bound would allow it.

    Returns one row per ``stratum``, including null, with the holdout counts and the exact
    ``false_rejection_bound``. Strata with too few good texts to certify any cutoff are omitted.
    Null ids and labels are ignored. Duplicate texts count once, as good if any label is good.

    Set ``counted`` if ``docs`` already has the :func:`with_text_statistics` columns. ``text_col``
    is then only used for deduplication and may contain a digest.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection has to lie in (0, 1) and confidence in (0.5, 1)"
        )
    doc_labels = checkpointed(
        labels.select(
            quoted_col(id_col).alias("id"),
            quoted_col(label_col).cast("boolean").alias("good"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("good").alias("good"))
    )
    fields = {
        "id": quoted_col(id_col),
        "stratum": quoted_col(stratum_col),
        "text": quoted_col(text_col),
    }
    texts = build_prefilter(doc_labels, ["id"])(
        docs.select(*alias_columns(fields), *(_STATISTIC_COLUMNS if counted else ()))
    )
    scored = _score_rules(
        texts if counted else with_text_statistics(texts, col("text")), rules
    )
    passing = scored.filter("NOT base_failed").select(
        "id", "stratum", "risk", fingerprint(col("text")).alias("content")
    )
    holdout = (
        lookup(passing, doc_labels, ["id"], "inner")
        .groupBy("stratum", "content", "risk")
        .agg(F.max("good").alias("good"))
    )
    cutoff_stats = checkpointed(
        holdout.withColumn(
            "cutoff", explode(lit(sorted({float(cutoff) for cutoff in grid})))
        )
        .groupBy("stratum", "cutoff")
        .agg(
            expr("count_if(good) AS n_good"),
            expr("count_if(good AND risk > cutoff) AS good_rejected"),
            expr("count_if(NOT good) AS n_bad"),
            expr("count_if(NOT good AND risk <= cutoff) AS bad_kept"),
        )
    )
    alpha = (1 - confidence) / max(1, cutoff_stats.select("stratum").distinct().count())
    bound = clopper_pearson_upper_bound(col("good_rejected"), col("n_good"), alpha)
    selected = _select_best_certified_cutoff(cutoff_stats, max_false_rejection, alpha)
    return checkpointed(
        selected.select(*cutoff_stats.columns, bound.alias("false_rejection_bound"))
    )


def apply_quality_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    *,
    rules: Mapping[str, str] = RULES,
    counted: bool = False,
    text_col: str = "text",
    stratum_col: str = "lang",
) -> DataFrame:
    """Evaluate each row independently against the base rules and :func:`calibrate_cutoffs` output.

    Adds the :func:`with_text_statistics` columns; ``base_failed``, true if the text is null, has
    fewer than 50 words or repeats more than half of them; ``risk`` and ``worst_rule`` for all other
    rows; the stratum's ``cutoff``; and ``kept``. Rows whose risk equals the cutoff are kept. Strata
    without a cutoff use only the base rules, since nothing stricter could be guaranteed.
    Set ``counted`` if ``docs`` already has the statistics columns; no text column is needed then.
    """
    packed = pack_row(
        docs if counted else with_text_statistics(docs, quoted_col(text_col)),
        group=struct(quoted_col(stratum_col).alias("stratum")),
        **{name: col(name) for name in _STATISTIC_COLUMNS},
    )
    stratum_cutoffs = cutoffs.select(struct("stratum").alias("group"), "cutoff")
    scored = join_summary(_score_rules(packed, rules), stratum_cutoffs, ["group"])
    output_cols = ["base_failed", "kept", "risk", "worst_rule", "cutoff"]
    is_kept = expr("NOT base_failed AND coalesce(risk <= cutoff, true)")
    return unpack_row(
        scored.withColumn("kept", is_kept), {name: name for name in output_cols}
    )


def _score_rules(counted: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    ratios = [
        struct(
            expr(ratio_sql).cast("double").alias("risk"), lit(name).alias("worst_rule")
        )
        for name, ratio_sql in rules.items()
    ]
    return (
        counted.withColumn("base_failed", expr(failed_sql))
        .withColumn("worst", when(~col("base_failed"), array_max(array(*ratios))))
        .select("*", "worst.*")
    )


def _compute_text_statistics(text: Column) -> Column:
    text = coalesce(text, lit(""))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *alias_columns(
                {name: value.cast("bigint") for name, value in stats.items()}
            )
        )

    non_blank_lines = F.filter(split(text, "\n"), has_word)
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Candidates are found cheaply by sorting longs
    that pack a 32-bit hash with the position, then verified by text to rule out hash collisions.
    """

    def to_trigram(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        text = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(text.alias("text"), start.alias("start"))

    packed_keys = transform(
        sequence(lit(0), size(words) - 3),
        lambda i: shiftleft(
            xxhash64(words[i], words[i + 1], words[i + 2]), 32
        ).bitwiseOR(i),
    )
    candidates = transform(
        _filter_duplicates_by_prefix(packed_keys, lambda key: shiftright(key, 32)),
        to_trigram,
    )
    starts = _filter_duplicates_by_prefix(candidates, lambda trigram: trigram["text"])[
        "start"
    ]
    return size(
        array_distinct(flatten(transform(starts, lambda i: sequence(i, i + 2))))
    )


def _filter_duplicates_by_prefix(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Keep items that share a prefix with another. The prefix must be the leading sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (get_prefix(item) == get_prefix(get(sorted_items, i - 1)))
            | (get_prefix(item) == get_prefix(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), keep_adjacent_duplicates)


def _select_best_certified_cutoff(
    cutoff_stats: DataFrame, max_rate: float, alpha: float
) -> DataFrame:
    # At or above the expected count the p-value is at least 0.5, so skip the expensive CDF sum.
    p_value = when(
        col("good_rejected") < max_rate * col("n_good"),
        binomial_cdf(col("good_rejected"), col("n_good"), lit(max_rate)),
    ).otherwise(1.0)
    stratum_window = Window.partitionBy("stratum")
    cutoff_desc_window = stratum_window.orderBy(desc("cutoff"))
    n_errors = col("good_rejected") + col("bad_kept")
    median_rank = ceil(count("*").over(stratum_window) / 2)
    return (
        cutoff_stats.withColumn(
            "certified", F.max(p_value).over(cutoff_desc_window) <= alpha
        )
        .filter("certified")
        .withColumn("best", n_errors == F.min(n_errors).over(stratum_window))
        .filter("best")
        .withColumn("chosen", row_number().over(cutoff_desc_window) == median_rank)
        .filter("chosen")
    )
