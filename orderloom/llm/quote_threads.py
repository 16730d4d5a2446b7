"""Reconstruct training conversations from email and forum messages that quote each other.

Reply links are inferred from quotes alone. Quoted passages are normalised, hashed and joined to
earlier messages that contain them as unquoted text. Messages are parsed map-side, so quoted text is
never shuffled, and the unquoted text is joined back only after threading is complete.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    format_string,
    inline,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from orderloom.llm.frames import quoted_col, fingerprint, let
from orderloom.operators.columns import compute_once, alias_columns
from orderloom.operators.joins import lookup
from orderloom.operators.sequences import add_sequence_columns
from orderloom.session import checkpointed, new_work_dir, write_scratch_table

TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"
UNKNOWN_ROLE = "unknown"
# A line like "On Monday, Ana wrote:" that introduces a quote.
_ATTRIBUTION_PATTERN = r"(?md)^[ \t>]*+[^\n]{0,200} wrote:[ \t\r]*+\n(?=[ \t\r\n]*+>)"
_QUOTE_PREFIX_PATTERN = r"\A[ \t>]*> ?"
# Any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"(?U)\s(?:\s+|(?<! ))"


def thread_messages(
    messages: DataFrame,
    *,
    min_excerpt_chars: int = 20,
    id_col: str = "message_id",
    order_col: str = "sent_at",
    role_col: str = "role",
    text_col: str = "text",
    scope_col: str | None = None,
) -> DataFrame:
    """Link each message to the message it quotes and group the reply chains into conversations.

    A line's quote level is its number of leading ``>`` characters. The text at each level is
    matched, ignoring case and line wrapping, both in full and by paragraphs and lines of at least
    ``min_excerpt_chars``. A passage's source is the latest earlier message that contains it
    unquoted, within the same ``scope_col`` if given. The parent is the source of the longest
    passage at the shallowest matching level. Nested quotes can therefore link across a missing
    message, and they disambiguate identical replies to different messages.

    The first reply to a message continues its conversation, and each later reply starts a new one.
    Returns one row per message: ``message_id``, ``conversation_id`` (the first message's id),
    ``conversation_no`` (unique even if ids are not), zero-based ``turn``, ``parent_id``,
    ``quote_level``, ``role``, and ``text`` with quotes and their "... wrote:" lines removed.

    Null text is treated as empty. Nulls in ``order_col`` sort first, and ties are broken by id and
    content. A message with no matching quotes starts a conversation. Duplicate rows count as one
    message, and other columns are ignored.
    """
    fields = {
        "message_id": quoted_col(id_col),
        "sent": quoted_col(order_col),
        "role": quoted_col(role_col),
        "text": coalesce(quoted_col(text_col), lit("")),
        "scope": quoted_col(scope_col) if scope_col else lit(0),
    }
    parsed = write_scratch_table(
        compute_once(
            messages.select(*alias_columns(fields)),
            lines=_parse_quote_levels(col("text")),
        ).select(
            monotonically_increasing_id().alias("row_no"),
            "sent",
            "message_id",
            "role",
            fingerprint(col("role"), col("text"), col("scope")).alias("content"),
            _extract_unquoted_text(col("lines")).alias("text"),
            _extract_passages(col("lines"), col("scope"), min_excerpt_chars).alias(
                "passages"
            ),
        ),
        "messages",
    )
    ranked = checkpointed(_rank_messages(parsed))
    # Force sort-merge joins: Spark underestimates compressed text and might otherwise broadcast it.
    passages = parsed.select("row_no", "passages").hint("merge")
    unquoted_texts = parsed.select("row_no", "role", "text").hint("merge")
    links = checkpointed(_find_parent_messages(passages.join(ranked, "row_no")))

    threaded = ranked.join(links, "position", "left").join(
        _resolve_reply_chains(links), "position", "left"
    )
    threaded = threaded.withColumn("opener", coalesce("opener", "position"))
    for join_key, id_alias in (("parent", "parent_id"), ("opener", "conversation_id")):
        id_lookup = ranked.selectExpr(
            f"position AS {join_key}", f"message_id AS {id_alias}"
        )
        threaded = lookup(threaded, id_lookup, [join_key])
    return threaded.join(unquoted_texts, "row_no").selectExpr(
        "message_id",
        "conversation_id",
        "opener AS conversation_no",
        "coalesce(turn, 0) AS turn",
        "parent_id",
        "quote_level",
        "role",
        "text",
    )


def format_conversations(
    threaded: DataFrame, *, turns_per_row: int = 64, template: str = TURN_TEMPLATE
) -> DataFrame:
    """Render the result of :func:`thread_messages` as chat transcripts in reply order.

    Each row contains up to ``turns_per_row`` ``messages`` and their ``text``, with each role and
    message formatted by ``template``. Longer conversations are split across rows, numbered by
    ``part``. A null role is rendered as ``unknown``.
    """

    def render_turn(turn: Column) -> Column:
        return format_string(
            template, coalesce(turn.role, lit(UNKNOWN_ROLE)), turn.text
        )

    message = struct("turn", "message_id", "parent_id", "role", "text")
    part = expr(f"turn div {int(turns_per_row)}").alias("part")
    return (
        threaded.groupBy("conversation_no", "conversation_id", part)
        .agg(
            count("*").alias("n_turns"),
            sort_array(collect_list(message)).alias("messages"),
        )
        .withColumn("text", array_join(transform("messages", render_turn), ""))
    )


def _rank_messages(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages and assign each a chronological ``position`` and ``period`` bucket."""
    sort_cols = ["sent", "anonymous", "message_id", "content"]
    deduped = checkpointed(
        parsed.withColumn("anonymous", isnull("message_id"))
        .groupBy(*sort_cols)
        .agg(F.min("row_no").alias("row_no"))
    )
    return add_sequence_columns(deduped, [], sort_cols).selectExpr(
        "row_no",
        "message_id",
        "position",
        "position div ceil(sqrt(group_size)) AS period",
    )


def _parse_quote_levels(text: Column) -> Column:
    """Return each line's quote ``level``, ``body`` and case/whitespace-normalised ``plain``."""

    def parse_line(line: Column, prefix: Column) -> Column:
        body = substring(line, length(prefix) + 1, octet_length(line))
        normalised = trim(
            regexp_replace(lower(body), _IRREGULAR_WHITESPACE_PATTERN, " ")
        )
        level = regexp_count(prefix, lit(">"))
        return struct(
            level.alias("level"), body.alias("body"), normalised.alias("plain")
        )

    return transform(
        split(regexp_replace(text, _ATTRIBUTION_PATTERN, ""), r"\r?\n"),
        lambda line: let(
            regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), partial(parse_line, line)
        ),
    )


def _extract_unquoted_text(lines: Column) -> Column:
    unquoted = array_join(F.filter(lines, lambda line: line.level == 0)["body"], "\n")
    return btrim(unquoted, lit("\n"))


def _extract_passages(lines: Column, scope: Column, min_excerpt_chars: int) -> Column:
    """Return the ``level``, hash (``passage``) and length (``chars``) of each matchable passage."""

    def get_level_text(level: Column) -> Column:
        level_lines = transform(
            lines, lambda line: when(line.level == level, line.plain)
        )
        return array_join(level_lines, "\n", "")

    def unwrap_lines(text: Column) -> Column:
        return array_join(array_remove(split(text, "\n"), ""), " ")

    def build_full_passages(body: Column, quoted: Column) -> Column:
        with_context = when(quoted != "", concat(body, lit("\n"), quoted))
        return F.filter(
            array(body, with_context),
            lambda passage: passage.isNotNull() & (body != ""),
        )

    def extract_level_passages(level: Column, text: Column) -> Column:
        parts = concat(transform(split(text, "\n\n"), unwrap_lines), split(text, "\n"))
        excerpts = F.filter(parts, lambda part: length(part) >= min_excerpt_chars)
        level_texts = array(unwrap_lines(text), unwrap_lines(get_level_text(level + 1)))
        return transform(
            array_union(
                let(level_texts, lambda pair: build_full_passages(pair[0], pair[1])),
                excerpts,
            ),
            lambda passage: struct(
                level.alias("level"),
                xxhash64(scope, passage).alias("passage"),
                length(passage).alias("chars"),
            ),
        )

    return flatten(
        transform(
            array_distinct(lines["level"]),
            lambda level: let(
                get_level_text(level), lambda text: extract_level_passages(level, text)
            ),
        )
    )


def _find_parent_messages(parsed: DataFrame) -> DataFrame:
    """Join each quoted passage to its latest earlier source, and keep each message's best match.

    A passage may appear in every message. To avoid skew, the search runs first within periods of
    ``sqrt(n)`` messages and then across periods, using one aggregated row per period.
    """
    source_position = when(col("level") == 0, col("position"))
    occurrences = parsed.select("position", "period", inline("passages"))
    passage_keys = ["passage", "chars"]
    within_period = Window.partitionBy(*passage_keys, "period").orderBy("position")
    across_periods = Window.partitionBy(*passage_keys).orderBy("period")
    preceding = (Window.unboundedPreceding, -1)
    period_sources = occurrences.groupBy(*passage_keys, "period").agg(
        F.max(source_position).alias("last")
    )
    period_sources = period_sources.withColumn(
        "older", F.max("last").over(across_periods.rowsBetween(*preceding))
    )
    match_priority = struct((-col("level")).alias("height"), "chars", "parent")
    return (
        occurrences.withColumn(
            "recent",
            F.max(source_position).over(within_period.rangeBetween(*preceding)),
        )
        .filter("level > 0")
        .join(
            period_sources.filter("older IS NOT NULL"),
            [*passage_keys, "period"],
            "left",
        )
        .withColumn("parent", coalesce("recent", "older"))
        .filter("parent IS NOT NULL")
        .groupBy("position")
        .agg(F.max(match_priority).alias("best"))
        .selectExpr("position", "best.parent", "-best.height AS quote_level")
    )


def _resolve_reply_chains(links: DataFrame) -> DataFrame:
    """Compute each first reply's conversation root (``opener``) and ``turn`` by pointer doubling.

    Each iteration writes only the rows it updated, as a table in the shared work directory.
    """
    spark = links.sparkSession
    work_dir = new_work_dir(spark, "reply-chains")
    paths = []
    first_replies = links.groupBy(col("parent").alias("opener")).agg(
        F.min("position").alias("position")
    )
    chains = unresolved = first_replies.selectExpr(
        "position", "opener", "1L AS turn", "false AS settled"
    )
    while not unresolved.isEmpty():
        ancestors = chains.selectExpr(
            "position AS opener", "struct(opener, turn, settled) AS above"
        )
        updated = lookup(unresolved, ancestors, ["opener"]).selectExpr(
            "position",
            "coalesce(above.opener, opener) AS opener",
            "turn + coalesce(above.turn, 0) AS turn",
            "coalesce(above.settled, true) AS settled",
        )
        paths.append(f"{work_dir}/{len(paths)}")
        updated.write.parquet(paths[-1])
        unresolved = (
            spark.read.schema(updated.schema).parquet(paths[-1]).filter("NOT settled")
        )
        chains = (
            spark.read.schema(updated.schema)
            .parquet(*paths)
            .filter("settled")
            .union(unresolved)
        )
    return chains.drop("settled")
