"""Reconstruct reply threads from messages that quote each other, and strip the quoted text.

A quoted line starts with one `>` per nesting level. Quoted passages are normalized, hashed and
joined to the message they first appeared in, which identifies each message's parent. Conversations
are then ordered depth-first, so every reply follows its parent.

Messages are parsed map-side, so only hashes of the quoted text are materialized or shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import MAX_BIGINT
from skyledger.llm.frames import bind, run_staged_job, text_or_empty
from skyledger.operators.merge import salted_left_join, union_all
from skyledger.operators.running import (
    WindowSpan,
    running_max,
    add_row_numbers,
    add_running_aggregates,
)
from skyledger.operators.slicing import SliceSpec
from skyledger.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_check_any,
)

QUOTE_MARKER_PATTERN = r"\G[ \t]*>"
QUOTED_LINE_PATTERN = r"(?md)^[ \t]*>.*\n?"
# A line such as "On Monday, Sam wrote:" directly before a quote.
ATTRIBUTION_PATTERN = (
    r"(?md)^(?=[^:\n]*+:)[ \t>]*+.{0,200}\b(?:wrote|writes|said):[ \t\r]*\n(?=\s*>)"
)
SENTENCE_END_PATTERN = r"[.!?](?=\s)"

# Minimum fraction of a quote that must match one message. A rewrapped quote matches about half.
MIN_MATCHED_SHARE = 0.25
# Conversations with at most this many messages are collected into a single row for ordering.
SHORT_CONVERSATION_LIMIT = 128

_MESSAGE_KEY = ["conversation", "number"]
# Prefix that distinguishes a full text from an identical line or sentence.
_FULL_TEXT_MARKER = "="


def link_replies(messages: DataFrame) -> DataFrame:
    """Strip quotes from messages and link each reply to the messages it quotes.

    Expects `conv_id`, `turn`, `role` and `text`. Returns those columns, with quotes removed from
    `text`, plus: `quoted_turns`, the source of each quote level, outermost first; `reply_to`, the
    first of those; `depth` in the reply tree; and the 0-based `position` in depth-first order, with
    siblings ordered by turn.

    Matching ignores case, punctuation and line wrapping. Quotes only match earlier messages in the
    same conversation, and the earliest of identical ones. A message with no match starts a thread.
    A quote of an entire message resolves to that message, and any other quote to the message where
    the largest share of it first appeared.

    Null text is treated as empty, null turns sort last, and null `conv_id`s form one conversation.
    Rows are deduplicated, and distinct messages with the same turn are ordered by hash.
    """
    return run_staged_job(messages.sparkSession, partial(_build_threads, messages))


def format_chats(threaded: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Format the output of `link_replies` as chat `text`, with its `turns` and `replies_to`.

    Long conversations are split into multiple `part`s to bound the row size. Messages with no
    unquoted text are omitted from `text`, and a null role is rendered as `unknown`.
    """

    def format_message(message: Column) -> Column:
        role = F.coalesce(message["role"], F.lit("unknown"))
        text = message["text"]
        return F.when(text != "", F.format_string("<|%s|>\n%s<|end|>", role, text))

    part = F.floor(F.col("position") / messages_per_part).alias("part")
    messages = F.collect_list(F.struct("position", "turn", "reply_to", "role", "text"))
    parts = threaded.groupBy("conv_id", part).agg(F.sort_array(messages).alias("all"))
    return parts.select(
        "conv_id",
        "part",
        F.col("all.turn").alias("turns"),
        F.col("all.reply_to").alias("replies_to"),
        F.array_join(F.transform("all", format_message), "\n").alias("text"),
    )


def _build_threads(messages: DataFrame) -> DataFrame:
    parsed = materialize(_parse_messages(messages))
    numbers = materialize(_number_messages(parsed))
    sources = _resolve_quote_sources(parsed.join(numbers, "row"))
    exceeds_limit = F.col("number") > SHORT_CONVERSATION_LIMIT
    replies, has_long = materialize_and_check_any(
        numbers.join(sources, _MESSAGE_KEY, "left"), exceeds_limit
    )
    edges = replies.select(*_MESSAGE_KEY, "parent")
    positions = _order_short_threads(edges)
    if has_long:
        positions = positions.unionByName(
            _order_long_threads(materialize(_find_long_conversations(edges)))
        )
    return parsed.join(replies.join(positions, _MESSAGE_KEY), "row").select(
        *("conv_id", "position", "depth", "turn", "role", "quoted_turns"),
        F.get("quoted_turns", 0).alias("reply_to"),
        "text",
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into a `row` id, unquoted `text`, passage hashes (`wrote`) and `quotes`."""
    raw_text, body = F.col("whole"), F.col("body")
    without_attribution = F.when(
        raw_text.contains(":"), F.regexp_replace(raw_text, ATTRIBUTION_PATTERN, "")
    )
    unquoted = F.btrim(F.regexp_replace(body, QUOTED_LINE_PATTERN, ""), F.lit("\r\n"))
    return (
        messages.select("conv_id", "turn", "role", text_or_empty().alias("whole"))
        .withColumn("body", without_attribution.otherwise(raw_text))
        .withColumn(
            "text",
            F.when(body.rlike(QUOTED_LINE_PATTERN), unquoted).otherwise(raw_text),
        )
        .select(
            *("conv_id", "turn", "role", "text"),
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("role", raw_text).alias("lot"),
            F.transform(
                _passages(F.col("text")), lambda passage: F.xxhash64(passage)
            ).alias("wrote"),
            _extract_quotes(body).alias("quotes"),
        )
    )


def _passages(text: Column) -> Column:
    """Return the distinct lines, sentences and full text, reduced to lowercase letters and digits.

    Lines match texts that lack punctuation, and sentences match regardless of line wrapping.
    """
    line_end, sentence_end = F.lit("\n"), F.lit("\f")

    def split_passages(normalized: Column) -> Column:
        lines = F.replace(normalized, sentence_end)
        sentences = F.replace(
            F.replace(normalized, F.lit("\n\n"), sentence_end), line_end
        )
        passages = F.array_union(
            F.split(lines, line_end), F.split(sentences, sentence_end)
        )
        full_text = F.concat(F.lit(_FULL_TEXT_MARKER), F.replace(lines, line_end))
        return F.array_remove(
            F.array_remove(F.array_append(passages, full_text), ""), _FULL_TEXT_MARKER
        )

    delimited = F.replace(
        F.regexp_replace(F.lower(text), SENTENCE_END_PATTERN, sentence_end), F.lit(" ")
    )
    return bind(F.regexp_replace(delimited, r"[^\p{L}\p{N}\n\f]+", ""), split_passages)


def _extract_quotes(text: Column) -> Column:
    """Return the 1-based nesting `level`, `hash` and length (`chars`) of each quoted passage.

    A level's full text has null `chars`, since its lines and sentences already count them.
    """

    def with_level(line: Column) -> Column:
        return F.struct(
            F.regexp_count(line, F.lit(QUOTE_MARKER_PATTERN)).alias("level"),
            line.alias("line"),
        )

    def extract_all_levels(lines: Column) -> Column:
        def extract_level(level: Column) -> Column:
            def hash_passage(passage: Column) -> Column:
                chars = F.when(
                    ~passage.startswith(_FULL_TEXT_MARKER), F.length(passage)
                )
                fields = F.xxhash64(passage).alias("hash"), chars.alias("chars")
                return F.struct(level.alias("level"), *fields)

            quote = F.array_join(
                F.filter(lines, lambda line: line["level"] == level)["line"], ""
            )
            return F.transform(_passages(quote), hash_passage)

        return F.flatten(F.transform(F.array_distinct(lines["level"]), extract_level))

    quoted_lines = F.regexp_extract_all(text, F.lit(QUOTED_LINE_PATTERN), 0)
    return bind(F.transform(quoted_lines, with_level), extract_all_levels)


def _number_messages(parsed: DataFrame) -> DataFrame:
    """Return one `row` per distinct message, with a non-null `conversation` and 1-based `number`."""
    conversation, turn = (
        F.coalesce(name, F.lit(MAX_BIGINT)) for name in ("conv_id", "turn")
    )
    grouped = parsed.groupBy(
        conversation.alias("conversation"), turn.alias("turn"), "lot"
    )
    deduplicated = materialize(grouped.agg(F.min("row").alias("row")))
    slice_spec = SliceSpec.sample(deduplicated, ["conversation"], ["turn", "lot"])
    return add_row_numbers(deduplicated, slice_spec, "number").select(
        "row", *_MESSAGE_KEY
    )


def _resolve_quote_sources(numbered: DataFrame) -> DataFrame:
    """Return the `quoted_turns` and `parent` number of each message with a matched quote."""
    passage_key = F.xxhash64("conversation", "hash").alias("passage")
    first_occurrences = (
        numbered.withColumn("hash", F.explode("wrote"))
        .groupBy(passage_key)
        .agg(F.min("number").alias("source"), F.min("turn").alias("turn"))
    )
    quotes = numbered.select(*_MESSAGE_KEY, F.inline("quotes"))
    quotes = quotes.select(*_MESSAGE_KEY, "level", "chars", passage_key)
    joined = salted_left_join(quotes, first_occurrences, "passage", "number")
    candidate = F.struct("is_whole", "chars", "source", "turn")
    best_per_level = (
        joined.groupBy(*_MESSAGE_KEY, "level", "source", "turn")
        .agg(F.sum("chars").alias("chars"), F.max(F.isnull("chars")).alias("is_whole"))
        .groupBy(*_MESSAGE_KEY, "level")
        .agg(
            F.sum("chars").alias("quoted"),
            F.max(F.when(F.col("source") < F.col("number"), candidate)).alias("best"),
        )
        .where(f"best.is_whole OR best.chars >= {MIN_MATCHED_SHARE} * quoted")
    )
    levels = F.sort_array(F.collect_list(F.struct("level", "best.source", "best.turn")))
    return best_per_level.groupBy(*_MESSAGE_KEY).agg(
        levels[0]["source"].alias("parent"), levels["turn"].alias("quoted_turns")
    )


def _order_short_threads(replies: DataFrame) -> DataFrame:
    """Compute each message's `position` and `depth` by sorting the root-to-message paths."""

    def append_path(paths: Column, message: Column) -> Column:
        parent_path = F.coalesce(
            F.get(paths, (message["parent"] - 1).cast("int")), F.array()
        )
        return F.array_append(paths, F.array_append(parent_path, message["number"]))

    messages = F.sort_array(F.collect_list(F.struct("number", "parent"))).alias(
        "messages"
    )
    paths = F.aggregate("messages", F.array().cast("array<array<bigint>>"), append_path)
    return (
        replies.where(F.col("number") <= SHORT_CONVERSATION_LIMIT + 1)
        .groupBy("conversation")
        .agg(messages)
        .where(F.size("messages") <= SHORT_CONVERSATION_LIMIT)
        .select(
            "conversation", F.posexplode(F.sort_array(paths)).alias("position", "path")
        )
        .selectExpr(
            "conversation",
            "element_at(path, -1) AS number",
            "bigint(position) AS position",
            "size(path) - 1L AS depth",
        )
    )


def _find_long_conversations(replies: DataFrame) -> DataFrame:
    """Filter to long conversations, joining only messages within the limit to avoid hot keys."""
    exceeds_limit = F.col("number") > SHORT_CONVERSATION_LIMIT
    long_conversations = replies.where(
        F.col("number") == SHORT_CONVERSATION_LIMIT + 1
    ).select("conversation")
    leading_messages = replies.where(~exceeds_limit).join(
        long_conversations, "conversation", "left_semi"
    )
    return replies.where(exceeds_limit).unionByName(leading_messages)


def _order_long_threads(replies: DataFrame) -> DataFrame:
    """Compute each message's `position` and `depth` without collecting a whole conversation.

    An Euler tour of the tree enters message n at step n and exits it at step -n, and `before` points
    to each step's predecessor. Pointer jumping computes prefix sums along the tour in a logarithmic
    number of passes.
    """
    number = F.col("number")
    sibling_key = ["conversation", "parent"]
    slice_spec = SliceSpec.sample(replies, sibling_key, ["number"])
    entry_steps = add_running_aggregates(
        replies, slice_spec, elder=running_max(number, WindowSpan.BEFORE)
    ).selectExpr("conversation", "number", "coalesce(-elder, parent)", "1L", "1L")
    last_children = (
        replies.groupBy(sibling_key).agg(F.max(number)).toDF(*_MESSAGE_KEY, "youngest")
    )
    exit_steps = replies.join(last_children, _MESSAGE_KEY, "left").selectExpr(
        "conversation", "-number", "coalesce(-youngest, number)", "0L", "-1L"
    )
    tour = entry_steps.union(exit_steps).toDF(
        "conversation", "step", "before", "entered", "open"
    )
    resolved, has_pending = [], True
    while has_pending:
        tour, has_pending = materialize_and_count(tour, F.col("before").isNotNull())
        resolved.append(tour.where("before IS NULL"))
        pending = tour.where("before IS NOT NULL")
        predecessors = union_all([*resolved, pending])
        predecessors = predecessors.toDF(
            "conversation", "before", "further", "more_entered", "more_open"
        )
        tour = pending.join(predecessors, ["conversation", "before"]).selectExpr(
            "conversation",
            "step",
            "further AS before",
            "entered + more_entered AS entered",
            "open + more_open AS open",
        )
    output_exprs = (
        "conversation",
        "step AS number",
        "entered - 1 AS position",
        "open - 1 AS depth",
    )
    return union_all(resolved).where("step > 0").selectExpr(*output_exprs)
