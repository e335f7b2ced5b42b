"""Reconstruct conversation threads from quoted replies, without Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    array_union,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    floor,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from indexframe.llm.frames import let, stage
from indexframe.llm.union_find import compress_paths
from indexframe.operators.large_groups import with_position

_QUOTE_MARKS = r"^[ \t>]*>"
_ATTRIBUTION = r"(?:wrote|writes|said|schrieb[^:]*|a écrit ?|escribió):$"
_IRREGULAR_WHITESPACE = r"(?U)\s{2,}|[^\S ]"
_SENTENCE_END = r"(?<=[.!?]) "


def link_replies(
    messages: DataFrame,
    *,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Link each message to the message it quotes, strip the quotes, and order the replies.

    Quoted lines start with one ``>`` per nesting level. Every paragraph, line and sentence, however
    short, is hashed after normalizing case and whitespace, so trimmed or rewrapped quotes still
    match. A passage is attributed to the first message in the conversation that contains it
    unquoted. For a quoted paragraph, the first earlier message containing it as a whole paragraph
    takes precedence. A message's parent is the earlier message it quotes at the shallowest level,
    with ties broken by the most quoted text and then by the latest message.

    The output has the four input columns, with quotes and their "... wrote:" lines removed from
    the text, plus ``quote_levels``, ``reply_to`` (the parent's turn, or null), ``thread`` (the
    root message's turn), ``depth`` and ``position``. Positions are zero-based and ordered by
    thread, depth and turn, so a conversation without quotes keeps its order.

    Duplicate rows are dropped. Null text is treated as empty, null turns sort last, messages with
    the same turn are ordered by role and content hash, and null conversation ids form a single
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    normalized = messages.select(
        struct(col(conversation_col).alias("id")).alias("conversation"),
        col(turn_col).alias("turn"),
        col(role_col).alias("role"),
        coalesce(col(text_col), lit("")).alias("text"),
    )
    parsed = stage(
        _parse_messages(normalized.withColumn("content", md5("text")))
        .dropDuplicates(["conversation", "turn", "role", "content"])
        .orderBy("conversation", asc_nulls_last("turn"), "role", "content")
        .withColumn("node", monotonically_increasing_id())
    )
    positions = _assign_thread_positions(
        parsed.select("node", "conversation", "turn"),
        stage(_find_parent_messages(parsed)),
    )
    return parsed.join(positions, "node").select(
        col("conversation.id").alias(conversation_col),
        col("turn").alias(turn_col),
        col("role").alias(role_col),
        col("text").alias(text_col),
        "quote_levels",
        "reply_to",
        "thread",
        "depth",
        "position",
    )


def format_chats(
    linked_messages: DataFrame,
    *,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    template: str = "<|%s|>\n%s<|end|>\n",
    max_messages: int = 64,
) -> DataFrame:
    """Render the result of ``link_replies`` as one ``text`` per conversation, in reply order.

    ``template`` is formatted with each message's role (``unknown`` if null) and text. To bound row
    size, a new ``segment`` starts after every ``max_messages`` messages. ``turns`` and
    ``reply_to`` list each message's turn and its parent's turn.
    """
    rendered = format_string(template, coalesce(role_col, lit("unknown")), text_col)
    turn = col(turn_col).alias("turn")
    message = struct("position", turn, "reply_to", rendered.alias("text"))
    return (
        linked_messages.groupBy(
            conversation_col, floor(col("position") / max_messages).alias("segment")
        )
        .agg(sort_array(collect_list(message)).alias("messages"))
        .select(
            conversation_col,
            "segment",
            col("messages.turn").alias("turns"),
            col("messages.reply_to").alias("reply_to"),
            concat_ws("", "messages.text").alias("text"),
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``passages`` and ``quote_levels``, and strip the quotes from ``text``."""
    lines = col("lines")
    return (
        messages.withColumn("lines", transform(split("text", "\r?\n"), _parse_line))
        .withColumns(
            {
                "passages": _extract_passages(lines),
                "quote_levels": array_max(lines["level"]),
                "text": _strip_quotes(lines),
            }
        )
        .drop("lines")
    )


def _parse_line(line: Column) -> Column:
    def build_line_struct(quote_prefix: Column) -> Column:
        body = substr(line, length(quote_prefix) + 1)
        return struct(
            (length(quote_prefix) - length(replace(quote_prefix, lit(">")))).alias(
                "level"
            ),
            trim(regexp_replace(lower(body), _IRREGULAR_WHITESPACE, " ")).alias(
                "words"
            ),
            line.alias("raw"),
        )

    return let(regexp_extract(line, _QUOTE_MARKS, 0), build_line_struct)


def _strip_quotes(lines: Column) -> Column:
    def is_original_line(line: Column, i: Column) -> Column:
        next_line = get(lines, i + 1)
        next_line = when(next_line["raw"] == "", get(lines, i + 2)).otherwise(next_line)
        precedes_quote = coalesce(next_line["level"], lit(0)) > 0
        return (line["level"] == 0) & ~(
            precedes_quote & line["words"].rlike(_ATTRIBUTION)
        )

    unquoted_text = concat_ws("\n", F.filter(lines, is_original_line)["raw"])
    cleaned_text = btrim(regexp_replace(unquoted_text, r"\n{3,}", "\n\n"), lit("\n"))
    return when(array_max(lines["level"]) > 0, cleaned_text).otherwise(col("text"))


def _extract_passages(lines: Column) -> Column:
    """Return the ``level``, ``digest`` and ``chars`` of each paragraph, line and sentence."""

    def starts_paragraph(i: Column) -> Column:
        line = get(lines, i)
        prev_line = get(lines, i - 1)
        both_non_empty = (line["words"] != "") & (prev_line["words"] != "")
        return ~coalesce(
            both_non_empty & (line["level"] == prev_line["level"]), lit(False)
        )

    def build_passages(start: Column, end: Column) -> Column:
        line_texts = transform(sequence(start, end - 1), lambda i: lines[i]["words"])
        return transform(
            let(line_texts, _split_paragraph),
            lambda passage, i: struct(
                lines[start]["level"].alias("level"),
                xxhash64(passage).alias("digest"),
                length(passage).alias("chars"),
                (i == 0).alias("is_paragraph"),
            ),
        )

    def build_all_passages(bounds: Column) -> Column:
        indices = sequence(lit(1), size(bounds) - 1)
        return flatten(
            transform(indices, lambda i: build_passages(bounds[i - 1], bounds[i]))
        )

    return let(
        F.filter(sequence(lit(0), size(lines)), starts_paragraph), build_all_passages
    )


def _split_paragraph(lines: Column) -> Column:
    def get_distinct_passages(paragraph: Column) -> Column:
        parts = concat(lines, split(paragraph, _SENTENCE_END))
        return array_remove(array_union(array(paragraph), parts), "")

    return let(concat_ws(" ", lines), get_distinct_passages)


def _find_parent_messages(parsed: DataFrame) -> DataFrame:
    """Join quoted passages to their source messages and select each message's ``parent``."""
    passages = parsed.select("node", "conversation", inline("passages"))
    first_paragraph_node = F.min(when(col("is_paragraph"), col("node"))).alias(
        "first_whole"
    )
    sources = (
        passages.filter("level = 0")
        .groupBy("conversation", "digest")
        .agg(F.min("node").alias("author"), first_paragraph_node)
    )
    parent = expr("if(is_paragraph AND first_whole < node, first_whole, author)")
    return (
        passages.filter("level > 0")
        .join(stage(sources), ["digest", "conversation"])
        .withColumn("parent", parent)
        .filter("parent < node")
        .groupBy("node", "level", "parent")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("node")
        .agg(F.max(struct(-col("level"), "chars", "parent"))["parent"].alias("parent"))
    )


def _assign_thread_positions(messages: DataFrame, parents: DataFrame) -> DataFrame:
    threads = compress_paths(parents.withColumnRenamed("parent", "root"))
    threaded = (
        messages.join(threads, "node", "left")
        .join(parents, "node", "left")
        .withColumns(
            {"root": coalesce("root", "node"), "depth": coalesce("depth", lit(0))}
        )
        .join(
            messages.selectExpr("node AS parent", "turn AS reply_to"), "parent", "left"
        )
        .join(messages.selectExpr("node AS root", "turn AS thread"), "root")
    )
    order_cols = ["root", "depth", "node"]
    return with_position(
        stage(threaded), ["conversation"], order_cols, max_task_rows=0
    ).selectExpr(
        "node", "reply_to", "thread", "depth", "bigint(position) - 1 AS position"
    )
