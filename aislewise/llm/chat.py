r"""Chat formatting and parsing using only built-in Spark expressions.

Consecutive turns with the same role are merged into one message:

    <|im_start|>role\n first text <|im_sep|> second text <|im_end|>\n

Every control token starts with `<|`. Texts and roles are escaped by inserting one backslash between
`<` and `|`, even if backslashes are already there. This prevents control token injection, leaves
ordinary text unchanged, and is reversed by removing one backslash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numeric import floor_div
from aislewise.llm.turns import TURN_ORDER, split_by_length

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# Replaces newlines in a role, where a literal newline would terminate the message header.
_ESCAPED_ROLE_NEWLINE = "<|newline|>"

_MESSAGES_TYPE = "array<struct<role string, texts array<string>>>"
_SPAN_ACCUMULATOR_TYPE = "struct<at int, spans array<struct<start int, length int>>>"


def format_chats(
    turns_df: DataFrame, *, loss_role: str = "assistant", segment_turns: int = 256
) -> DataFrame:
    """Format `conv_id, turn, role, text` rows as `conv_id, segment, formatted, loss_spans`.

    Each conversation produces one row per `segment_turns` turns, so even a very long one is never
    collected into a single row. Concatenating its segments in order gives the full text regardless
    of the split points, and a message can span segments. `loss_spans` lists `start, length` for
    each text of `loss_role`, in code points with zero-based offsets relative to the segment.

    A null text or role is treated as empty, and long texts are never split. A null turn sorts
    first, and rows with a null `conv_id` form one conversation. Rows with the same turn are ordered
    by role and text, and duplicates are kept. Other columns are ignored, and empty input produces
    empty output.
    """
    single_segment_df, multi_segment_df = _split_into_segments(turns_df, segment_turns)
    return _format_segments(single_segment_df.union(multi_segment_df), loss_role)


def parse_turns(formatted: Column | str = "formatted") -> Column:
    """Parse formatted text back into an array of `role, text` structs, splitting merged turns."""

    def parse_message(message: Column) -> Column:
        role = unescape(
            F.replace(message[0], F.lit(_ESCAPED_ROLE_NEWLINE), F.lit("\n"))
        ).alias("role")
        texts = F.split(F.substring_index(message[1], END, 1), _quote_regex(SEPARATOR))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    messages = F.array_remove(F.split(formatted, _quote_regex(START)), "")
    role_body_pairs = F.transform(messages, lambda message: F.split(message, "\n", 2))
    return F.flatten(F.transform(role_body_pairs, parse_message))


def extract_loss_text(
    formatted: Column | str = "formatted", spans: Column | str = "loss_spans"
) -> Column:
    """Concatenate the unescaped text covered by the loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape(F.substring(formatted, span["start"] + 1, span["length"]))

    return F.array_join(F.transform(spans, extract_span), "")


def chat_digests(segments_df: DataFrame) -> DataFrame:
    """Parse `format_chats` output and compute counts and SHA-256 digests per conversation.

    `turns_sha256` covers the role, a newline, the text and a newline for each turn, and
    `loss_sha256` covers the text in the loss mask. Partial SHA-256 digests cannot be merged, so
    unlike formatting, this audit collects each conversation into a single row.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    segment_struct = F.struct(
        "segment", "formatted", extract_loss_text().alias("masked")
    )
    grouped_df = segments_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(segment_struct)).alias("parts")
    )
    text_columns = [
        F.array_join(f"parts.{name}", "").alias(name)
        for name in ("formatted", "masked")
    ]
    parsed_df = grouped_df.select("conv_id", *text_columns).withColumn(
        "turns", parse_turns()
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def audit_chats(
    turns_df: DataFrame, *, loss_role: str = "assistant", segment_turns: int = 256
) -> DataFrame:
    """Format `turns_df` and return its `chat_digests`. See `format_chats` for edge cases.

    Nearly all conversations fit in one segment and are hashed in the task that formats them, so
    their text is shuffled only once. Only multi-segment conversations need a second shuffle.
    """
    single_segment_df, multi_segment_df = (
        _format_segments(df, loss_role)
        for df in _split_into_segments(turns_df, segment_turns)
    )
    return chat_digests(single_segment_df).union(chat_digests(multi_segment_df))


def escape(text: Column) -> Column:
    """Escape text so that it contains no `<|` sequence."""
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _split_into_segments(turns_df: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Group turns into segments, returning single- and multi-segment conversations separately.

    Both DataFrames have the columns `conv_id, segment, turns, role_before, role_after`.
    """
    if size < 1:
        raise ValueError("A segment must hold at least one turn")
    short_df, long_df = split_by_length(turns_df, size)
    turn = F.struct(*TURN_ORDER)
    null_role = F.lit(None).cast("string")
    single_segment_df = short_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    # Replicate boundary turns to the adjacent segment so it knows the neighbouring role.
    index_in_segment = F.col("position") % size
    side = F.col("side")
    sides = F.array_compact(
        F.array(
            F.lit(0),
            F.when(index_in_segment == 0, -1),
            F.when(index_in_segment == size - 1, 1),
        )
    )
    segment = (floor_div(F.col("position"), size) + side).alias("segment")
    multi_segment_df = (
        long_df.withColumn("side", F.explode(sides))
        .groupBy("conv_id", segment)
        .agg(
            F.sort_array(F.collect_list(F.when(side == 0, turn))).alias("turns"),
            F.max(F.when(side == 1, F.col("role"))).alias("role_before"),
            F.max(F.when(side == -1, F.col("role"))).alias("role_after"),
        )
    )
    single_segment_df = single_segment_df.select(
        "conv_id", F.lit(0).cast("long"), "turns", null_role, null_role
    )
    return single_segment_df.toDF(*multi_segment_df.columns), multi_segment_df.where(
        F.size("turns") > 0
    )


def _format_segments(segments_df: DataFrame, loss_role: str) -> DataFrame:
    messages = F.aggregate("turns", F.array().cast(_MESSAGES_TYPE), _merge_turn)
    merged_df = segments_df.withColumn("messages", messages)

    def add_delimiters(message: Column, index: Column) -> Column:
        continues_previous = (index == 0) & (message["role"] == F.col("role_before"))
        continues_in_next = (index == F.size("messages") - 1) & (
            message["role"] == F.col("role_after")
        )
        header = F.when(continues_previous, SEPARATOR).otherwise(
            _message_header(message)
        )
        return message.withField("head", header).withField(
            "foot", F.when(continues_in_next, "").otherwise(END)
        )

    return merged_df.withColumn(
        "messages", F.transform("messages", add_delimiters)
    ).select(
        "conv_id",
        "segment",
        F.array_join(F.transform("messages", _render_message), "").alias("formatted"),
        _loss_spans(F.col("messages"), loss_role).alias("loss_spans"),
    )


def _merge_turn(messages: Column, turn: Column) -> Column:
    last_message = F.try_element_at(messages, F.lit(-1))
    text = escape(turn["text"])
    merged_message = last_message.withField(
        "texts", F.array_append(last_message["texts"], text)
    )
    new_message = F.struct(turn["role"].alias("role"), F.array(text).alias("texts"))
    previous_messages = F.slice(messages, 1, F.size(messages) - 1)
    return F.when(
        last_message["role"] == turn["role"],
        F.array_append(previous_messages, merged_message),
    ).otherwise(F.array_append(messages, new_message))


def _message_header(message: Column) -> Column:
    role = F.replace(escape(message["role"]), F.lit("\n"), F.lit(_ESCAPED_ROLE_NEWLINE))
    return F.concat(F.lit(START), role, F.lit("\n"))


def _render_message(message: Column) -> Column:
    return F.concat(
        message["head"], F.array_join(message["texts"], SEPARATOR), message["foot"]
    )


def _loss_spans(messages: Column, loss_role: str) -> Column:
    def advance_offset(acc: Column, n_chars: Column | int) -> Column:
        return acc.withField("at", acc["at"] + n_chars)

    def accumulate_message(acc: Column, message: Column) -> Column:
        def accumulate_text(text_acc: Column, text: Column) -> Column:
            span = F.struct(
                text_acc["at"].alias("start"), F.length(text).alias("length")
            )
            spans = F.when(
                message["role"] == loss_role, F.array_append(text_acc["spans"], span)
            )
            updated_acc = text_acc.withField(
                "spans", spans.otherwise(text_acc["spans"])
            )
            return advance_offset(updated_acc, F.length(text) + len(SEPARATOR))

        return F.aggregate(
            message["texts"],
            advance_offset(acc, F.length(message["head"])),
            accumulate_text,
            lambda text_acc: advance_offset(text_acc, len(END) - len(SEPARATOR)),
        )

    return F.aggregate(
        messages,
        F.struct(F.lit(0), F.array()).cast(_SPAN_ACCUMULATOR_TYPE),
        accumulate_message,
    )["spans"]
