"""Chat formatting by perspective rotation: each participant is rendered as the assistant in turn."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from tallyard.llm.batches import sanitize_utf8
from tallyard.llm.skew import lookup_join, salted_join
from tallyard.operators.numbering import with_row_number
from tallyard.scratch import materialize

# ChatML message markers.
START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"
TURNS_PER_PART = 256


def render_per_participant(
    turns: DataFrame, speaker_col: str = "role", turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render each conversation in `turns` (conv_id, turn, `speaker_col`, text) once per participant.

    The participant in `perspective` becomes the assistant and the others become named users. The
    `system` speaker keeps its role and has no perspective, so a system-only conversation produces
    no rows. In addition to `conv_id` and `perspective`, each row has:

    - `messages`: the `role`, `name` (users only), `content` and `trained` flag of each turn;
    - `text`: those messages in ChatML;
    - `loss_spans`: the loss mask, as `start` and exclusive `end` code point offsets into `text`. It
      covers only the assistant's content and its end marker;
    - `part`: 0, unless there are more than `turns_per_part` turns. Longer conversations are split
      into parts whose texts concatenate to the full dialogue, so no task has to hold all of it.

    Turns are ordered by turn number (nulls last), then by speaker and text. Duplicate rows are all
    rendered. Null text is treated as empty, a null or blank speaker becomes `unknown`, and turns
    with a null conv_id form one conversation. Markers in a text or name are escaped with a space
    after the `<` to prevent turn injection. Other columns are ignored.
    """
    speaker_name = trim(regexp_replace(_escape_chat_markers(speaker_col), r"\s+", " "))
    rows = turns.select(
        "conv_id",
        struct(
            isnull("turn").alias("is_unnumbered"),
            "turn",
            coalesce(nullif(speaker_name, lit("")), lit(UNKNOWN)).alias("speaker"),
            _escape_chat_markers("text").alias("content"),
        ).alias("said"),
    )
    turn_counts = turns.groupBy("conv_id").agg(count("*").alias("n_turns"))
    long_convs = materialize(
        turn_counts.filter(col("n_turns") > turns_per_part), "long-conversations"
    )
    rows = lookup_join(rows, long_convs, ["conv_id"], "said")

    short_convs = _collect_turns(
        rows.filter("n_turns is null").withColumn("part", lit(0).cast("long"))
    )
    perspectives = short_convs.withColumn(
        "perspective", explode(array_distinct("dialogue.speaker"))
    )
    if not long_convs.isEmpty():
        perspectives = perspectives.unionByName(
            _split_into_parts(rows.filter("n_turns is not null"), turns_per_part)
        )

    perspectives = perspectives.filter(col("perspective") != SYSTEM)
    messages = transform("dialogue", _build_message).alias("messages")
    rendered = transform(
        "messages", lambda msg: concat(_render_header(msg), msg["content"])
    )
    return perspectives.select("conv_id", "perspective", "part", messages).withColumns(
        {
            "text": concat(array_join(rendered, f"{END}\n"), lit(f"{END}\n")),
            "loss_spans": _loss_spans(col("messages")),
        }
    )


def _escape_chat_markers(col_name: str) -> Column:
    return regexp_replace(sanitize_utf8(col_name), r"<(?=\|im_(start|end)\|>)", "< ")


def _collect_turns(turns: DataFrame) -> DataFrame:
    dialogue = sort_array(collect_list("said")).alias("dialogue")
    return turns.groupBy("conv_id", "part").agg(dialogue)


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into one row per part and participant, even if absent from that part."""
    # `serial` only lets the sort split duplicate rows. Materialize it so retries are deterministic.
    with_serial = materialize(
        turns.withColumn("serial", monotonically_increasing_id()), "turns"
    )
    numbered = with_row_number(with_serial, ["conv_id"], ["said", "serial"], "nth")
    parts = _collect_turns(
        numbered.withColumn("part", floor((col("nth") - 1) / turns_per_part))
    )
    participants = turns.select(
        "conv_id", col("said.speaker").alias("perspective")
    ).distinct()
    return salted_join(parts, participants, ["conv_id"], "part")


def _build_message(said: Column) -> Column:
    is_assistant = said["speaker"] == col("perspective")
    is_system = said["speaker"] == SYSTEM
    return struct(
        when(is_assistant, "assistant")
        .when(is_system, SYSTEM)
        .otherwise("user")
        .alias("role"),
        when(~is_assistant & ~is_system, said["speaker"]).alias("name"),
        said["content"].alias("content"),
        is_assistant.alias("trained"),
    )


def _render_header(message: Column) -> Column:
    speaker = concat_ws(" name=", message["role"], message["name"])
    return concat(lit(START), speaker, lit("\n"))


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + length(_render_header(message))
        end = start + length(message["content"]) + len(END)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["trained"], appended).otherwise(acc["spans"])
        return struct((end + 1).alias("offset"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>").alias("spans")
    return aggregate(
        messages, struct(lit(0).alias("offset"), empty_spans), accumulate_spans
    )["spans"]
