"""Chat formatting for multi-speaker dialogues, rendered from each speaker's perspective. Runs in the JVM."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.llm.corpus import null_to_empty
from wagelens.operators.ordered import assign_blocks, with_window_columns
from wagelens.session import materialize

UNKNOWN_SPEAKER = "unknown"
_MAX_TURN = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Message markers, ChatML by default. Markers inside a text are escaped by inserting a space."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    name_prefix: str = " name="


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speakers: tuple[str, ...] = ("system",),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
    chars_per_part: int = 1 << 22,
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant and the others as named users.

    `turns` has `conv_id`, `turn`, `text` and the column named by `speaker_col`. Turn numbers are used only for
    ordering. `system_speakers` take the system role and get no view of their own. The result has one row per `conv_id`
    and `perspective`:

    - `text`: the rendered messages;
    - `turn_mask`: a per-message loss mask, true for assistant messages;
    - `loss_spans`: `start` and `end` of each assistant message body, including the end marker, as code point offsets
      into the full dialogue.

    A dialogue is split across rows only if it exceeds `turns_per_part` messages or `chars_per_part` characters. `parts`
    is the number of parts, `part` is the zero-based index, and `offset` is the part's position in the full text.

    Tied turns and duplicate rows are all kept and ordered deterministically by content. Null turns sort last, null
    text is treated as empty, a null or empty speaker becomes `unknown`, and rows with a null `conv_id` form one
    dialogue. A dialogue with only system speakers has one view, with a null perspective. Messages are never split or
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    message = F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce(
            F.nullif(F.col(speaker_col).cast("string"), F.lit("")),
            F.lit(UNKNOWN_SPEAKER),
        ).alias("speaker"),
        null_to_empty("text").alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    messages = turns.select(
        F.struct("conv_id").alias("dialogue"), message.alias("message")
    )
    is_large = (F.count("*") > turns_per_part) | (
        F.sum(F.length("message.text")) > chars_per_part
    )
    large_ids = materialize(
        messages.groupBy("dialogue").agg(is_large.alias("is_large")).filter("is_large")
    )
    formatted_messages = _format_messages(system_speakers, template)
    views = (
        messages.join(large_ids, "dialogue", "left_anti")
        .groupBy("dialogue")
        .agg(F.sort_array(F.collect_list("message")).alias("messages"))
        .withColumn("perspective", F.explode_outer(_participants(system_speakers)))
        .withColumns(
            {"part": F.lit(0), "parts": F.lit(1), "offset": F.lit(0).cast("long")}
        )
    )
    if not large_ids.isEmpty():
        parts = _split_dialogues(
            messages.join(large_ids, "dialogue", "left_semi"),
            turns_per_part,
            chars_per_part,
        )
        views = views.unionByName(
            _build_part_views(parts, system_speakers, formatted_messages)
        )
    return _render_views(views.withColumn("frames", formatted_messages))


def _participants(system_speakers: tuple[str, ...]) -> Column:
    return F.filter(
        F.array_distinct("messages.speaker"), lambda name: ~name.isin(*system_speakers)
    )


def _split_dialogues(
    messages: DataFrame, turns_per_part: int, chars_per_part: int
) -> DataFrame:
    """Split dialogues of any size into consecutive `messages` arrays, ordered within each dialogue by `stretch`."""
    # The row id is a tie-breaker, so that even identical rows can be sorted across tasks.
    numbered = messages.withColumn(
        "message", F.col("message").withField("row", F.monotonically_increasing_id())
    )
    blocks = assign_blocks(materialize(numbered), ["dialogue"], "message")
    sizes = {"turns": F.lit(1), "chars": F.length("message.text")}
    return materialize(
        with_window_columns(blocks, ["dialogue"], "message", sum_before=sizes)
        .groupBy(
            "dialogue",
            F.expr(f"turns div {turns_per_part} + chars div {chars_per_part}").alias(
                "stretch"
            ),
        )
        .agg(
            F.sort_array(F.collect_list(F.col("message").dropFields("row"))).alias(
                "messages"
            )
        )
    )


def _build_part_views(
    parts: DataFrame, system_speakers: tuple[str, ...], formatted_messages: Column
) -> DataFrame:
    """Build a view of each part for every participant in the full dialogue. The window runs over lengths, not texts."""
    participants = parts.select(
        "dialogue", F.explode(_participants(system_speakers)).alias("perspective")
    ).distinct()
    join_keys = ["dialogue", "stretch"]
    window = Window.partitionBy("dialogue", "perspective")
    return (
        parts.select(join_keys)
        .join(participants, "dialogue", "left")
        .join(parts, join_keys)
        .select(
            *join_keys,
            "perspective",
            F.length(_concat_messages(formatted_messages)).alias("length"),
        )
        .withColumns(
            {
                "part": F.row_number().over(window.orderBy("stretch")) - 1,
                "parts": F.count("*").over(window).cast("int"),
                "offset": F.sum("length").over(window.orderBy("stretch"))
                - F.col("length"),
            }
        )
        .join(parts, join_keys)
        .drop("stretch", "length")
    )


def _format_messages(
    system_speakers: tuple[str, ...], template: ChatTemplate
) -> Column:
    """Format `messages` from the row's `perspective` as structs of `head`, `body` and the loss mask flag `learned`."""

    def escape_markers(text: Column) -> Column:
        for marker in (template.start, template.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def format_message(message: Column) -> Column:
        is_assistant = message.speaker.eqNullSafe(F.col("perspective"))
        name = escape_markers(F.regexp_replace(message.speaker, r"\s", "_"))
        role = (
            F.when(is_assistant, "assistant")
            .when(message.speaker.isin(*system_speakers), "system")
            .otherwise(F.concat(F.lit(f"user{template.name_prefix}"), name))
        )
        return F.struct(
            F.concat(F.lit(template.start), role, F.lit("\n")).alias("head"),
            F.concat(escape_markers(message.text), F.lit(template.end)).alias("body"),
            is_assistant.alias("learned"),
        )

    return F.transform("messages", format_message)


def _concat_messages(formatted_messages: Column) -> Column:
    return F.array_join(
        F.transform(
            formatted_messages, lambda msg: F.concat(msg.head, msg.body, F.lit("\n"))
        ),
        "",
    )


def _render_views(views: DataFrame) -> DataFrame:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.position + F.length(message.head)
        end = start + F.length(message.body)
        spans = F.when(
            message.learned,
            F.array_append(acc.spans, F.struct(start.alias("start"), end.alias("end"))),
        )
        return F.struct(
            (end + 1).alias("position"), spans.otherwise(acc.spans).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start:long,end:long>>")
    initial_state = F.struct(
        F.col("offset").alias("position"), empty_spans.alias("spans")
    )
    return views.select(
        *["dialogue.conv_id", "perspective", "part", "parts", "offset"],
        _concat_messages(F.col("frames")).alias("text"),
        F.col("frames.learned").alias("turn_mask"),
        F.aggregate("frames", initial_state, accumulate_spans).spans.alias(
            "loss_spans"
        ),
    )
