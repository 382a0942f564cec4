"""Format conversations as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dealflow.llm.batches import iter_rows, limit_arrow_batch_size, to_record_batches
from dealflow.llm.columns import coalesce_empty
from dealflow.llm.template_compiler import CompiledTemplate

TURNS_PER_PART = 1024

_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "earlier_turns": pa.int64(),
        "later_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control strings handled by its ``escape`` filter.

    Escaping doubles backslashes and inserts one after the first character of each control string, so a message
    can't inject turn delimiters and :func:`unescape` restores it exactly.
    """

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, object] = field(default_factory=dict)

    def compile(self) -> CompiledTemplate:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        prefix_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        escape_pattern = re.compile("|".join([r"\\", *prefix_patterns]))
        return CompiledTemplate(
            self.template,
            self.constants,
            {"escape": partial(escape_pattern.sub, r"\g<0>\\")},
        )


def unescape(text: str) -> str:
    """Reverse the ``escape`` template filter."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


INSTRUCTION_FORMAT = ChatFormat(
    template="""
        {{- bos_token -}}
        {%- for message in messages -%}
            {%- set content = message.content | escape -%}
            {%- if message.role == 'user' -%}
                [INST] {{ content }} [/INST]
            {%- elif message.role == 'assistant' -%}
                {{ ' ' }}{% generation %}{{ content }}{% endgeneration %}{{ eos_token }}
            {%- else -%}
                [ROLE]{{ message.role | escape }}[/ROLE] {{ content ~ eos_token }}
            {%- endif -%}
        {%- endfor -%}
    """,
    control_strings=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    constants={"bos_token": "<s>", "eos_token": "</s>"},
)
_INSTRUCTION_TURN_PATTERN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?)</s>|\[ROLE\](?P<role>.*?)\[/ROLE\] (?P<other>.*?)</s>",
    re.DOTALL,
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, earlier_turns, later_turns, text, loss_spans)``.

    ``loss_spans`` are the ranges inside ``generation`` tags, as end-exclusive code point offsets. Turns are
    numbered from 0. A conversation with at most ``turns_per_part`` turns produces one row. A longer one is
    rendered in parts across several tasks; concatenate them in ``earlier_turns`` order to get the full text.

    A null role or text is treated as empty. Ties on ``turn`` are broken by role and then text, null turns sort
    last, and duplicate rows are all rendered. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored. Text is never truncated, and empty input produces empty output.
    """
    chat_format.compile()
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    section = F.floor(F.col("turn") / turns_per_part).alias("section")
    text_cols = (
        F.make_valid_utf8(coalesce_empty(name)).alias(name) for name in ("role", "text")
    )
    normalized_df = limit_arrow_batch_size(turns).select(
        F.col("conv_id").cast("bigint"), section, "turn", *text_cols
    )

    conv_window = Window.partitionBy("conv_id")
    running_count = F.sum("count").over(
        conv_window.orderBy(F.asc_nulls_last("section"))
    )
    count_cols = {
        "earlier": running_count - F.col("count"),
        "total": F.sum("count").over(conv_window),
    }
    headers_df = (
        normalized_df.groupBy("conv_id", "section")
        .count()
        .withColumns(count_cols)
        .drop("count")
    )

    # Each section's header row sorts before its turns and holds their offset within the conversation.
    sections_df = normalized_df.unionByName(
        headers_df, allowMissingColumns=True
    ).repartition("conv_id", "section")
    sort_cols = (
        "conv_id",
        "section",
        F.asc_nulls_last("total"),
        F.asc_nulls_last("turn"),
        "role",
        "text",
    )
    sorted_df = sections_df.sortWithinPartitions(*sort_cols).select(
        "conv_id", "section", "earlier", "total", "role", "text"
    )
    return sorted_df.mapInArrow(
        partial(_render_sections, chat_format, turns_per_part),
        from_arrow_schema(_PART_SCHEMA),
    )


def summarize_formatted(parts: DataFrame) -> DataFrame:
    """Parse and summarize :data:`INSTRUCTION_FORMAT` text for round-trip validation of its content and loss mask.

    Returns, per conversation: ``n_turns``, a digest over each turn's newline-terminated role and text, the length
    and digest of the unescaped text in the loss spans, and ``formatted_chars``.
    """
    is_single_part = (F.col("earlier_turns") == 0) & (F.col("later_turns") == 0)
    # Digests are order-dependent, so sort each conversation's parts. They are streamed one at a time.
    multipart_df = (
        parts.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "earlier_turns")
    )
    texts_df = (
        parts.where(is_single_part)
        .union(multipart_df)
        .select("conv_id", "text", "loss_spans")
    )
    return texts_df.mapInArrow(_summarize, from_arrow_schema(_SUMMARY_SCHEMA))


def parse_instruction_text(text: str) -> Iterator[tuple[str, str]]:
    """Yield each turn's role and original text from a full or partial conversation in :data:`INSTRUCTION_FORMAT`."""
    position = len("<s>") if text.startswith("<s>") else 0
    while position < len(text):
        match = _INSTRUCTION_TURN_PATTERN.match(text, position)
        if match is None:
            raise ValueError(f"no turn starts at character {position}")
        yield (
            unescape(match["role"]) if match.lastgroup == "other" else match.lastgroup
        ), unescape(match[match.lastgroup])
        position = match.end()


def _render_sections(
    chat_format: ChatFormat, turns_per_part: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    template = chat_format.compile()

    def render_parts() -> Iterator[tuple]:
        for (conv_id, _), rows in groupby(iter_rows(batches), key=itemgetter(0, 1)):
            earlier_turns, total_turns = next(rows)[2:4]
            while messages := [
                {"role": role, "content": text}
                for *_, role, text in islice(rows, turns_per_part)
            ]:
                later_turns = total_turns - earlier_turns - len(messages)
                yield conv_id, earlier_turns, later_turns, *template.render(
                    messages, earlier_turns, later_turns
                )
                earlier_turns += len(messages)

    return to_record_batches(render_parts(), _PART_SCHEMA)


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summarize_conversation(conv_id: int | None, parts: Iterator[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, spans in parts:
            for role, content in parse_instruction_text(text):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars = loss_chars + len(loss_text)
            formatted_chars = formatted_chars + len(text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    return to_record_batches(
        (
            summarize_conversation(*group)
            for group in groupby(iter_rows(batches), key=itemgetter(0))
        ),
        _SUMMARY_SCHEMA,
    )
