"""Format conversations as training texts with a loss mask, using a compiled chat template."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from curbflow.llm.batches import Batches, map_batches
from curbflow.llm.template_compiler import ListSlice, Template
from curbflow.llm.template_syntax import TemplateError
from curbflow.llm.words import text_or_empty
from curbflow.operators.joins import join_lookup
from curbflow.operators.running import with_preceding_aggregates
from curbflow.sources.scratch import materialize

TURNS_PER_PIECE = 1000
ROWS_PER_BATCH = 128

INSTRUCTION_TEMPLATE = """
{{- bos_token -}}
{%- for message in messages -%}
    {%- set text = message.content | escape -%}
    {%- if message.role == 'user' -%}
        [INST]{{ text }}[/INST]
    {%- elif message.role == 'assistant' -%}
        [REPLY]{% generation %}{{ text }}{{ eos_token if learn_to_stop }}{% endgeneration -%}
        {{ eos_token if not learn_to_stop }}
    {%- else -%}
        [ROLE]{{ message.role | escape }}[TEXT]{{ text }}[/TEXT]
    {%- endif -%}
{%- endfor -%}
{{ '[REPLY]' if add_generation_prompt -}}
"""
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[TEXT]",
    "[/TEXT]",
)

_TURN_PATTERN = re.compile(
    r"(?s)\[INST](?P<user>.*?)\[/INST]|\[REPLY](?P<assistant>.*?)</s>|\[ROLE](.*?)\[TEXT](.*?)\[/TEXT]"
)

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "piece": pa.int64(),
        "text": pa.string(),
        "loss_spans": _SPANS_TYPE,
        "error": pa.string(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_TURN_ORDER = ["is_unplaced", "turn", "role", "content"]


class Escaper:
    r"""Reversibly escapes control strings in text: ``[INST]`` becomes ``[\INST]``, and ``\`` is doubled."""

    def __init__(self, control_strings: Iterable[str]):
        patterns = [r"\\"]
        for control in control_strings:
            if len(control) < 2 or "\\" in control:
                raise ValueError(
                    f"a control string needs two characters and no backslash: {control!r}"
                )
            patterns.append(f"{re.escape(control[0])}(?={re.escape(control[1:])})")
        self._starts = re.compile("|".join(patterns))

    def escape(self, text: str) -> str:
        return self._starts.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


def instruction_template(
    learn_to_stop: bool = False, add_generation_prompt: bool = False
) -> Template:
    """Return the built-in template. With ``learn_to_stop``, the loss mask includes each reply's EOS token."""
    options = {
        "learn_to_stop": learn_to_stop,
        "add_generation_prompt": add_generation_prompt,
    }
    constants = {"bos_token": "<s>", "eos_token": "</s>", **options}
    return Template(
        INSTRUCTION_TEMPLATE, constants, {"escape": Escaper(CONTROL_STRINGS).escape}
    )


def format_conversations(
    turns: DataFrame, template: Template, turns_per_piece: int = TURNS_PER_PIECE
) -> DataFrame:
    """Render each ``conv_id`` with the template, returning its ``text`` and ``loss_spans`` in code points.

    The template receives ``messages``, each with a ``role`` and ``content`` (nulls become empty strings),
    sorted by ``turn`` with nulls last, then by role and text. Duplicate rows are kept, and rows with a null
    id form one conversation. If the template raises ``TemplateError``, the row has an ``error`` and no text.

    A conversation normally yields one row with ``piece`` 0. One with more than ``turns_per_piece`` turns is
    split into pieces that are rendered in parallel and concatenate to the full text. This requires a template
    that only loops over ``messages``, like the built-in one; other templates receive whole conversations.
    """
    return _format_pieces(turns, template, turns_per_piece)[0]


def _format_pieces(
    turns: DataFrame, template: Template, turns_per_piece: int
) -> tuple[DataFrame, bool]:
    """Return the formatted pieces and whether any conversation was split."""

    def render(pieces: Iterable[dict]) -> Iterator[dict]:
        for piece in pieces:
            messages = piece["messages"]
            if piece["total"]:
                messages = ListSlice(
                    messages, piece["piece"] * turns_per_piece, piece["total"]
                )
            try:
                piece["text"], piece["loss_spans"] = template.render(messages=messages)
            except TemplateError as error:
                piece["error"] = str(error)
            yield piece

    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.isnull("turn").alias("is_unplaced"),
        "turn",
        text_or_empty("role"),
        text_or_empty().alias("content"),
    )
    turn_counts = rows.groupBy("conv_id").agg(F.count("*").alias("total"))
    long_conversations = materialize(
        turn_counts.where(F.col("total") > turns_per_piece)
    )
    is_split = (
        template.loop_over("messages") is not None and not long_conversations.isEmpty()
    )
    if is_split:
        rows = _assign_pieces(rows, long_conversations, turns_per_piece)
    else:
        rows = rows.withColumns({"piece": F.lit(0), "total": F.lit(0)})

    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))
    messages = F.transform(
        sorted_turns, lambda turn: turn.dropFields("is_unplaced", "turn")
    ).alias("messages")
    return (
        _map_rows(
            rows.groupBy("conv_id", "piece", "total").agg(messages),
            render,
            _FORMATTED_SCHEMA,
        ),
        is_split,
    )


def _assign_pieces(
    turns: DataFrame, long_conversations: DataFrame, turns_per_piece: int
) -> DataFrame:
    """Add each turn's ``piece`` index and its conversation's ``total`` turn count (both 0 if not split)."""
    with_totals = join_lookup(
        turns, long_conversations, ["conv_id"], F.struct("turn", "content"), "left"
    )
    block = F.struct(
        "is_unplaced", F.floor(F.col("turn") / TURNS_PER_PIECE).alias("stretch")
    )
    indexed = with_preceding_aggregates(
        with_totals.dropna(subset="total"),
        ["conv_id"],
        _TURN_ORDER,
        block,
        {"place": F.lit(1)},
    )
    split = indexed.withColumn("piece", F.floor(F.col("place") / turns_per_piece))
    return split.unionByName(
        with_totals.where("total IS NULL"), allowMissingColumns=True
    ).fillna(0, ["piece", "total"])


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Parse a text in the built-in format, yielding each turn's role and content."""
    for turn in _TURN_PATTERN.finditer(text):
        yield turn.lastgroup or Escaper.unescape(turn[3]), Escaper.unescape(
            turn[turn.lastindex]
        )


def audit_formatting(
    turns: DataFrame, turns_per_piece: int = TURNS_PER_PIECE
) -> DataFrame:
    """Format conversations, parse them back, and fingerprint each one's turns and the text in its loss spans.

    Hashing is sequential, so the pieces of a long conversation are streamed in order through a single task.
    """
    pieces, is_split = _format_pieces(turns, instruction_template(), turns_per_piece)
    if is_split:
        pieces = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return _map_rows(pieces, _fingerprint_conversations, _AUDIT_SCHEMA)


def _fingerprint_conversations(pieces: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_pieces in groupby(pieces, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for text, spans in map(itemgetter("text", "loss_spans"), conv_pieces):
            lines = [f"{role}\n{content}\n" for role, content in parse_turns(text)]
            loss_text = "".join(
                Escaper.unescape(text[span["start"] : span["end"]]) for span in spans
            )
            turns_hash.update("".join(lines).encode())
            loss_hash.update(loss_text.encode())
            for name, part in zip(counts, (lines, loss_text, text)):
                counts[name] += len(part)
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterable[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    def transform_batches(batches: Batches) -> Batches:
        results = transform(row for batch in batches for row in batch.to_pylist())
        while rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(df, transform_batches, from_arrow_schema(schema))
