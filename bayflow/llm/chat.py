"""Formatting conversations for fine-tuning, proven by a round trip. Only built-in functions are used.

The grammar is ``(start role "\\n" content end "\\n")*``, where role and content hold no control string and ``&#N;``
stands for a character that would be mistaken for markup. A turn is rendered as it is and parsed again. While what
comes back differs from the source, it is rendered with more escaping. So ordinary text is never altered, and no text
can forge a turn.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.llm.text import null_to_empty
from bayflow.operators.ordered import with_global_row_number
from bayflow.operators.relational import broadcast_if_small
from bayflow.workspace import checkpoint_dataframe


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around a turn, and further control strings of the tokenizer that content mustn't spell."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<|endoftext|>",)

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[^&#;\d\n][^\n]*", control) for control in self._controls
        ):
            raise ValueError(
                "A control string must be one line that doesn't begin with &, #, ; or a digit"
            )

    @property
    def _controls(self) -> list[str]:
        return [self.start, self.end, *self.reserved]

    @property
    def _markup(self) -> list[str]:
        """The characters that can be escaped in content, the escape character first."""
        return ["&", *sorted({control[0] for control in self._controls})]

    def parse(self, text: Column) -> Column:
        """The turns of a formatted text as ``role`` and ``content``, unescaped. What breaks the grammar is null."""
        end = re.escape(self.end)
        any_control = "|".join(map(re.escape, self._controls))

        def turn(chunk: Column) -> Column:
            body = F.substring_index(chunk, self.end, 1)
            role = F.substring_index(body, "\n", 1)
            content = F.get(F.split(body, "\n", 2), 1)
            is_whole = (
                (F.get(F.split(chunk, end, 2), 1) == "\n")
                & body.contains("\n")
                & ~body.rlike(any_control)
            )
            return F.when(
                is_whole, _turn_struct(self.unescape(role), self.unescape(content))
            )

        chunks = F.filter(
            F.split(text, re.escape(self.start)), lambda _, place: place > 0
        )
        return F.when(
            text.startswith(self.start) | (text == ""), F.transform(chunks, turn)
        )

    def unescape(self, text: Column) -> Column:
        for character in ["\n", *reversed(self._markup)]:
            text = F.replace(
                text, F.lit(_escape_control_string(character)), F.lit(character)
            )
        return text

    def render(self, role: Column, content: Column) -> Column:
        """A turn with the least escaping that parses back: none, the control strings, or every markup character."""
        attempts = []
        for conflicts in ([], self._controls, self._markup):
            head = _escape(role, [*conflicts, "\n"] if conflicts else [])
            text = F.concat(
                F.lit(self.start),
                head,
                F.lit("\n"),
                _escape(content, conflicts),
                F.lit(f"{self.end}\n"),
            )
            attempts.append(
                F.when(self.parse(text) == F.array(_turn_struct(role, content)), text)
            )
        return F.coalesce(*attempts)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples with a loss mask.

    The result has ``conv_id``, ``part``, ``text`` and ``loss_spans``: the ``start`` (from 0) and ``length``, in code
    points, of the content of each turn of the ``trained_roles``. A conversation of over ``max_turns`` turns goes on in
    further parts, whose texts concatenate to the whole, so no task gathers more. Each finished text is parsed once
    more, and the job fails rather than return one that differs from its source.

    A null role or text is empty. Turns without a number come last; ties are ordered by role and text, and repeated
    rows stay. Rows without ``conv_id`` form one conversation. Other columns are ignored, and no rows give no rows.
    """
    rows = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("content"),
    )
    source = F.transform(
        "turns", lambda turn: _turn_struct(turn["role"], turn["content"])
    )
    rendered = _split_conversations(rows, max_turns).withColumn(
        "rendered",
        F.transform(
            "turns", lambda turn: template.render(turn["role"], turn["content"])
        ),
    )
    mismatch = F.raise_error(
        F.format_string("Conversation %s doesn't parse back", "conv_id")
    )
    return rendered.withColumn("text", F.array_join("rendered", "")).select(
        "conv_id",
        "part",
        F.when(template.parse(F.col("text")) == source, F.col("text"))
        .otherwise(mismatch)
        .alias("text"),
        _loss_spans(template, trained_roles).alias("loss_spans"),
    )


def _split_conversations(rows: DataFrame, max_turns: int) -> DataFrame:
    """The ordered ``turns`` of each ``conv_id`` and ``part``. Long ones are numbered by a range partitioning."""
    turns = F.sort_array(
        F.collect_list(F.struct("unnumbered", "turn", "role", "content"))
    ).alias("turns")

    def in_one_part(short: DataFrame) -> DataFrame:
        return short.groupBy("conv_id").agg(F.lit(0).cast("long").alias("part"), turns)

    # Inside a struct, a null id joins like any other.
    keyed = rows.withColumn("key", F.struct("conv_id"))
    long = checkpoint_dataframe(
        keyed.groupBy("key").count().filter(F.col("count") > max_turns).drop("count")
    )
    if long.isEmpty():
        return in_one_part(rows)
    long = broadcast_if_small(long)
    placed = with_global_row_number(keyed.join(long, "key", "left_semi"), rows.columns)
    firsts = checkpoint_dataframe(
        placed.groupBy("key").agg(F.min("position").alias("first"))
    )
    part = F.floor((F.col("position") - F.col("first")) / max_turns).alias("part")
    in_parts = (
        placed.join(broadcast_if_small(firsts), "key")
        .groupBy("conv_id", part)
        .agg(turns)
    )
    return in_one_part(keyed.join(long, "key", "left_anti")).unionByName(in_parts)


def _loss_spans(template: ChatTemplate, trained_roles: Sequence[str]) -> Column:
    def measured(turn: Column, text: Column) -> Column:
        trained = turn["role"].isin(list(trained_roles))
        return F.struct(
            trained.alias("trained"),
            F.instr(text, "\n").alias("head"),
            F.length(text).alias("length"),
        )

    def advance(so_far: Column, turn: Column) -> Column:
        span = F.struct(
            (so_far["offset"] + turn["head"]).alias("start"),
            (turn["length"] - turn["head"] - len(template.end) - 1).alias("length"),
        )
        spans = F.when(
            turn["trained"], F.array_append(so_far["spans"], span)
        ).otherwise(so_far["spans"])
        return F.struct(
            (so_far["offset"] + turn["length"]).alias("offset"), spans.alias("spans")
        )

    nothing = F.struct(
        F.lit(0).alias("offset"),
        F.array().cast("array<struct<start:int,length:int>>").alias("spans"),
    )
    return F.aggregate(F.zip_with("turns", "rendered", measured), nothing, advance)[
        "spans"
    ]


def _turn_struct(role: Column, content: Column) -> Column:
    return F.struct(role.alias("role"), content.alias("content"))


def _escape_control_string(conflict: str) -> str:
    return f"&#{ord(conflict[0])};{conflict[1:]}"


def _escape(text: Column, conflicts: Sequence[str]) -> Column:
    for conflict in conflicts:
        text = F.replace(text, F.lit(conflict), F.lit(_escape_control_string(conflict)))
    return text
