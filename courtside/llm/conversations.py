"""Format conversations for training, with marks for what the model is to learn."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.chat_template import compile_template

CONTROLS = ("<s>", "</s>", "[ROLE]", "[/ROLE]", "[INST]", "[/INST]")
TEMPLATE = """\
{% for turn in turns %}<s>[ROLE]{{ turn.role | escape }}[/ROLE]\
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}\
{% else %}[INST]{{ turn.text | escape }}[/INST]{% endif %}</s>{% endfor %}"""
# A conversation goes on in a new row after this many characters, at the end of a turn.
PART_CHARS = 1 << 18
_BATCH_ROWS = 500


@dataclass(frozen=True)
class ControlStrings:
    """Escapes control strings inside texts by a backslash after their first character.

    A text that already has backslashes there gets one more, so unescaping gives every text
    back.  No control string may hold a backslash, or the first character of any control
    string elsewhere than at its start; then none can begin inside another.
    """

    strings: Sequence[str] = CONTROLS

    def __post_init__(self) -> None:
        first = {s[:1] for s in self.strings}
        if any(len(s) < 2 or "\\" in s or first & set(s[1:]) for s in self.strings):
            raise ValueError("control strings must have two characters, no backslash, and must not overlap")

    def _pattern(self, least: int) -> str:
        return "|".join(f"{re.escape(s[0])}(?=\\\\{{{least},}}{re.escape(s[1:])})" for s in self.strings)

    def escape(self, text: str) -> str:
        return re.sub(self._pattern(0), lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(f"({self._pattern(1)})\\\\", r"\1", text)


def read_turns(text: str, controls: ControlStrings = ControlStrings()) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in a part formatted with ``TEMPLATE``."""
    turn = re.compile(r"<s>\[ROLE\](.*?)\[/ROLE\](?:\[INST\](.*?)\[/INST\]|(.*?))</s>", re.S)
    for match in turn.finditer(text):
        yield controls.unescape(match[1]), controls.unescape(match[3] if match[2] is None else match[2])


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: Sequence[str] = CONTROLS,
                         id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", part_chars: int = PART_CHARS) -> DataFrame:
    """Rows (id, part, formatted, learned) with each conversation's text in order of ``part``.

    ``learned`` lists the character ranges (start, stop) of the part that lie in generation
    blocks.  Turns are ordered by number, nulls first, then by role and text; repeated rows
    are repeated turns.  Null roles and texts are empty; turns without id form one
    conversation.  Turns are sorted by Spark and rendered as they stream by, so memory does
    not grow with a conversation.
    """
    marks = ControlStrings(tuple(controls))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def render(batches):
        run = compile_template(template, marks.escape)
        names = ["id", "part", "formatted", "learned"]
        kind = None

        def rows():
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("id").type
                yield from zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text")))

        done: list[tuple] = []

        def ready() -> pa.RecordBatch:
            columns = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.string(), spans))], names)

        for name, group in groupby(rows(), key=lambda r: r[0]):
            pieces, learned, size, part, waiting = [], [], 0, 0, 0
            for piece in run({"turns": ({"role": r, "text": t} for _, r, t in group)}):
                if piece is not None:
                    text, learn = piece
                    if learn and text:
                        learned.append({"start": size, "stop": size + len(text)})
                    pieces.append(text)
                    size += len(text)
                elif size >= part_chars:
                    done.append((name, part, "".join(pieces), learned))
                    yield ready()
                    pieces, learned, size, part = [], [], 0, part + 1
            if size or not part:
                done.append((name, part, "".join(pieces), learned))
                waiting = sum(len(d[2]) for d in done[-1:])
            if len(done) >= _BATCH_ROWS or waiting >= part_chars:
                yield ready()
        if done:
            yield ready()

    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    schema = f"id {rows.schema['id'].dataType.simpleString()}, part long, formatted string, learned array<struct<start:bigint,stop:bigint>>"
    return (rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").drop("turn")
            .mapInArrow(render, schema).withColumnRenamed("id", id_col))
