"""Formatting conversations with a template, and finding every turn in the outcome.

A template is a black box that turns a list of turns into text. To find where each turn
went, growing prefixes of the conversation are rendered and each output is compared with
the one before: what is new belongs to the last turn. If an output does not begin with
the previous one, the template rewrites history, and no span of it can be trusted.

The turns of a conversation are ordered by turn number, then role and text; repeated rows
stay repeated. Null roles, texts and ids count as values of their own, rendered as empty.
Conversations are spread over the tasks by id and rendered one at a time, so a task holds
one conversation and one batch of rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
Template = Callable[[list[Turn], str | None], str]

CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<|role|>", "<|text|>", "<|end|>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_ESCAPE = re.compile(r"\\(\\?)")


def escape(text: str) -> str:
    """Break every control string by a backslash after its first character; double other backslashes."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPE.sub(r"\1", text)


def marked_turns(turns: list[Turn], opened: str | None = None) -> str:
    """The default template. ``opened`` adds the beginning of a turn of that role."""
    text = "<s>" + "".join(f"<|role|>{escape(r)}<|text|>{escape(t)}<|end|>" for r, t in turns)
    return text if opened is None else f"{text}<|role|>{escape(opened)}<|text|>"


def locate_turns(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """The rendered conversation, and for each turn where it starts, where its text starts and
    ends, and where it ends; None if the template rewrites history."""
    text, spans = template([], None), []
    for n, (role, _) in enumerate(turns):
        opened, longer = template(turns[:n], role), template(turns[: n + 1], None)
        closing = len(template([*turns[:n], (role, "")], None)) - len(opened)
        if not (opened.startswith(text) and longer.startswith(opened)) or closing < 0:
            return template(turns, None), None
        spans.append((len(text), len(opened), len(longer) - closing, len(longer)))
        text = longer
    return text, spans


SPAN = "struct<role:string,start:int,text_start:int,text_end:int,end:int,loss:boolean>"


def format_conversations(
    turns: DataFrame, template: Template = marked_turns, trained_roles: tuple[str, ...] = ("assistant",)
) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``formatted``, ``spans`` of its turns in order
    (positions in code points; ``loss`` marks texts to train on) and ``rewrites_history``."""
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    kind = rows.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = chain.from_iterable(zip(*(b[c].to_pylist() for c in ("conv_id", "role", "text"))) for b in batches)
        out: list[dict] = []
        size = 0
        for conv_id, group in groupby(each, key=lambda row: row[0]):
            talk = [(role or "", text or "") for _, role, text in group]
            text, spans = locate_turns(talk, template)
            found = [
                dict(zip(("role", "start", "text_start", "text_end", "end", "loss"), (role, *span, role in trained_roles)))
                for (role, _), span in zip(talk, spans or [])
            ]
            out.append({"conv_id": conv_id, "formatted": text, "spans": found, "rewrites_history": spans is None})
            size += len(text)
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(out, schema=arrow)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    integers = ("start", "text_start", "text_end", "end")
    span = pa.struct([("role", pa.string()), *((c, pa.int32()) for c in integers), ("loss", pa.bool_())])
    arrow = pa.schema(
        [
            ("conv_id", pa.string() if kind.simpleString() == "string" else pa.int64()),
            ("formatted", pa.string()),
            ("spans", pa.list_(span)),
            ("rewrites_history", pa.bool_()),
        ]
    )
    schema = f"conv_id {'string' if kind.simpleString() == 'string' else 'long'}, formatted string, spans array<{SPAN}>, rewrites_history boolean"
    return rows.mapInArrow(run, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, read from their text alone by their spans.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_sha256`` and
    ``loss_chars`` all text to train on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for conv_id, text, spans in zip(*(b[c].to_pylist() for c in ("conv_id", "formatted", "spans"))):
                turns, loss, n_loss = hashlib.sha256(), hashlib.sha256(), 0
                for s in spans:
                    said = unescape(text[s["text_start"] : s["text_end"]])
                    role = unescape(text[s["start"] : s["text_start"]].split("<|role|>")[1].removesuffix("<|text|>"))
                    turns.update(f"{role}\n{said}\n".encode())
                    if s["loss"]:
                        loss.update(said.encode())
                        n_loss += len(said)
                out.append((conv_id, len(spans), turns.hexdigest(), n_loss, loss.hexdigest(), len(text)))
            columns = list(zip(*out)) if out else [[]] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    is_text = formatted.schema["conv_id"].dataType.simpleString() == "string"
    types = [pa.string() if is_text else pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    kinds = ["string" if t == pa.string() else "long" for t in types]
    return formatted.select("conv_id", "formatted", "spans").mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds))))
