"""Chats as training text: spans of turns found by comparing renderings of successive prefixes."""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
#: Anything that turns (role, text) into one string. Nothing else is known about it.
Template = Callable[[list[Turn]], str]

#: Stands for a text when looking for where the template puts it; a character of private use.
PROBE = "\ue000"
#: Strings that mark turns here or in other common templates, each as its first character and the rest.
CONTROL = re.compile(r"(<|\[)(\\*)(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])")
#: Rows are handed on once they hold this many characters or rows.
BATCH_CHARS, BATCH_ROWS = 4 << 20, 2_000
SPANS = "array<struct<turn:int,role:string,start:int,end:int,text_start:int,text_end:int>>"


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string, so that none is left."""
    return CONTROL.sub(r"\1\2\\\3", text) if "<" in text or "[" in text else text  # most have neither


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def marked_turns(turns: list[Turn]) -> str:
    """Each turn between ``<|im_start|>`` with its role and ``<|im_end|>``."""
    role = lambda name: escape(name).replace("\\", "\\\\").replace("\n", "\\n")
    return "".join(f"<|im_start|>{role(name)}\n{escape(text)}<|im_end|>\n" for name, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given."""
    line = lambda name: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL)
    return [(unescape(line(name)), unescape(text)) for name, text in found]


def turn_spans(template: Template, turns: list[Turn]) -> tuple[str, list[dict] | None]:
    """The formatted chat and where each turn and its text stand in it.

    Renders one turn more each time.  What the output has gained is that
    turn's span; its text's place shows when a probe is rendered instead.  A
    template that changes what it has written before, or hides the probe,
    gives no spans.
    """
    before, spans = template([]) if turns else "", []
    start = len(before)
    for k, (role, _) in enumerate(turns):
        after = template(turns[: k + 1])
        probed = template([*turns[:k], (role, PROBE)])
        at = probed.find(PROBE, start)
        if not after.startswith(before) or not probed.startswith(before) or at < 0:
            return template(turns), None
        span = {"turn": k, "role": role, "start": start, "end": len(after)}
        spans.append(span | {"text_start": at, "text_end": len(after) - (len(probed) - at - 1)})
        before, start = after, len(after)
    return before, spans


def format_chats(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """``conv_id``, ``n_turns``, ``formatted`` and ``spans`` of every conversation in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows go by
    turn, repeated ones by role and text.  Null roles and texts are empty, a
    null ``conv_id`` is a conversation too.  ``spans`` counts code points and
    is null where the template rewrites history.  A conversation is one value
    of the result, so it is put together in one task; comparing prefixes
    takes time with the square of its turns.  ``format_turns`` is for long ones.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, chat in zip(*batch.columns, strict=True):
                pairs = [(t["role"], t["text"]) for t in chat.as_py()]
                formatted, spans = turn_spans(template, pairs)
                rows.append({"conv_id": conv_id.as_py(), "n_turns": len(pairs), "formatted": formatted, "spans": spans})
            yield pa.RecordBatch.from_pylist(rows, schema)

    whole = pa.int32()
    span = pa.struct([("turn", whole), ("role", pa.string()), ("start", whole), ("end", whole), ("text_start", whole), ("text_end", whole)])
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()), ("spans", pa.list_(span))])
    small = chats.select(F.col("conv_id").cast("long").alias("conv_id"), "turns")
    return small.mapInArrow(run, f"conv_id long, n_turns long, formatted string, spans {SPANS}")


def turn_pieces(template: Template, turns: Iterable[Turn], reach: int | None = 1) -> Iterator[dict]:
    """What each turn adds to the formatted chat, found by rendering the turns before it without and with it.

    Without a ``reach`` these are all turns before it, so successive prefixes
    are compared whole, as any template needs that counts turns or looks far
    back; else they are the last ``reach``.  The pieces joined are the
    formatted chat, and ``text_start`` and ``text_end`` are the place of the
    turn's text in its piece.  These are null for a turn that makes the
    template change those before it.
    """
    held: deque[Turn] = deque(maxlen=None if reach is None else max(reach, 1))
    after = template([])
    for k, (role, text) in enumerate(turns):
        before = after if reach is None else template([*held])
        after, probed = template([*held, (role, text)]), template([*held, (role, PROBE)])
        at = probed.find(PROBE, len(before))
        start = len(before) if k else 0
        if after.startswith(before) and probed.startswith(before) and at >= 0:
            yield {"role": role, "piece": after[start:], "text_start": at - start, "text_end": len(after) - (len(probed) - at - 1) - start}
        else:
            yield {"role": role, "piece": None, "text_start": None, "text_end": None}
        held.append((role, text))


def format_turns(turns: DataFrame, template: Template = marked_turns, reach: int | None = 1) -> DataFrame:
    """``conv_id``, ``role``, ``piece``, ``text_start`` and ``text_end`` of every turn.

    ``turns`` and its odd rows are read as by ``format_chats``.  A
    conversation's rows stay together and in order, and pass as a stream.
    Without a ``reach`` each turn is found by comparing whole prefixes of its
    conversation, which takes time with the square of the turns.  Very long
    chats can do with ``reach`` turns at a time, if the template's turns
    neither depend on nor change any further before them.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[dict]:
            for conv_id, chat in groupby(rows_of(batches), itemgetter(0)):
                for piece in turn_pieces(template, (row[1:] for row in chat), reach):
                    yield {"conv_id": conv_id} | piece

        return batches_of(pieces(), schema, "piece")

    schema = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("piece", pa.string()), ("text_start", pa.int32()), ("text_end", pa.int32())])
    return in_order.drop("turn").mapInArrow(run, "conv_id long, role string, piece string, text_start int, text_end int")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batches_of(rows: Iterator[dict], schema: pa.Schema, text: str | None = None) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded size, counting the characters of column ``text``."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text] or "") if text else 0
        if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def chat_digests(pieces: DataFrame, learned: str = "assistant") -> DataFrame:
    """What chats hold that ``format_turns`` made with ``marked_turns``, read back from the formatted text.

    ``turns_sha256`` is over role, line break, text, line break of every
    turn.  The loss mask covers the texts of the role ``learned``;
    ``loss_chars`` and ``loss_sha256`` are of what it covers, unescaped.
    """

    def digests(conv_id: int | None, chat: Iterator[tuple]) -> dict:
        all_turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, speaker, piece, start, end in chat:
            for role, text in read_turns(piece):
                all_turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            if speaker == learned:
                masked = unescape(piece[start:end])
                loss.update(masked.encode())
                loss_chars += len(masked)
            formatted_chars += len(piece)
        return {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": all_turns.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss.hexdigest(),
            "formatted_chars": formatted_chars,
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of((digests(*chat) for chat in groupby(rows_of(batches), itemgetter(0))), schema)

    names = {"conv_id": "long", "n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long"}
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in names.items()])
    return pieces.select("conv_id", "role", "piece", "text_start", "text_end").mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in names.items()))
