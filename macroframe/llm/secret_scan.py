"""Secrets in texts: keyword prefilter, anchored patterns near hits, checksum validation."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from macroframe.llm.texts import text_column

#: Words before an assigned secret, in either case, and the pattern anchored at them.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_CHARS = 6
#: Cloud access key ids.
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
ACCESS_CHARS = 20
#: Long hexadecimal keys. They have no keyword, so the run itself is searched for.
HEX = re.compile(r"[0-9a-f]{24,}")
#: Prefixes of service tokens whose last six characters are the CRC-32 of the thirty before, in base 62.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Kinds in the order in which spans that start together are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "checked")
REPLACEMENT = "[secret]"

Span = tuple[str, int, int]


def keyword_automaton():
    """An Aho-Corasick automaton that gives each keyword's kind and length."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_WORDS), ("access", ("akia",)), ("checked", CHECKED_PREFIXES)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE_62[digit] + digits
    return digits


def find_secrets(automaton, text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` in code points, by start and then kind.

    The automaton runs over the text with A-Z as a-z; each hit is matched
    once against its kind's pattern, anchored there.  Matches of a kind never
    overlap: the leftmost wins, even if it is then dropped as too short.
    """
    lowered = text.lower() if text.isascii() else text.encode().lower().decode()
    hits = sorted((end - length + 1, kind) for end, (kind, length) in automaton.iter(lowered))
    found = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)  # where each kind may match again
    for start, kind in hits:
        pattern = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind]
        if start < free[kind] or not (match := pattern.match(text, start)):
            continue
        free[kind] = match.end()
        if (
            kind == "assign" and len(match[2]) >= ASSIGN_CHARS
            or kind == "access" and len(match[0]) >= ACCESS_CHARS
            or kind == "checked" and checksum(match[1]) == match[2]
        ):
            found.append((kind, match.start(), match.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every row's whole ``text``: one row per row of ``docs``.

    ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``n_checked``, ``spans``
    (``kind:start:end``, comma-joined) and ``base_sha256``, the digest of the
    spans of the first three kinds.  Null and empty texts hold none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in batches:
            rows = []
            for text in text_column(batch, "text"):
                spans = find_secrets(automaton, text.as_py())
                base = listed([s for s in spans if s[0] in BASE_KINDS])
                counts = [sum(s[0] == kind for s in spans) for kind in KINDS]
                rows.append((*counts, listed(spans), hashlib.sha256(base.encode()).hexdigest()))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_assign", "n_access", "n_hex", "n_checked", "spans", "base_sha256"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_assign long, n_access long, n_hex long, n_checked long, spans string, base_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def redact_text(text: str, spans: list[Span]) -> str:
    """``text`` with every stretch covered by spans replaced by one marker."""
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], REPLACEMENT]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with all secrets in ``text`` replaced by ``[secret]``.

    ``n_chars``, if there is one, becomes the new length where a text
    changed.  Rows, other columns and null texts stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            clean = [t and redact_text(t, find_secrets(automaton, t)) for t in texts]
            batch = batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))
            if (size := batch.schema.get_field_index("n_chars")) >= 0:
                changed = pa.array([a != b for a, b in zip(texts, clean, strict=True)], pa.bool_())
                lengths = pc.utf8_length(batch.column(at)).cast(batch.schema.field(size).type)
                batch = batch.set_column(size, batch.schema.field(size), pc.if_else(changed, lengths, batch.column(size)))
            yield batch

    return docs.mapInArrow(run, docs.schema)
