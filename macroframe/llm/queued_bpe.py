"""Byte-level BPE for vocabularies in JSON: merges from a queue, over linked symbols.

Works from the file alone, without the library that made it, and gives the
same ids.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from macroframe.llm.texts import schema_with, slices, text_column

#: The pattern that splits texts before merges, as the vocabulary's format defines it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
BATCH_BYTES = 1 << 20
#: Split parts whose ids a task keeps, and the characters of the longest among them.
CACHED_PARTS, CACHED_CHARS = 1 << 20, 32


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary strings.

    Printable bytes of Latin-1 stand for themselves, all others for the
    characters from 256 on.
    """
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = (byte for byte in range(256) if byte not in own)
    return {byte: chr(byte) for byte in own} | {byte: chr(256 + k) for k, byte in enumerate(others)}


class Merges:
    """Merge rules in order of their rank: two symbols become one."""

    def __init__(self, rules: list[tuple[int, int, int]], symbols: int):
        self.width = symbols
        self.ranks = {left * symbols + right: rank for rank, (left, right, _) in enumerate(rules)}
        self.results = [result for _, _, result in rules]

    def apply(self, symbols: list[int]) -> list[int]:
        """``symbols`` after all merges, the lowest rank first and the leftmost of equal ones.

        The queue holds every pair that was ever adjacent, as its rank and
        place in one number.  A pair that has changed since is skipped when its
        turn comes.
        """
        width, ranks, size = self.width, self.ranks, len(symbols)
        before, behind = list(range(-1, size - 1)), list(range(1, size + 1))
        found = [ranks.get(left * width + right) for left, right in zip(symbols, symbols[1:], strict=False)]
        queue = [rank * size + at for at, rank in enumerate(found) if rank is not None]
        heapify(queue)
        while queue:
            rank, at = divmod(heappop(queue), size)
            right = behind[at]
            if symbols[at] < 0 or right >= size or ranks.get(symbols[at] * width + symbols[right]) != rank:
                continue
            symbol = self.results[rank]
            symbols[at], symbols[right] = symbol, -1
            after = behind[at] = behind[right]
            if after < size:
                before[after] = at
                if (rank := ranks.get(symbol * width + symbols[after])) is not None:
                    heappush(queue, rank * size + at)
            if (left := before[at]) >= 0 and (rank := ranks.get(symbols[left] * width + symbol)) is not None:
                heappush(queue, rank * size + left)
        return [symbol for symbol in symbols if symbol >= 0]


class Vocabulary:
    """A byte-level BPE vocabulary, from the text of its JSON file."""

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        ids: dict[str, int] = loaded["model"]["vocab"]
        self.added = {token["content"]: token["id"] for token in loaded["added_tokens"]}
        if any(token[flag] for token in loaded["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on their surroundings aren't supported")
        pairs = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in loaded["model"]["merges"]]
        self.merges = Merges([(ids[a], ids[b], ids[a + b]) for a, b in pairs], max(ids.values()) + 1)
        characters = byte_characters()
        self.byte_ids = [ids[characters[byte]] for byte in range(256)]
        values = {character: byte for byte, character in characters.items()}
        strings = {number: text for text, number in (ids | self.added).items()}
        self.bytes_of = {number: bytes(values[c] for c in text) if values.keys() >= set(text) else text.encode() for number, text in strings.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})").split if self.added else lambda text: [text]
        self.known: dict[str, tuple[int, ...]] = {}

    def part_ids(self, part: str) -> tuple[int, ...]:
        """Ids of one part of a split text."""
        ids = tuple(self.merges.apply([self.byte_ids[byte] for byte in part.encode()]))
        if len(part) <= CACHED_CHARS:
            if len(self.known) >= CACHED_PARTS:
                self.known.clear()
            self.known[part] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; added tokens written out in it count as themselves."""
        ids: list[int] = []
        known, part_ids = self.known, self.part_ids
        for place, between in enumerate(self.split_added(text)):
            if place % 2:
                ids.append(self.added[between])
            else:
                ids.extend(chain.from_iterable([known.get(part) or part_ids(part) for part in self.split(between)]))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings for ``ids`` one behind the other; bytes that are no text become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary_of(definition: str) -> Vocabulary:
    """The vocabulary, kept with its known parts for a worker's next tasks."""
    return Vocabulary(definition)


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with each row's whole ``text`` as ``token_ids`` (a new last column, replacing one of that name).

    Null and empty texts have no tokens.  Every other column stays as it is.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    kept = docs.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(shipped.value)
        for batch in batches:
            texts = text_column(batch, "text")
            for rows in slices(texts, BATCH_BYTES):
                ids = pa.array(map(vocabulary.encode, texts[rows].to_pylist()), pa.list_(pa.int32()))
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "token_ids"])

    return kept.mapInArrow(run, schema_with(kept.schema, "token_ids array<int>"))


def decode(tokens: DataFrame, definition: str) -> DataFrame:
    """``tokens`` with the text of each row's ``token_ids`` as ``decoded`` (a new last column); null ids give null."""
    shipped = tokens.sparkSession.sparkContext.broadcast(definition)
    kept = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(shipped.value)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("token_ids"))
            texts = pa.array((None if x.as_py() is None else vocabulary.decode(x.as_py()) for x in ids), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, schema_with(kept.schema, "decoded string"))


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of each text's ids and of the text decoded from them.

    The same as ``encode`` and ``decode``, but ids stay in the task that made
    them.  ``ids_sha256`` is over the decimal ids joined by commas.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(shipped.value)
        decimal = {number: str(number) for number in vocabulary.bytes_of}
        for batch in batches:
            texts, counts, id_digests, text_digests = text_column(batch, "text"), [], [], []
            for rows in slices(texts, BATCH_BYTES):
                for text in texts[rows].to_pylist():
                    ids = vocabulary.encode(text)
                    counts.append(len(ids))
                    id_digests.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                    text_digests.append(hashlib.sha256(vocabulary.decode(ids).encode()).hexdigest())
            columns = [pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
