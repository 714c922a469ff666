"""Byte-level BPE: texts to token ids and back, long texts in overlapping chunks."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from macroframe.llm.texts import schema_with, slices, text_column

#: The pattern that splits texts before merges, as published with the ranks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a pre-token that can decide where it ends.
LOOKAHEAD = 3
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
BATCH_BYTES = 1 << 20


def load_encoding(rank_lines: bytes):
    """The encoder for a rank file, without special tokens."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[str]:
    """Cut a text only between pre-tokens, so that its pieces encode to the whole text's ids.

    Each chunk is split by the pattern on its own and reaches ``overlap``
    characters into the next.  The split never looks back, so from the first
    pre-token that both chunks start at the same character they agree, and
    the cut goes there, though not behind white space, which splits otherwise
    at the end of a piece.  If they share none, the earlier chunk is split again
    with twice the overlap.
    """
    splits = regex.compile(SPLIT_PATTERN)
    starts = lambda begin, end: {m.start() + begin for m in splits.finditer(text[begin:end])}
    cuts, begin, later, reach = [0], 0, chunk, overlap
    own = starts(begin, later + reach)
    while later + reach < len(text):
        following = starts(later, later + reach + chunk)
        common = [p for p in own & following if p <= later + reach - LOOKAHEAD and not text[p - 1].isspace()]
        if common:
            cuts.append(min(common))
            begin, later, own = later, later + reach + chunk - overlap, following
            reach = overlap
        else:
            reach *= 2
            own = starts(begin, later + reach)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def encode_batch(encoding, texts: list[str], chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[list[int]]:
    """Token ids of each whole text."""
    for text in texts:
        if len(text) <= chunk:
            yield encoding.encode_ordinary(text)
        else:
            yield [i for piece in pieces(text, chunk, overlap) for i in encoding.encode_ordinary(piece)]


def encode(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """``docs`` with each row's whole ``text`` as ``token_ids`` (a new last column, replacing one of that name).

    Null and empty texts have no tokens.  Every other column stays as it is.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(rank_lines)
    kept = docs.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(shipped.value)
        for batch in batches:
            texts = text_column(batch, "text")
            for rows in slices(texts, BATCH_BYTES):
                ids = pa.array(encode_batch(encoding, texts[rows].to_pylist()), pa.list_(pa.int32()))
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "token_ids"])

    return kept.mapInArrow(run, schema_with(kept.schema, "token_ids array<int>"))


def decode(tokens: DataFrame, rank_lines: bytes) -> DataFrame:
    """``tokens`` with the bytes that each row's ``token_ids`` stand for as ``decoded`` (a new last column).

    Ids are looked up and their bytes joined; null ids give null.
    """
    shipped = tokens.sparkSession.sparkContext.broadcast(rank_lines)
    kept = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(shipped.value)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("token_ids"))
            raw = pa.array((None if x.as_py() is None else encoding.decode_bytes(x.as_py()) for x in ids), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, raw], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, schema_with(kept.schema, "decoded binary"))


def round_trip_digests(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of each text's ids and of the bytes decoded from them.

    The same encoding and decoding as ``encode`` and ``decode``, but ids stay
    in the task that made them; only digests leave it.  ``ids_sha256`` is
    over the decimal ids joined by one space.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(rank_lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(shipped.value)
        decimal = [str(i) for i in range(encoding.n_vocab)]
        for batch in batches:
            texts, rows_out = text_column(batch, "text"), []
            for rows in slices(texts, BATCH_BYTES):
                for ids in encode_batch(encoding, texts[rows].to_pylist()):
                    joined = " ".join(map(decimal.__getitem__, ids)).encode()
                    decoded = encoding.decode_bytes(ids)
                    rows_out.append((len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            counts, id_digests, text_digests = zip(*rows_out, strict=True) if rows_out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
