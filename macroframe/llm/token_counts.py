"""Exact token counts of whole texts, long ones through overlapping chunks."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from macroframe.llm.texts import slices, text_column

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
BATCH_BYTES = 1 << 20
#: Counts of words kept by a task before it starts anew.
KNOWN_WORDS = 500_000
#: A space that may share a run of white space with the characters around it.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


def load_tokenizer(definition: str):
    """A tokenizer from its JSON text that neither cuts nor pads and reports plain offsets."""
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def word_starts(encoding, shift: int) -> dict[int, int]:
    """Where each pre-token starts in the text, with the number of tokens before it."""
    starts, previous = {}, object()
    for k, (word, (begin, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
        if word != previous:
            starts.setdefault(begin + shift, k)
        previous = word
    return starts


def count_long(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, from chunks that each reach ``overlap`` characters into the next.

    Pre-tokens are matched left to right without looking back, and merges
    stay inside them.  So once two chunks start a pre-token at the same
    character, they agree from there on, and the count moves over to the
    later chunk.  Starts near the end of the earlier chunk don't count: the
    cut could have made them.  Without a common start the earlier chunk is
    encoded again with twice the overlap, up to the end of the text.
    """
    unsure = 3 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    encode = lambda begin, end: tokenizer.encode(text[begin:end], add_special_tokens=False)
    begin, later, reach = 0, chunk, overlap
    own = encode(begin, later + reach)
    total, done = 0, 0  # tokens before the last splice; tokens of this chunk before it
    while later + reach < len(text):
        following = encode(later, later + reach + chunk)
        before, after = word_starts(own, begin), word_starts(following, later)
        common = [p for p in after if p in before and p <= later + reach - unsure]
        if common:
            splice = min(common)
            total += before[splice] - done
            done = after[splice]
            begin, later, own = later, later + reach + chunk - overlap, following
            reach = overlap
        else:
            reach *= 2
            own = encode(begin, later + reach)
    return total + len(own) - done


class WordCounts:
    """Token counts of texts of ordinary length, each distinct word encoded once.

    The byte-level split always starts a pre-token at a single space, so the
    text's tokens are those of its parts cut there.  Texts with longer runs
    of white space, and tokenizers that split otherwise, are encoded whole.
    """

    def __init__(self, tokenizer, definition: str) -> None:
        rules = json.loads(definition)
        special = rules.get("added_tokens") or []
        self.tokenizer, self.known = tokenizer, {}
        self.by_word = (
            (rules.get("pre_tokenizer") or {}).items() >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
            and not rules.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in special)
        )

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return self.encoded(texts)
        parts = [None if LOOSE_SPACE.search(t) else t.replace(" ", "\0 ").split("\0") if "\0" not in t else None for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list({w for words in parts if words for w in words if w not in self.known})
        self.known.update(zip(new, self.encoded(new), strict=True))
        whole = iter(self.encoded([t for t, words in zip(texts, parts, strict=True) if words is None]))
        return [next(whole) if words is None else sum(map(self.known.__getitem__, words)) for words in parts]


def count_tokens(docs: DataFrame, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole ``text``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer; special
    strings in texts count as the tokenizer's defaults say, and no begin or
    end tokens are added.  Null and empty texts have no bytes or tokens.
    Repeated rows each give a row; other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shipped.value)
        count_short = WordCounts(tokenizer, shipped.value)
        for batch in batches:
            texts, counts = text_column(batch, "text"), []
            for rows in slices(texts, BATCH_BYTES):
                part = texts[rows].to_pylist()
                short = iter(count_short([t for t in part if len(t) <= chunk]))
                counts += [next(short) if len(t) <= chunk else count_long(tokenizer, t, chunk, overlap) for t in part]
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return docs.select("doc_id", "text").mapInArrow(count, schema)
