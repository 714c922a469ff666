"""Benchmark passages in training texts, found with suffix arrays over the texts' words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroframe.llm.shared import written
from macroframe.llm.texts import schema_with, slices, text_column, word_hashes

WINDOW = 13
#: Text bytes whose suffixes are sorted together.
SHARD_BYTES = 8 << 20
#: Bytes of benchmark text sent to the executors at a time; a larger benchmark takes several passes.
BLOCK_BYTES = 4 << 20
#: Documents go if at least one word in so many is part of a benchmark passage.
SHARE = 20

_U = np.uint64
_PACKED = 4  # words whose 16-bit codes make one sort key


@dataclass(frozen=True)
class Beside:
    """Places of windows in items, sorted by window and by the word on one side of the place."""

    words: np.ndarray  # the distinct words there, 0 at an item's end
    keys: np.ndarray  # window and word number of each place
    order: np.ndarray

    @classmethod
    def of(cls, window: np.ndarray, word: np.ndarray) -> Beside:
        words, number = np.unique(word, return_inverse=True)
        keys = window * (len(words) + 1) + number
        order = np.argsort(keys, kind="stable")
        return cls(words, keys[order], order)


@dataclass(frozen=True)
class Windows:
    """The distinct windows of one length, and the items that hold them."""

    size: int
    words: np.ndarray  # uint64, one row of ``size`` word hashes per window
    first: np.ndarray  # where each window's places begin in the order of ``before`` and ``after``
    item: np.ndarray
    offset: np.ndarray
    before: Beside
    after: Beside


def windows_of(items: pa.Array, window: int) -> list[Windows]:
    """All runs of ``window`` words of every item, or the whole of a shorter one, by length."""
    words, bounds = word_hashes(items)
    lengths = np.diff(bounds)
    found = []
    for size in np.unique(np.minimum(lengths[lengths > 0], window)):
        held = np.flatnonzero(lengths >= window if size == window else lengths == size)
        counts = lengths[held] - size + 1
        item = np.repeat(held, counts)
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        rows = words[(bounds[item] + offset)[:, None] + np.arange(size)]
        distinct, same = np.unique(rows, axis=0, return_inverse=True)
        first = np.insert(np.cumsum(np.bincount(same, minlength=len(distinct))), 0, 0)
        at, end = bounds[item] + offset, bounds[item] + offset + size
        before = np.where(offset > 0, words[np.maximum(at - 1, 0)], _U(0))
        after = np.where(end < bounds[item + 1], words[np.minimum(end, len(words) - 1)], _U(0))
        found.append(Windows(int(size), distinct, first, item, offset, Beside.of(same, before), Beside.of(same, after)))
    return found


def sort_keys(words: np.ndarray) -> np.ndarray:
    """Four 16-bit word codes from each position on, as one integer that sorts like them."""
    codes = np.zeros(len(words) + _PACKED, dtype=_U)
    codes[: len(words)] = np.where(words == 0, _U(0), np.maximum(words >> _U(48), _U(1)))
    return sum(codes[k : k + len(words)] << _U(48 - 16 * k) for k in range(_PACKED))


def suffix_array(keys: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by their next ``depth`` words; only ties are sorted further."""
    order = np.argsort(keys, kind="stable")
    tied = keys[order[1:]] == keys[order[:-1]]
    for k in range(_PACKED, depth, _PACKED):
        among = np.flatnonzero(np.append(tied, False) | np.insert(tied, 0, False))
        if not len(among):
            break
        group = np.cumsum(~np.insert(tied, 0, False))[among]
        further = key_at(keys, order[among] + k)
        order[among] = order[among][np.lexsort((further, group))]
        after = key_at(keys, order + k)
        tied &= after[1:] == after[:-1]
    return order


def key_at(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The keys there, 0 behind the end."""
    return np.where(positions < len(keys), keys[np.minimum(positions, len(keys) - 1)], _U(0))


def bound(keys: np.ndarray, order: np.ndarray, wanted: np.ndarray, size: int, after: bool) -> np.ndarray:
    """Binary search for all windows at once: how many suffixes sort before them, or up to them."""
    low, high = np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), len(order), dtype=np.int64)
    for _ in range(len(order).bit_length()):
        open_ = low < high
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)]
        less, same = np.zeros(len(wanted), dtype=bool), np.ones(len(wanted), dtype=bool)
        for level, k in enumerate(range(0, size, _PACKED)):
            unused = _U(16 * max(0, k + _PACKED - size))
            here, there = key_at(keys, at + k) >> unused, wanted[:, level] >> unused
            less |= same & (here < there)
            same &= here == there
        right = less | same if after else less
        low = np.where(open_ & right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """So many numbers from each start on, one range after another."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def occurrences(words: np.ndarray, keys: np.ndarray, order: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``words`` each window occurs: positions and window numbers."""
    size = windows.size
    codes = np.zeros((len(windows.words), size + 2 * _PACKED), dtype=_U)
    codes[:, :size] = np.maximum(windows.words >> _U(48), _U(1))
    wanted = np.stack([sum(codes[:, k + j] << _U(48 - 16 * j) for j in range(_PACKED)) for k in range(0, size, _PACKED)], axis=1)
    low, high = (bound(keys, order, wanted, size, after) for after in (False, True))
    counts = high - low
    which, at = np.repeat(np.arange(len(counts)), counts), order[ranges(low, counts)]
    for k in range(size):  # codes are short; whole hashes decide
        same = (at + k < len(words)) & (words[np.minimum(at + k, len(words) - 1)] == windows.words[which, k])
        at, which = at[same], which[same]
    return at, which


def match_ends(at: np.ndarray, which: np.ndarray, word: np.ndarray, windows: Windows, beside: Beside) -> np.ndarray:
    """Item, diagonal and text position of every match's last window on one side.

    ``word`` stands on that side of each occurrence in the text.  A match ends
    where the item has another word there, or none; places with the same word
    are skipped together, so long repetitive matches aren't listed window by
    window.
    """
    number = np.searchsorted(beside.words, word)
    known = (word != 0) & (beside.words[np.minimum(number, len(beside.words) - 1)] == word)
    key = which * (len(beside.words) + 1) + np.where(known, number, len(beside.words))
    low, high = (np.searchsorted(beside.keys, key, side) for side in ("left", "right"))
    start, end = windows.first[which], windows.first[which + 1]
    place = beside.order[np.concatenate([ranges(start, low - start), ranges(high, end - high)])]
    at = np.concatenate([np.repeat(at, low - start), np.repeat(at, end - high)])
    item, diagonal = windows.item[place], at - windows.offset[place]
    line = np.lexsort((at, diagonal, item))
    return np.stack([item[line], diagonal[line], at[line]])


def match_texts(texts: pa.Array, benchmark: list[Windows]) -> tuple[np.ndarray, np.ndarray]:
    """Word counts, and all longest matches by text: text, item, text word, item word, length."""
    words, bounds = word_hashes(texts)
    lengths = np.diff(bounds)
    apart = np.arange(len(lengths))
    shard = np.zeros(len(words) + len(lengths), dtype=_U)  # a 0 behind each text keeps matches inside it
    starts = bounds[:-1] + apart
    shard[np.arange(len(words)) + np.repeat(apart, lengths)] = words
    keys = sort_keys(shard)
    order = suffix_array(keys, max((w.size for w in benchmark), default=0))
    runs = []
    for windows in benchmark:
        at, which = occurrences(shard, keys, order, windows)
        item, diagonal, begin = match_ends(at, which, np.where(at > 0, shard[at - 1], _U(0)), windows, windows.before)
        last = match_ends(at, which, shard[np.minimum(at + windows.size, len(shard) - 1)], windows, windows.after)[2]
        text = np.searchsorted(starts, begin, side="right") - 1  # the n-th first window belongs to the n-th last one
        runs.append(np.stack([text, item, begin - starts[text], begin - diagonal, last - begin + windows.size]))
    matches = np.concatenate(runs, axis=1) if runs else np.zeros((5, 0), dtype=np.int64)
    return lengths, matches[:, np.argsort(matches[0], kind="stable")]


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """``item_id`` and ``text`` of the benchmark in blocks of at most about ``block_bytes``."""
    schema = pa.schema([("item_id", pa.int64() if benchmark.schema["item_id"].dataType.typeName() in ("long", "integer") else pa.string()), ("text", pa.large_string())])
    rows, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        rows.append(row.asDict())
        size += 4 * len(row.text)
        if size >= block_bytes:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Longest verbatim matches of benchmark items in every row's whole ``text``.

    Returns the columns of ``docs`` with ``n_words``, ``n_hit`` (words inside a
    match) and ``matches`` (``item_id``, ``text_word``, ``item_word``,
    ``n_words``; word positions from 0), in place of columns of these names.
    A match has ``window`` words at least, or is the whole of a shorter item.
    Words are runs of ASCII letters and digits, in either case, and of all
    characters outside ASCII.  Null and empty texts have no words; items
    without words match nothing.

    Each task sorts the suffixes of a few megabytes of texts at a time and
    looks every benchmark suffix up by binary search, so texts are never
    shuffled.  The benchmark goes to the executors in blocks of bounded
    size, one pass over the texts for each, written before the next begins.
    """
    found = docs.drop("n_words", "n_hit", "matches")
    parts = []
    for number, items in enumerate(benchmark_blocks(benchmark, block_bytes)):
        if number:
            found = written(found, "matches")
        parts.append(f"__matches_{number}")
        found = match_block(found, items, window, parts[-1])
    columns = [c for c in found.columns if c not in (*parts, "__words")]
    return found.withColumn("matches", F.array_sort(F.concat(*parts), by_text_word)).select(
        *columns, F.col("__words").alias("n_words"), hit_words(F.col("matches")).alias("n_hit"), "matches"
    )


def by_text_word(a, b):
    return (a["text_word"] - b["text_word"]).cast("int")


def hit_words(matches):
    """Length of the union of the matches, which are sorted by their first word."""
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))

    def add(state, match):
        end = match["text_word"] + match["n_words"]
        new = F.greatest(F.lit(0), end - F.greatest(state["end"], match["text_word"]))
        return F.struct(F.greatest(state["end"], end).alias("end"), (state["hit"] + new).alias("hit"))

    return F.aggregate(matches, zero, add, lambda state: state["hit"])


def match_block(docs: DataFrame, items: pa.RecordBatch, window: int, name: str) -> DataFrame:
    """``docs`` with the matches of one block of items as column ``name``, and ``__words``."""
    shipped = docs.sparkSession.sparkContext.broadcast(items)
    kept = docs.drop("__words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = shipped.value.column(0)
        windows = windows_of(shipped.value.column(1), window)
        for batch in batches:
            texts = text_column(batch, "text")
            for rows in slices(texts, SHARD_BYTES):
                n_words, (text, item, *numbers) = match_texts(texts[rows], windows)
                ends = pa.array(np.searchsorted(text, np.arange(len(n_words) + 1)), pa.int32())
                match = pa.StructArray.from_arrays([ids.take(pa.array(item)), *map(pa.array, numbers)], ["item_id", "text_word", "item_word", "n_words"])
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(n_words), pa.ListArray.from_arrays(ends, match)], [*part.schema.names, "__words", name]
                )

    id_type = "long" if pa.types.is_integer(items.schema.types[0]) else "string"
    matches = f"array<struct<item_id:{id_type},text_word:long,item_word:long,n_words:long>>"
    return kept.mapInArrow(run, schema_with(kept.schema, f"__words long, {name} {matches}"))


def contaminated(n_hit, n_words, share: int = SHARE):
    """Whether at least one word in ``share`` is part of a benchmark passage."""
    return (n_hit > 0) & (share * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows whose text is contaminated; columns stay as they are."""
    found = find_matches(docs.select(F.struct("*").alias("row"), "text"), benchmark, window)
    return found.where(~contaminated(F.col("n_hit"), F.col("n_words"))).select("row.*")
