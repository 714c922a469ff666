"""Collocations: phrases whose words occur together far more often than apart.

Words and phrases are counted in tiles.  Words are ranked by frequency, and
the pairs of two ranges of ranks form a tile.  Tiles that hold many pairs are
counted in a dense array addressed by the ranks, all others as sorted
coordinates.  Frequent pairs are ranked again and paired with the next word,
which gives phrases of three words, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from macroframe.llm.shared import written
from macroframe.llm.texts import mixed, salt, slices, text_bytes, text_column

#: Ranks on each side of a tile, and tiles on each side of the grid; other pairs are in no tile.
TILE, GRID = 1024, 15
#: A tile is counted densely from so many pairs on.
DENSE_PAIRS = TILE * TILE // 16
BATCH_BYTES = 2 << 20
#: 64-bit words of the bitmap of frequent phrases: 8 MB.
BITMAP_WORDS = 1 << 20
UNKNOWN_LANGUAGE = "und"
#: Parts of a language that are ranked on their own first.
LANGUAGE_PARTS = 64

_U = np.uint64


def _byte_kinds() -> np.ndarray:
    """0 for bytes of words, 1 for blanks between words, 2 for bytes that end a piece."""
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[[ord(" "), ord("\t")]] = 1
    kinds[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
    return kinds


KINDS = _byte_kinds()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The number of each word in a list of different words, its piece, and that list.

    Phrases stay within pieces, which end at punctuation, line breaks and the
    end of a text.
    """
    data, offsets = text_bytes(texts)
    kinds = KINDS[data]
    inside = kinds == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), pa.array([], pa.large_string())
    ends = np.append(0, np.cumsum(np.add.reduceat(inside, starts, dtype=np.int64)))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(LOWER[data[inside]]))
    coded = words.dictionary_encode()
    breaks = np.flatnonzero(kinds == 2)
    pieces = np.searchsorted(breaks, starts) + np.searchsorted(offsets, starts, side="right")
    return coded.indices.to_numpy().astype(np.int64), pieces, coded.dictionary


def word_keys(words: pa.Array, language: str, seed: int) -> np.ndarray:
    """A 64-bit key for each word of a language."""
    start = xxhash.xxh64_intdigest(language.encode(), seed)
    return np.fromiter((xxhash.xxh64_intdigest(word, start) for word in words.cast(pa.large_binary()).to_pylist()), _U, len(words))


def phrase_keys(words: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key for each phrase, given its words' keys by position."""
    key = words[0]
    for following in words[1:]:
        key = mixed(mixed(key + salt(1)) + following)
    return key


@dataclass
class Frequent:
    """The frequent phrases of one length: the first ranks exactly, all others as a bitmap.

    Phrases that share a bit with a frequent one pass too; their counts drop
    them later.
    """

    keys: np.ndarray
    ranks: np.ndarray
    bits: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each key (-1 without one), and whether it may be frequent."""
        ranks = np.full(len(keys), -1)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            ranks = np.where(self.keys[at] == keys, self.ranks[at], -1)
        word, bit = keys % _U(len(self.bits)), keys >> _U(58)
        return ranks, (ranks >= 0) | ((self.bits[word.astype(np.int64)] >> bit) & _U(1) == 1)


def pair_counts(left: np.ndarray, right: np.ndarray, left_ranks: np.ndarray, right_ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every different pair of ``left`` and ``right`` and how often it occurs.

    Both hold small numbers; the ranks are those of each number, or -1.
    """
    left_ranks, left_at = _own_ranks(left_ranks)
    right_ranks, right_at = _own_ranks(right_ranks)
    x, y = left_ranks[left], right_ranks[right]
    tile = np.where((x >= 0) & (y >= 0), x // TILE * GRID + y // TILE, GRID * GRID).astype(np.uint8)
    order = np.argsort(tile, kind="stable")
    ends = np.cumsum(np.bincount(tile, minlength=GRID * GRID + 1))
    found, sparse = [], []
    for number, end in enumerate(ends):
        at = order[ends[number - 1] if number else 0 : end]
        if number == GRID * GRID or len(at) < DENSE_PAIRS:
            sparse.append(at)
            continue
        totals = np.bincount(x[at] % TILE * TILE + y[at] % TILE)
        cells = np.flatnonzero(totals)
        row, column = number // GRID * TILE + cells // TILE, number % GRID * TILE + cells % TILE
        found.append((left_at[row], right_at[column], totals[cells]))
    at = np.concatenate(sparse)
    coordinates = np.sort(left[at] * len(right_ranks) + right[at])
    first = np.flatnonzero(np.append(True, coordinates[1:] != coordinates[:-1])[: len(coordinates)])
    pairs = coordinates[first]
    found.append((pairs // max(1, len(right_ranks)), pairs % max(1, len(right_ranks)), np.diff(first, append=len(coordinates))))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _own_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ranks`` with each rank left to one number only, and the number of each rank."""
    number = np.arange(len(ranks))
    at = np.full(GRID * TILE, -1)
    at[ranks[ranks >= 0]] = number[ranks >= 0]
    return np.where((ranks >= 0) & (at[ranks] == number), ranks, -1), at


def phrase_counts_of(texts: pa.Array, language: str, seed: int, frequent: list[Frequent]) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the words of every phrase one word longer than the longest in ``frequent``, and its count.

    Phrases with a part that isn't frequent may be left out.
    """
    codes, pieces, words = split_words(texts)
    keys = word_keys(words, language, seed)
    word_ranks, known = frequent[0].look_up(keys)
    units, members, ranks = codes, [keys], word_ranks  # the phrase at each place, its words' keys, its rank
    usable = known[codes]
    for size in range(2, len(frequent) + 2):
        whole = np.zeros(len(codes), dtype=bool)  # places where a phrase of this size starts
        whole[: len(codes) - size + 1] = pieces[: len(codes) - size + 1] == pieces[size - 1 :]
        whole[:-1] &= usable[:-1] & usable[1:]
        at = np.flatnonzero(whole)
        last = codes[at + size - 1]
        if size == len(frequent) + 1:
            left, right, totals = pair_counts(units[at], last, ranks, word_ranks)
            return [*(member[left] for member in members), keys[right]], totals
        pairs, number = np.unique(units[at] * len(keys) + last, return_inverse=True)
        members = [*(member[pairs // len(keys)] for member in members), keys[pairs % len(keys)]] if len(pairs) else [np.empty(0, dtype=_U)] * size
        ranks, known = frequent[size - 1].look_up(phrase_keys(members))
        units, usable = np.zeros(len(codes), dtype=np.int64), np.zeros(len(codes), dtype=bool)
        units[at], usable[at] = number, known[number]
    raise ValueError("no frequent words given")


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """Bounded runs of a batch's texts, each in one language."""
    texts, languages = text_column(batch, "text"), text_column(batch, "lang")
    for part in slices(texts, BATCH_BYTES):
        for language in languages[part].unique():
            yield language.as_py(), texts[part].filter(pa.compute.equal(languages[part], language))


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """``key``, ``lang``, ``word`` and ``n`` of every word of every language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, texts in by_language(batch):
                codes, _, words = split_words(texts)
                columns = [pa.array(word_keys(words, language, seed).view(np.int64)), pa.array([language] * len(words), pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, words.cast(pa.string()), pa.array(np.bincount(codes, minlength=len(words)))], ["key", "lang", "word", "n"])

    return docs.mapInArrow(run, "key long, lang string, word string, n long").groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


def frequent_phrases(phrases: DataFrame) -> Frequent:
    """What tasks need to know of the phrases in ``phrases``, whose ``words`` are arrays of keys.

    Counts are put in classes of a sixteenth of a doubling; the most frequent
    classes that together fit the grid are ranked.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).flatten().to_numpy().view(_U).reshape(len(batch), -1)
            keys = phrase_keys(list(words.T)) if len(batch) else np.empty(0, dtype=_U)
            word = (keys % _U(BITMAP_WORDS)).astype(np.int64)
            bit = _U(1) << (keys >> _U(58))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(1), pa.array(word), pa.array(bit.view(np.int64))], ["key", "n", "word", "bit"])

    keys = phrases.select("words", "n").mapInArrow(keyed, "key long, n long, word long, bit long")
    level = F.floor(F.log2("n") * 16)
    room, least = GRID * TILE, None
    for step, size in keys.groupBy(level).count().orderBy(F.desc(level)).collect():  # a thousand classes at most
        room -= size
        if room < 0:
            break
        least = step
    top = keys.where(level >= least).select("key", "n").toArrow() if least is not None else pa.table({"key": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    top_keys = top["key"].to_numpy().view(_U)
    ranks = np.empty(len(top_keys), dtype=np.int64)
    ranks[np.lexsort((top_keys, -top["n"].to_numpy()))] = np.arange(len(top_keys))
    order = np.argsort(top_keys)
    bits = np.zeros(BITMAP_WORDS, dtype=_U)
    bitmap = keys.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits[bitmap["word"].to_numpy()] = bitmap["bits"].to_numpy().view(_U)
    return Frequent(top_keys[order], ranks[order], bits)


def count_phrases(docs: DataFrame, seed: int, frequent: list[Frequent], least: int) -> DataFrame:
    """``words`` (their keys) and ``n`` of every phrase one word longer than those in ``frequent`` that occurs ``least`` times."""
    names = [f"w{k}" for k in range(len(frequent) + 1)]
    shipped = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, texts in by_language(batch):
                words, totals = phrase_counts_of(texts, language, seed, shipped.value)
                yield pa.RecordBatch.from_arrays([*(pa.array(word.view(np.int64)) for word in words), pa.array(totals)], [*names, "n"])

    counted = docs.mapInArrow(run, ", ".join(f"{name} long" for name in [*names, "n"]))
    return counted.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(F.array(*names).alias("words"), "n")


def cohesion(a: Column, l: Column, r: Column) -> Column:
    """1,000,000 a² / (l r), rounded down, in exact arithmetic."""
    a, l, r = (x.cast("decimal(15,0)") for x in (a, l, r))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)


def runs_within(phrases: DataFrame, size: int) -> DataFrame:
    """``words`` of every run of ``size`` words inside the phrases, and the whole phrase's ``n``."""
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return phrases.select(F.explode(F.transform(starts, lambda at: F.slice("words", at, size))).alias("words"), "n")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each ``lang`` by how much their words belong together.

    Phrases have two to ``longest`` words and occur ``least`` times or more.
    ``a`` is a phrase's count.  Cutting it in two gives parts that occur ``l``
    and ``r`` times; its ``score`` is the lowest of ``cohesion`` over all cuts,
    at the first of equal ones.  A phrase is dropped if a longer one that
    contains it has ``covered_percent`` of its count.  ``n`` counts all words of
    the language.  Equal scores rank by ``a``, then by phrase.

    Null texts are empty, a null ``lang`` is ``und``, repeated rows count each
    time, and an empty table gives no rows.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    for seed in count():
        words = written(count_words(docs, seed), "words")
        if words.groupBy("key").count().where("count > 1").isEmpty():  # else two words share a key
            break

    levels = [words.where(F.col("n") >= least).select(F.array("key").alias("words"), "n")]
    frequent: list[Frequent] = []
    for size in range(2, longest + 1):
        frequent.append(frequent_phrases(levels[-1]))
        levels.append(written(count_phrases(docs, seed, frequent, least), f"phrases-{size}"))
    counts, phrases = levels[0], levels[1]
    for level in levels[1:]:
        counts = counts.union(level)
    for level in levels[2:]:
        phrases = phrases.union(level)

    length = F.size("words")
    cuts = phrases.withColumnRenamed("n", "a").withColumn("k", F.explode(F.sequence(F.lit(1), length - 1)))
    cuts = cuts.withColumns({"head": F.slice("words", F.lit(1), F.col("k")), "tail": F.slice("words", F.col("k") + 1, length)})
    cuts = cuts.join(counts.toDF("head", "l"), "head").join(counts.toDF("tail", "r"), "tail")
    lowest = F.min(F.struct(cohesion(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("words", "a").agg(lowest.alias("cut")).select("words", "a", "cut.*")

    for size in range(2, longest):
        part = runs_within(phrases.where(length > size), size)
        longer = part.groupBy("words").agg(F.max("n").alias("longer"))
        scored = scored.join(longer, "words", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))).drop("longer")

    spelt = scored.select("words", F.posexplode("words").alias("place", "key")).join(words.select("key", "lang", "word"), "key")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"])
    spelt = spelt.groupBy("words").agg(F.first("lang").alias("lang"), F.array_join(in_order, " ").alias("phrase"))
    ranked = scored.join(spelt, "words").withColumn("part", F.pmod(F.hash("phrase"), F.lit(LANGUAGE_PARTS)))
    for group in (["lang", "part"], ["lang"]):  # the best of each part first, so no task ranks a whole language
        best_first = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
