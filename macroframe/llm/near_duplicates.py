"""Near-duplicate texts: ProbMinHash signatures, banding, exact verification, connected groups."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from macroframe.llm.shared import written
from macroframe.llm.texts import mixed, salt, shingle_hashes, slices, text_column, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts of similarity 0.8 share one of these bands with a probability of 0.9993.
BANDS, BAND_ROWS = 24, 6
#: Texts of each band that the others are compared with: one at first, then more by those still apart.
CENTRES = (1, 8)
#: Texts on either side that one task compares at a time.
BLOCK_TEXTS = 2_000
BATCH_BYTES = 2 << 20
#: 64-bit words of the bitmap that spares texts a shuffle: 2 MB.
BITMAP_WORDS = 1 << 18

_U = np.uint64


def distinct_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, in order of both."""
    shingles, text = shingle_hashes(*word_hashes(texts), size)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return text[new], shingles[new]


def signatures(text: np.ndarray, shingles: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """For each text and register, the shingle that arrives first; 0 for texts without shingles.

    Every distinct shingle is a Poisson process of the same rate, however
    often its text repeats it; its points fall on random registers, the same
    for equal shingles everywhere.  Two texts then agree on a register with a
    probability equal to the Jaccard similarity of their sets of shingles,
    which is what pairs are verified by.  Points later than a text's last
    register to fill can't matter, so each process ends at a time by which
    all registers likely are full; texts where one isn't get twice the time.
    """
    found = np.zeros((n_texts, registers), dtype=_U)
    total = np.bincount(text, minlength=n_texts)
    enough = np.log(registers) + 3
    open_ = total > 0
    while open_.any():
        limit = np.where(open_, enough * registers / np.maximum(total, 1), -1.0)
        at = np.flatnonzero(open_[text])
        owner, shingle, time = text[at], shingles[at], np.zeros(len(at))
        slots, times, arrived = [], [], []
        point = 0
        while len(owner):
            point += 1
            random = mixed(shingle + salt(point + 1000))
            time = time - np.log(((random >> _U(11)) + _U(1)) * 2.0**-53)
            early = time <= limit[owner]
            owner, shingle, time, random = owner[early], shingle[early], time[early], random[early]
            slots.append(owner * registers + (mixed(random) % _U(registers)).astype(np.int64))
            times.append(time)
            arrived.append(shingle)
        slot, time, shingle = np.concatenate(slots), np.concatenate(times), np.concatenate(arrived)
        first = np.full(n_texts * registers, np.inf)
        np.minimum.at(first, slot, time)
        winner = time == first[slot]
        found.reshape(-1)[slot[winner]] = shingle[winner]
        open_ &= np.isinf(first.reshape(n_texts, registers)).any(axis=1)
        enough *= 2
    return found


def band_hashes(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` registers, different for each band."""
    factors = mixed(np.arange(1, bands * rows + 1, dtype=_U))
    return mixed((mixed(signature ^ factors) * (factors | _U(1))).reshape(-1, bands, rows).sum(axis=2, dtype=_U))


def with_bands(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``copy`` (a digest of the text) and ``bands``; both null for texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for part in slices(texts, BATCH_BYTES):
                text, shingles = distinct_shingles(texts[part])
                n = part.stop - part.start
                hashes = band_hashes(signatures(text, shingles, n, bands * rows), bands, rows)
                ends = np.arange(n + 1, dtype=np.int32) * bands
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.ravel().view(np.int64)))
                some = pa.array(np.bincount(text, minlength=n) > 0)
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], batch.column(1)[part], some, lists], ["doc_id", "copy", "words", "bands"])

    rows_in = docs.select("doc_id", F.md5(F.encode("text", "utf-8")).alias("copy"), "text")
    signed = rows_in.mapInArrow(run, "doc_id long, copy string, words boolean, bands array<long>")
    return signed.select("doc_id", F.when(F.col("words"), F.col("copy")).alias("copy"), F.when(F.col("words"), F.col("bands")).alias("bands"))


def shingle_lists(docs: DataFrame) -> DataFrame:
    """``doc`` and the sorted hashes of its distinct ``shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for part in slices(texts, BATCH_BYTES):
                text, shingles = distinct_shingles(texts[part])
                ends = np.searchsorted(text, np.arange(part.stop - part.start + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], lists], ["doc", "shingles"])

    return docs.select(F.col("doc_id").alias("doc"), "text").mapInArrow(run, "doc long, shingles array<long>")


def similar(pairs: DataFrame, lists: DataFrame, least: float) -> DataFrame:
    """The pairs ``(a, b)`` whose sets of shingles have a Jaccard similarity of ``least`` or more."""
    a = lists.select(F.col("doc").alias("a"), F.col("shingles").alias("a_shingles"))
    b = lists.select(F.col("doc").alias("b"), F.col("shingles").alias("b_shingles"))
    both = F.size(F.array_intersect("a_shingles", "b_shingles"))
    either = F.size("a_shingles") + F.size("b_shingles") - both
    return pairs.join(a, "a").join(b, "b").where(both >= least * either).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``doc`` and ``group``, the smallest document that it is linked to, directly or not.

    Alternates two steps until nothing changes: every document links its
    larger neighbours to its smallest one, then its smaller ones.  Each is an
    aggregation and a join over links, whose number never grows, and is
    written before the next.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(smaller, "a")
        following = joined.select("a", F.col("low").alias("b")).union(joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        following = written(following.distinct(), "links")
        if following.exceptAll(edges).isEmpty() and edges.exceptAll(following).isEmpty():
            return edges.select(F.col("a").alias("doc"), F.col("b").alias("group"))
        edges = following


def near_duplicates(docs: DataFrame, least: float = SIMILARITY, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id`` and ``group_id`` of every row: the smallest id among its near-duplicates.

    Documents are near-duplicates if their sets of five-word shingles have a
    Jaccard similarity of ``least`` or more, or if others connect them so.
    Shorter texts are one shingle; null texts and those without words are
    duplicates of nothing.  Repeated rows each give a row.

    Equal texts are put together first, so only one of them is compared.
    Every text is compared with the one of its band that shares most bands
    with others, and then, if still apart, with a few more.  That settles small
    bands, and large groups of near copies become connected at a cost that
    grows with their members, not with their pairs.  Where a band still holds
    separate groups, all texts outside its largest one are compared with every
    text of another group, in blocks.
    """
    signed = written(with_bands(docs, bands, rows), "signatures")
    copies = signed.where("copy is not null").groupBy("copy").agg(F.min("doc_id").alias("first"))
    members = written(signed.join(copies, "copy", "left"), "members")

    banded = members.where("doc_id = first").select(F.col("doc_id").alias("doc"), F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    banded = written(banded.join(shared, "band"), "bands")
    needed = banded.select(F.col("doc").alias("doc_id")).distinct()
    texts = likely_among(docs.select("doc_id", "text"), needed).join(needed, "doc_id").dropDuplicates(["doc_id"])
    lists = written(shingle_lists(texts), "shingles")
    groups, links = None, []
    for centres in CENTRES:
        pairs = pairs_with_centres(with_groups(banded, groups), centres)
        links.append(written(similar(pairs, lists, least), "similar"))
        groups = components(reduce(DataFrame.union, links))

    signed_lists = members.where("doc_id = first").select(F.col("doc_id").alias("doc"), "bands").dropDuplicates(["doc"]).join(lists, "doc")
    more = written(links_between_groups(written(with_groups(banded, groups), "grouped"), signed_lists, least), "similar")
    if not more.isEmpty():
        groups = components(reduce(DataFrame.union, [*links, more]))

    group = F.coalesce("group", "first", "doc_id")
    return members.join(groups, F.col("first") == F.col("doc"), "left").select("doc_id", group.alias("group_id"))


def with_groups(banded: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``banded`` with each text's ``group``, which is itself while nothing is known."""
    if groups is None:
        return banded.withColumn("group", F.col("doc"))
    return banded.join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))


def pairs_with_centres(grouped: DataFrame, centres: int) -> DataFrame:
    """Pairs of a text and one of the ``centres`` of its band, unless they're in one group."""
    reach = grouped.groupBy("doc").agg(F.sum("size").alias("reach"))
    place = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("reach"), "doc"))
    chosen = grouped.join(reach, "doc").withColumn("place", place).where(F.col("place") <= centres)
    chosen = chosen.select("band", F.col("doc").alias("centre"), F.col("group").alias("centre_group"))
    return distinct_pairs(grouped.join(chosen, "band").where(F.col("group") != F.col("centre_group")), "doc", "centre")


def links_between_groups(grouped: DataFrame, lists: DataFrame, least: float) -> DataFrame:
    """Similar pairs ``(a, b)`` that share a band but belong to different groups.

    ``grouped`` has ``band``, ``doc`` and ``group``; ``lists`` each document's
    ``bands`` and ``shingles``.  Bands that the centres settled are left out.
    A pair is compared in the first band that it shares.
    """
    sizes = grouped.groupBy("band", "group").agg(F.count("*").alias("size"))
    mixed_bands = (
        sizes.groupBy("band")
        .agg(F.max(F.struct("size", "group")).alias("largest"), F.sum("size").alias("size"))
        .where((F.col("size") > F.col("largest.size")) & (F.col("size") > CENTRES[-1] + 1))
        .select(
            "band",
            F.col("largest.group").alias("largest"),
            F.ceil(F.col("size") / BLOCK_TEXTS).alias("blocks"),
            F.ceil((F.col("size") - F.col("largest.size")) / BLOCK_TEXTS).alias("outer_blocks"),
        )
    )
    rows = grouped.join(mixed_bands, "band").join(lists, "doc")
    block, outer = (F.pmod(F.xxhash64("doc"), name) for name in ("blocks", "outer_blocks"))
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    columns = ("band", "block", "outer_block", "doc", "group", "bands", "shingles")
    inner_rows = rows.withColumn("block", block).withColumn("outer_block", every("outer_blocks")).select(*columns)
    outer_rows = rows.where(F.col("group") != F.col("largest")).withColumn("outer_block", outer).withColumn("block", every("blocks")).select(*columns)

    def compare(outside: pa.Table, inside: pa.Table) -> pa.Table:
        found = [(x, y) for x, others in similar_in_block(outside.rename_columns(list(columns)), inside, least) for y in others if x != y]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    outer_rows = outer_rows.toDF(*(f"outer_{name}" for name in columns))  # a cogroup needs names of its own on each side
    found = outer_rows.groupBy(*outer_rows.columns[:3]).cogroup(inner_rows.groupBy(*columns[:3])).applyInArrow(compare, "a long, b long")
    return distinct_pairs(found, "a", "b")


def similar_in_block(outside: pa.Table, inside: pa.Table, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each text outside, the documents of other groups inside that are similar to it."""
    if not len(outside) or not len(inside):
        return
    band = outside["band"][0].as_py()
    doc, group = inside["doc"].to_numpy(), inside["group"].to_numpy()
    lists = inside["shingles"].combine_chunks()
    shingles, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(doc)), lengths)
    bands = inside["bands"].combine_chunks().flatten().to_numpy().reshape(len(doc), -1)
    for one in outside.to_batches(max_chunksize=1):
        own = one["shingles"][0].values.to_numpy()
        own_bands = one["bands"][0].values.to_numpy()
        same = bands == own_bands
        here = (own_bands[same.argmax(axis=1)] == band) & (group != one["group"][0].as_py())
        here &= np.minimum(lengths, len(own)) >= least * np.maximum(lengths, len(own))
        wanted = here[owner]
        near = np.searchsorted(own_sorted := np.sort(own), shingles[wanted])
        both = np.bincount(owner[wanted], own_sorted[np.minimum(near, len(own) - 1)] == shingles[wanted], minlength=len(doc))
        yield one["doc"][0].as_py(), doc[here & (both >= least * (lengths + len(own) - both))]


def likely_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most rows whose ``doc_id`` isn't in ``wanted``, before a join moves their texts.

    The wanted ids set bits of a bitmap of fixed size, which goes to every
    task.  Ids that share a bit pass too, the more the fuller it is.
    """
    word, bit = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_WORDS)), F.expr("shiftleft(1L, cast(pmod(hash(doc_id), 64) as int))")
    bitmap = wanted.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    hashed = docs.withColumns({"word": word, "bit": bit})
    return hashed.join(F.broadcast(bitmap), "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select(docs.columns)


def distinct_pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Each pair of different documents once, the larger as ``a``."""
    return rows.where(F.col(one) != F.col(other)).select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct()


def one_of_each_group(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the smallest id.

    Columns stay as they are.  Rows that repeat an id and its text come out
    once.  Ids that stand for different texts keep all of these, and so do rows
    without an id, as neither can be told apart by a group.
    """
    first = near_duplicates(docs, least).where("doc_id = group_id").select("doc_id")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    texts = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.count_distinct(F.md5(F.encode(F.coalesce("text", F.lit("")), "utf-8"))).alias("texts"))
    reused = written(texts.where("texts > 1").select("doc_id"), "reused")
    kept = docs.join(first, "doc_id", "left_semi").join(reused, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    different = docs.join(reused, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).union(different.select(docs.columns)).union(docs.where("doc_id is null"))
