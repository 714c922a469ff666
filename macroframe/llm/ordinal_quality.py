"""Text quality by ordinal regression: one weight per hashed feature, ordered thresholds between grades."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroframe.llm.texts import mixed, run_hashes, schema_with, slices, text_bytes, text_column, word_hashes

#: Rated texts that a model is fitted on at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
FEATURE_BITS = 20
#: Share of top-grade texts of every length that selection may lose, by what held-out ones show.
LOST_SHARE = 0.005
#: Bounds for the probability of the top grade that a text needs in order to stay.
LEAST_LIMIT, MOST_LIMIT = 0.5, 0.9
#: Lengths are told apart by powers of two of a text's features.
LENGTHS = 24
#: Features of fewer rated texts keep weight 0.
LEAST_TEXTS = 5
BATCH_BYTES = 4 << 20
#: Shares are told apart by powers of two, down to one in so many powers.
LEVELS = 9

_U = np.uint64


def _shape_values() -> tuple[np.ndarray, np.ndarray]:
    """Each byte's kind (letters, capitals, digits; others are their own kind), and kinds' random values."""
    kind = np.arange(256, dtype=np.uint8)
    kind[ord("a") : ord("z") + 1] = ord("a")
    kind[ord("A") : ord("Z") + 1] = ord("A")
    kind[ord("0") : ord("9") + 1] = ord("0")
    kind[128:] = ord("a")
    kind[[9, 10, 11, 12, 13]] = ord(" ")
    values = mixed(np.arange(1001, 1257, dtype=_U))
    values[ord(" ")] = 0
    return kind, values


KINDS, KIND_VALUES = _shape_values()


def shape_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shapes of all words between white space: ``Word,`` is ``Aa,`` and ``WORD!!`` is ``A!``."""
    data, offsets = text_bytes(texts)
    kinds = KINDS[data]
    kept = np.ones(len(kinds), dtype=bool)
    kept[1:] = kinds[1:] != kinds[:-1]
    kept[offsets[:-1][offsets[:-1] < len(kinds)]] = True
    before = np.insert(np.cumsum(kept), 0, 0)
    return run_hashes(kinds[kept], before[offsets], KIND_VALUES)


def levels(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.minimum(np.floor(-np.log2(count / np.maximum(total, 1))), LEVELS).astype(_U)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts: text numbers (ascending) and feature numbers, each pair once.

    Features are the words present, the share of every word shape, and the
    shares of distinct words and of words that repeat the one before.
    """
    words, bounds = word_hashes(texts)
    shapes, shape_bounds = shape_hashes(texts)
    n_words, n_shapes = np.diff(bounds), np.diff(shape_bounds)
    text, shape_text = np.repeat(np.arange(len(texts)), n_words), np.repeat(np.arange(len(texts)), n_shapes)

    def distinct(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((value, group))
        group, value = group[order], value[order]
        new = np.ones(len(group), dtype=bool)
        new[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        first = np.flatnonzero(new)
        return group[first], value[first], np.diff(first, append=len(group))

    present, word, _ = distinct(text, words)
    having, shape, count = distinct(shape_text, shapes)
    repeats = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1]))
    repeated = np.bincount(text[repeats], minlength=len(texts))
    different = np.bincount(present, minlength=len(texts))
    some, all_ = np.flatnonzero(repeated), np.flatnonzero(different)
    hashed = np.concatenate([
        word,
        shape + levels(count, n_shapes[having]) + _U(1),
        mixed(levels(repeated[some], n_words[some]) + _U(11)),
        mixed(levels(different[all_], n_words[all_]) + _U(31)),
    ])
    group, feature, _ = distinct(np.concatenate([present, having, some, all_]), mixed(hashed) >> _U(64 - FEATURE_BITS))
    return group, feature.astype(np.int64)


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade > k) is the logistic function of the text's score less threshold k.

    ``limits`` holds the probability of the top grade that a text of each length needs to stay.
    """

    weights: np.ndarray
    thresholds: np.ndarray
    limits: np.ndarray = field(default_factory=lambda: np.full(LENGTHS, LEAST_LIMIT))

    def above(self, text: np.ndarray, feature: np.ndarray, n_texts: int) -> np.ndarray:
        """P(grade > k) for every text and k from 0, given all texts' features."""
        score = np.bincount(text, self.weights[feature], minlength=n_texts)
        return logistic(score[:, None] - self.thresholds)


def length_classes(text: np.ndarray, n_texts: int) -> np.ndarray:
    return np.log2(np.bincount(text, minlength=n_texts).clip(1)).astype(int).clip(max=LENGTHS - 1)


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def sums_by(group: np.ndarray, other: np.ndarray, n_groups: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that adds up, for each group, the values at ``other``; sorted once for many uses."""
    order = np.argsort(group, kind="stable")
    places, sizes = other[order], np.bincount(group, minlength=n_groups)
    some = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[some]

    def sums(values: np.ndarray) -> np.ndarray:
        found = np.zeros(n_groups)
        if len(some):
            found[some] = np.add.reduceat(values[places], starts)
        return found

    return sums


def fit_ordinal(text: np.ndarray, feature: np.ndarray, grades: np.ndarray, steps: int = 300, rate: float = 0.05, penalty: float = 3e-4) -> OrdinalModel:
    """Maximum likelihood with a penalty on the absolute weights, by Adam over all rows.

    Thresholds are kept in order by fitting the logarithms of their distances.
    """
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    top = int(grades.max(initial=0))
    if top == 0:
        return OrdinalModel(weights, np.zeros(0))
    often = np.bincount(feature, minlength=len(weights)) >= LEAST_TEXTS
    used = np.flatnonzero(often)
    column = (np.cumsum(often) - 1).astype(np.int32)
    text, column = text[often[feature]], column[feature[often[feature]]]
    rows, n = np.arange(len(grades)), len(used)
    text_sums, column_sums = sums_by(text, column, len(grades)), sums_by(column, text, n)
    share = np.array([(grades > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    start = np.maximum.accumulate(-np.log(share / (1 - share)))
    x = np.concatenate([np.zeros(n), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        gaps = np.exp(x[n + 1 :])
        cuts = x[n] + np.insert(np.cumsum(gaps), 0, 0)
        score = text_sums(x[:n])
        edge = np.concatenate([[-np.inf], cuts, [np.inf]])
        low, high = logistic(score - edge[grades]), logistic(score - edge[grades + 1])  # P(grade >= g), P(grade > g)
        slope_low, slope_high = low * (1 - low), high * (1 - high)
        chance = np.maximum(low - high, 1e-9)
        d_score = -(slope_low - slope_high) / chance / len(grades)
        d_edge = np.zeros((len(grades), top + 2))
        d_edge[rows, grades] = slope_low / chance / len(grades)
        d_edge[rows, grades + 1] -= slope_high / chance / len(grades)
        d_cuts = d_edge.sum(0)[1:-1]
        tail = np.cumsum(d_cuts[::-1])[::-1]
        slope = np.concatenate([column_sums(d_score) + penalty * x[:n] / np.sqrt(x[:n] ** 2 + 1e-4), tail[:1], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        x = x - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights[used] = x[:n]
    return OrdinalModel(weights, x[n] + np.insert(np.cumsum(np.exp(x[n + 1 :])), 0, 0))


def held_out_limits(text: np.ndarray, feature: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """For every length, the limit that loses ``LOST_SHARE`` of its top-grade texts.

    Each half of the texts is judged by a model fitted on the other; equal
    texts are in one half.  Short texts say less about themselves, so their
    probabilities are closer to the average and they need a lower limit.
    Lengths with too few such texts to tell get the lowest.
    """
    n, top = len(grades), grades.max(initial=0)
    limits = np.full(LENGTHS, LEAST_LIMIT)
    half = np.bincount(text, feature, minlength=n).astype(np.int64) % 2
    chance = np.zeros(n)
    for held_out in (0, 1):
        fitted = half != held_out
        if top == 0 or grades[fitted].max(initial=0) < top:
            return limits
        place, own = (np.cumsum(fitted) - 1).astype(np.int32), fitted[text]
        model = fit_ordinal(place[text[own]], feature[own], grades[fitted])
        chance[~fitted] = model.above(text, feature, n)[~fitted, -1]
    length = length_classes(text, n)
    for k in range(LENGTHS):
        good = chance[(length == k) & (grades == top)]
        if len(good) * LOST_SHARE >= 1:
            limits[k] = np.quantile(good, LOST_SHARE).clip(LEAST_LIMIT, MOST_LIMIT)
    return limits


def fit(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """A model from the texts of ``docs`` that ``ratings`` (``doc_id``, ``grade`` from 0) rates.

    At most ``sample_rows`` ratings are used; the features of their texts are
    made on the executors and fitted on the driver.  Null grades and ratings
    without a text don't count.  Without any rating every text gets grade 0.
    """
    sample = ratings.where("grade is not null").select("doc_id", F.col("grade").cast("long").alias("grade"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_rows)
    rated = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("grade", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for rows in slices(texts, BATCH_BYTES):
                text, feature = features(texts[rows])
                ends = pa.array(np.searchsorted(text, np.arange(rows.stop - rows.start + 1)), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(feature.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], lists], ["grade", "features"])

    found = rated.mapInArrow(run, "grade long, features array<int>").toArrow().combine_chunks()
    lists = found["features"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    text = np.repeat(np.arange(len(lists), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    feature, grades = lists.flatten().to_numpy(), found["grade"].to_numpy()
    return replace(fit_ordinal(text, feature, grades), limits=held_out_limits(text, feature, grades))


def predict(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``expected_grade``, ``top_grade_probability`` and ``needed_probability`` of every whole text.

    The last is what a text of this length needs to stay.  They replace
    columns of these names.  Null and empty texts have no features, so they
    get what the thresholds alone say.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    names = ["expected_grade", "top_grade_probability", "needed_probability"]
    kept = docs.drop(*names)

    def judged(texts: pa.Array) -> np.ndarray:
        text, feature = features(texts)
        above = shipped.value.above(text, feature, len(texts))
        top = above[:, -1] if above.shape[1] else np.zeros(len(texts))
        return np.stack([above.sum(1), top, shipped.value.limits[length_classes(text, len(texts))]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            found = np.concatenate([np.zeros((3, 0)), *(judged(texts[rows]) for rows in slices(texts, BATCH_BYTES))], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, *names])

    return kept.mapInArrow(run, schema_with(kept.schema, ", ".join(f"{name} double" for name in names)))


def good_enough(least: float | None = None) -> Column:
    """Whether a row of ``predict`` has words and likely the top grade: by ``least``, or by what its length needs."""
    needed = F.col("needed_probability") if least is None else F.lit(least)
    return (F.col("top_grade_probability") >= needed) & F.coalesce(F.col("text"), F.lit("")).rlike(r"[\p{L}\p{N}]")


def select_good(docs: DataFrame, model: OrdinalModel, least: float | None = None) -> DataFrame:
    """The rows of ``docs`` that are good enough; columns stay as they are."""
    graded = predict(docs.select(F.struct("*").alias("row"), "text"), model)
    return graded.where(good_enough(least)).select("row.*")
