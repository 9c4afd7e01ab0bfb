"""Text quality by a factorisation machine.

A document's features are its hashed words, each weighing one part of the
text, and bins of its structure (length, capitals, digits, symbols, lines,
repeats) and metadata (the recorded length).  A factorisation machine gives
every feature a weight and a short vector; each pair of features adds the
product of their vectors.  The sum over all pairs equals half the square of
the summed vectors less half the sum of squares, so a text is scored in one
pass over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tonality.llm.frames import free_names, replace_columns
from tonality.llm.words import blocks, hashed_words, text_bytes

WORDS = 1 << 16
BINS = 16
#: log2 words, mean word length, then shares per word of capitals, digits,
#: symbols, line ends, bytes beyond ASCII and repeats of one of the two words
#: before, and the recorded length over the text's own.
STATISTICS = 9
FEATURES = WORDS + STATISTICS * BINS
FACTORS = 8
#: Labelled rows that a model learns from at most, chosen by a hash of the id.
TRAINING_ROWS = 20_000
#: Words of a batch that are looked up at once.
PIECE = 200_000

_CLASSES = np.zeros((5, 256), np.uint8)
_CLASSES[0, ord("A") : ord("Z") + 1] = 1
_CLASSES[1, ord("0") : ord("9") + 1] = 1
_CLASSES[2, [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"]] = 1
_CLASSES[3, ord("\n")] = 1
_CLASSES[4, 128:] = 1


@dataclass
class Model:
    bias: float
    weights: np.ndarray  # FEATURES
    factors: np.ndarray  # FEATURES x FACTORS


def _bins(counts: np.ndarray, words: np.ndarray, sizes: np.ndarray, recorded: np.ndarray) -> np.ndarray:
    """The feature number of each statistic's bin, a row for each text."""
    per_word = counts / np.maximum(words, 1)[:, None]
    length = np.where(np.isnan(recorded), 0, 1 + np.clip(np.log2((recorded + 1) / (sizes + 1)) * 2 + 6, 0, 14))
    values = np.column_stack(
        [
            np.log2(words + 1),
            np.minimum(sizes / np.maximum(words, 1), 15),
            np.minimum(15, np.ceil(4 * np.log2(1 + 4 * per_word))),
            length,
        ]
    )
    return WORDS + np.arange(STATISTICS) * BINS + np.clip(values, 0, BINS - 1).astype(np.int64)


def _read(batch_text: pa.Array, recorded: np.ndarray) -> Iterator[tuple]:
    """For each cut of a batch its words' features and rows; at last, with
    None for the words, the rows' word counts and statistic bins."""
    data, bounds = text_bytes(batch_text)
    rows = len(bounds) - 1
    counts, words = np.zeros((rows, 6)), np.zeros(rows)
    before = np.zeros(2, np.uint64), np.full(2, -1)
    for at, end in blocks(data, bounds):
        found, row = hashed_words(data, bounds, at, end)
        touched = np.arange(*np.searchsorted(bounds, [at, end], "right") - [1, 0]).clip(0, rows - 1)
        touched = touched[(bounds[touched] < end) & (bounds[touched + 1] > at)]
        cuts = np.maximum(bounds[touched], at) - at
        for i, kind in enumerate(_CLASSES):
            counts[touched, i] += np.add.reduceat(kind[data[at:end]], cuts, dtype=np.int64)
        around, rows_around = np.concatenate((before[0], found)), np.concatenate((before[1], row))
        again = (around[1:-1] == found) & (rows_around[1:-1] == row) | (around[:-2] == found) & (rows_around[:-2] == row)
        counts[:, 5] += np.bincount(row[again], minlength=rows)
        words += np.bincount(row, minlength=rows)
        before = around[-2:], rows_around[-2:]
        yield (found % np.uint64(WORDS)).astype(np.int64), row
    yield None, (words, _bins(counts, words, np.diff(bounds), recorded))


def _recorded(column: pa.Array) -> np.ndarray:
    return column.cast(pa.float64()).to_numpy(zero_copy_only=False)


def _merged(text: pa.Array, recorded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, part, bins): each text's different words, in order, and its bins.

    A key is the row times ``FEATURES`` plus the word's feature; its part is
    the share of the text's words that have this feature."""
    found, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for features, row in _read(text, recorded):
        if features is not None:
            keys, count = np.unique(row * FEATURES + features, return_counts=True)
            found.append(keys)
            times.append(count)
    words, bins = row
    # A text may span several cuts, which may share words.
    keys, place = np.unique(np.concatenate(found), return_inverse=True)
    count = np.bincount(place, np.concatenate(times), len(keys))
    return keys, count / words[keys // FEATURES], bins


def score_batch(model: Model, text: pa.Array, recorded: pa.Array) -> np.ndarray:
    """The chance of good quality of each text.

    With x the part of a word and 1 for a bin, the pairs' sum is half of
    (sum of x v)^2 less the sum of (x v)^2, factor by factor."""
    keys, parts, bins = _merged(text, _recorded(recorded))
    table = np.column_stack((model.weights, model.factors))
    squares = (model.factors**2).sum(1)
    sums, own = table[bins].sum(1), squares[bins].sum(1)
    for at in range(0, len(keys), PIECE):
        row, feature = np.divmod(keys[at : at + PIECE], FEATURES)
        part = parts[at : at + PIECE]
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        sums[row[starts]] += np.add.reduceat(table[feature] * part[:, None], starts, axis=0)
        own[row[starts]] += np.add.reduceat(squares[feature] * part**2, starts)
    linear = model.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - own) / 2
    return 1 / (1 + np.exp(-np.clip(linear, -30, 30)))


def train(
    features: np.ndarray, parts: np.ndarray, starts: np.ndarray, good: np.ndarray, epochs: int = 12, seed: int = 0
) -> Model:
    """Fit a model by Adam on the logistic loss.  Example i has the features
    from ``starts[i]`` up to ``starts[i + 1]``, each with its part."""
    rng = np.random.default_rng(seed)
    prior = (good.sum() + 1) / (len(good) + 2)
    table = np.zeros((FEATURES, FACTORS + 1))
    table[:, 1:] = rng.normal(0, 0.05, (FEATURES, FACTORS))
    bias, mean, square, step = float(np.log(prior / (1 - prior))), np.zeros_like(table), np.zeros_like(table), 0
    if 0 < good.sum() < len(good):
        batch = 500
        for _ in range(epochs):
            order = rng.permutation(len(good))
            for some in np.split(order, range(batch, len(order), batch)):
                sizes = starts[some + 1] - starts[some]
                first = np.cumsum(sizes) - sizes
                at = np.arange(sizes.sum()) + np.repeat(starts[some] - first, sizes)
                own, part = features[at], parts[at][:, None]
                scaled = table[own] * part
                sums = np.add.reduceat(scaled, first, axis=0)
                squares = np.add.reduceat(scaled[:, 1:] ** 2, first, axis=0)
                linear = bias + sums[:, 0] + (sums[:, 1:] ** 2 - squares).sum(1) / 2
                off = (1 / (1 + np.exp(-np.clip(linear, -30, 30))) - good[some]) / len(some)
                slope = np.repeat(np.column_stack((np.ones(len(some)), sums[:, 1:])), sizes, axis=0)
                slope[:, 1:] -= scaled[:, 1:]
                slope *= part * np.repeat(off, sizes)[:, None]
                used, place = np.unique(own, return_inverse=True)
                change = np.column_stack([np.bincount(place, slope[:, i], len(used)) for i in range(FACTORS + 1)])
                change += 1e-6 * table[used]
                step += 1
                mean[used] = 0.9 * mean[used] + 0.1 * change
                square[used] = 0.99 * square[used] + 0.01 * change**2
                table[used] -= 0.02 * mean[used] / (np.sqrt(square[used]) + 1e-8)
                bias -= 0.05 * off.sum()
    return Model(bias, table[:, 0], table[:, 1:])


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id,
    text, n_chars), from ``rows`` labelled documents at most.

    Rows whose label is null or whose document is missing teach nothing.  If
    none are left, or all have one label, every text gets about its share."""
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts, bins = _merged(batch.column(0), _recorded(batch.column(1)))
            cuts = np.searchsorted(keys // FEATURES, np.arange(batch.num_rows + 1))
            texts = [
                (np.append(keys[a:b] % FEATURES, own).astype(np.int32).tobytes(), np.append(parts[a:b], np.ones(len(own))).astype(np.float32).tobytes())
                for a, b, own in zip(cuts[:-1], cuts[1:], bins, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([t[0] for t in texts], pa.binary()), pa.array([t[1] for t in texts], pa.binary()), batch.column(2)],
                ["features", "parts", "quality"],
            )

    sample = (
        docs.join(F.broadcast(chosen), "doc_id")
        .select(F.col("text").cast("string"), F.col("n_chars").cast("double"), F.col("quality").cast("int"))
        .mapInArrow(scan, "features binary, parts binary, quality int")
        .toArrow()
    )
    lists = [np.frombuffer(x.as_py(), np.int32) for x in sample["features"]]
    parts = [np.frombuffer(x.as_py(), np.float32) for x in sample["parts"]]
    starts = np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int64)
    empty = [np.zeros(0, np.int32)]
    return train(np.concatenate(lists or empty), np.concatenate(parts or empty), starts, sample["quality"].to_numpy().astype(float))


def score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: 0 to 1, higher for better texts.

    Reads text and n_chars, either of which may be null; an empty text is
    scored by its structure alone.  An input column of that name is replaced.
    """
    columns = replace_columns(docs, [name])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at, length = columns.index("text"), columns.index("n_chars")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = score_batch(shared.value, batch.column(at), batch.column(length))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*columns, name])

    docs = docs.select(*(f"`{c}`" for c in columns))
    schema = StructType([*docs.schema.fields, StructField(name, DoubleType())])
    return docs.mapInArrow(scan, schema)


def keep_good(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, columns unchanged."""
    (name,) = free_names(docs, "quality_score")
    return score(docs, model, name).where(F.col(name) >= least).select(docs.columns)
