"""Near-duplicate documents by SimHash and Golay-code keys.

A document's fingerprint holds 64 majority votes of its word shingles'
hashes.  Documents whose fingerprints differ in at most two bits are linked.

Links are found without comparing all pairs.  A fingerprint is cut into
three segments of 22, 21 and 21 bits.  Two differing bits leave at least one
segment unchanged, and change any other segment by two bits at most.  Each
segment is decoded with the binary Golay code of length 23: a word lies
within four bits of either one or six codewords, and two words at most two
bits apart always have such a codeword in common.  So an unchanged segment
together with a codeword of the next one is a key that linked fingerprints
share: at most 18 keys each, joined and then verified bit by bit.

A key that many different fingerprints share would give all of their pairs.
For those fingerprints the same links follow from their 65 neighbours at a
distance of up to one bit: two fingerprints are within two bits exactly if
they have such a neighbour in common, and at most 65 fingerprints have the
same one.  Both ways are exact; documents with equal fingerprints are reduced
to one before either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.frames import broadcast_if_small, join_facts
from tonality.operators.components import connected_components
from tonality.session import ensure_checkpoint_dir

#: Generator polynomial of the binary Golay code: x^11+x^9+x^7+x^6+x^5+x+1.
GENERATOR = 0b101011100011
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The keys below are proven for this distance.
MAX_BITS = 2
#: No bit or one bit to flip, as signed longs.
FLIPS = [0, *(1 << i for i in range(63)), -(1 << 63)]
SHINGLES_AT_ONCE = 1 << 16
#: Up to so many fingerprints under a key are compared in pairs.
CROWDED = 32


def _votes(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's shingles of ``shingle`` words.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer words is one shingle; one without words,
    or null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        spans = zip(starts[part].tolist(), ends[part].tolist(), strict=True)
        votes += _votes(np.array([digest(line[a:b], seed) for a, b in spans], np.uint64))
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter(
                (fingerprint(t.as_py(), shingle, seed) for t in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, fingerprint long"
    )


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: the code's syndromes."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _near_codewords() -> np.ndarray:
    """By syndrome, what to flip to reach each codeword within four bits: one
    pattern of up to three bits, or else one of three and five of four bits.
    Unused places repeat the first pattern."""
    single = 1 << np.arange(23)
    patterns = [np.zeros(1, np.int64)]
    for _ in range(4):
        wider = (patterns[-1][:, None] | single[None, :]).ravel()
        patterns.append(np.setdiff1d(wider, patterns[-1]))
    table = [[] for _ in range(2048)]
    for some in patterns:
        for pattern, syndrome in zip(some.tolist(), _remainders(some).tolist(), strict=True):
            table[syndrome].append(pattern)
    return np.array([row + [row[0]] * (6 - len(row)) for row in table], np.int64)


def golay_keys(prints: np.ndarray, near: np.ndarray | None = None) -> np.ndarray:
    """For each fingerprint, the 18 keys that it is filed under.  Linked
    fingerprints have at least one in common; some may be repeated."""
    near = _near_codewords() if near is None else near
    prints = prints.view(np.uint64)
    parts = [(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    keys = []
    for i, same in enumerate(parts):
        other = parts[(i + 1) % 3]
        codewords = (other[:, None] ^ near[_remainders(other)]) >> 11
        keys.append((i << 34) | (same[:, None] << 12) | codewords)
    return np.concatenate(keys, axis=1)


def _filed(distinct: DataFrame) -> DataFrame:
    """(key, fingerprint, first_id): each fingerprint under its keys."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = _near_codewords()
        for batch in batches:
            keys = np.sort(golay_keys(batch.column(0).to_numpy(), near), axis=1)
            new = np.ones(keys.shape, bool)
            new[:, 1:] = keys[:, 1:] != keys[:, :-1]
            rows = pa.array(np.nonzero(new)[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[new]), batch.column(0).take(rows), batch.column(1).take(rows)],
                ["key", "fingerprint", "first_id"],
            )

    return distinct.mapInArrow(scan, "key long, fingerprint long, first_id long")


def links(distinct: DataFrame) -> DataFrame:
    """(a, b): links between the documents of ``distinct`` (fingerprint,
    first_id), enough of them to connect all that are within two bits."""
    filed = _filed(distinct)
    sizes = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = filed.join(sizes, "key")
    pairs = (
        shared.where(F.col("n") <= CROWDED)
        .groupBy("key")
        .agg(F.collect_list(F.struct("fingerprint", "first_id")).alias("m"))
        .select(F.explode("m").alias("x"), "m")
        .select("x", F.explode("m").alias("y"))
        .where(F.col("x.fingerprint") < F.col("y.fingerprint"))
        .where(F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= MAX_BITS)
        .select(F.col("x.first_id").alias("a"), F.col("y.first_id").alias("b"))
    )
    crowded = shared.where(F.col("n") > CROWDED).select("fingerprint", "first_id").distinct()
    stars = (
        crowded.select("first_id", "fingerprint", F.explode(F.array(*(F.lit(x) for x in FLIPS))).alias("flip"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
        .agg(F.min("first_id").alias("b"), F.collect_list("first_id").alias("m"))
        .where(F.size("m") > 1)
        .select(F.explode("m").alias("a"), "b")
    )
    return pairs.unionByName(stars).where("a <> b")


def near_duplicates(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links,
    the row's own included.  Repeated rows of one doc_id stay together; a row
    without a doc_id is in the component of its fingerprint, which is null if
    no row of it has an id.  Columns besides doc_id and text are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, shingle, seed).checkpoint()
    first = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).checkpoint()
    joined = connected_components(links(first.where("first_id is not null").drop("n")))
    label = first.join(joined.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "fingerprint", "n", F.coalesce("label", "first_id").alias("component_id")
    ).checkpoint()
    return join_facts(found, label, ["fingerprint"], "n", found.count()).select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates, columns unchanged: of
    each group the document with the smallest doc_id stays.  Rows that repeat
    its id stay too, and so do rows without an id."""
    found = near_duplicates(docs, **options)
    others = found.where("doc_id <> component_id").select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(others), "doc_id", "left_anti").select(docs.columns)
