"""Scoring texts with a hierarchical Pitman-Yor language model.

Every context, the word before, has a restaurant.  A word's occurrences there
are customers, seated at tables that serve this word; each table sends one
customer to the restaurant without context, which all contexts share as their
parent.  The chance of a word mixes its customers in the context, less a
discount for each table, with its chance in the parent.  In the parent each
word has one table, and what the discounts leave is the chance of a word
never seen.  No two words share a restaurant, so the model grows with its texts.

Seatings are sampled by Gibbs.  Given a random weight for each context, drawn
from how many tables it has, the numbers of tables of all (context, word)
pairs are independent; each is drawn from its exact distribution, which needs
no more than its count of customers and the word's chance in the parent.

Tokens are dealt out by context, so one task knows the whole restaurant.  Those
of common contexts are dealt by context and word.  What a task must know beyond
its own tokens are the sums of its words, and of its common contexts, over all
tasks.  It asks for them: the questions are dealt by key, added up, and the sums
go back to the tasks that asked.  A seating is drawn again from its seed when
texts are scored, and the chances of all samples are averaged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.words import BLOCK_BYTES, blocks, hashed_words, text_bytes
from tonality.session import ensure_checkpoint_dir

TOKENS_IN_BUCKET = 2_400_000
#: Tokens that are sorted and packed together.
TOKENS_AT_ONCE = 2_000_000
#: Common words travel as short codes; all others as their hashes.
COMMON = (1 << 16) - 1
#: A word counts towards the common ones where so many tokens are packed together.
COUNTED_FROM = 8
#: Hashes of what stands before and after a text's words.
START, END = np.uint64(0x51ED270B9F3C5A17), np.uint64(0xA24BAED4963EE407)
SPREAD = np.uint64(0x9FB21C651E98DF25)
CONCENTRATION = 1.0
#: Seatings of all contexts before the parent is seated anew; those after the
#: first BURN_IN are averaged.
BURN_IN, SAMPLES = 2, 4
#: The parent is seated anew until its number of tables moves by this share at
#: most, or by no more than chance moves it.  Each sweep moves it by about a third
#: of the one before, so so many are never needed.
SETTLED, SWEEPS = 0.002, 100
#: Counts up to this are drawn from a table of exact weights.  Above it the
#: number of tables is drawn from the normal law that it comes close to.
EXACT = 128


def tokens(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word, context, row) of the tokens of some texts, block by block: the
    words of each text, then its end."""
    data, bounds = text_bytes(column)
    done, last, last_row = 0, START, -1
    for at, end in list(blocks(data, bounds, size)) or [(0, 0)]:
        words, rows = hashed_words(data, bounds, at, end) if end else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        upto = len(bounds) - 1 if end == len(data) else int(np.searchsorted(bounds[1:], end, "right"))
        ended = np.arange(done, upto)
        words = np.concatenate((words, np.full(len(ended), END)))
        rows = np.concatenate((rows, ended))
        order = np.argsort(rows, kind="stable")
        words, rows, done = words[order], rows[order], upto
        before = np.concatenate(([last], words[:-1]))
        before[np.concatenate(([last_row], rows[:-1])) != rows] = START
        last, last_row = words[-1], rows[-1]
        yield words, before, rows


def _gathered(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``tokens`` in larger blocks, which repeat fewer words."""
    held, size = [], 0
    for some in tokens(column):
        held.append(some)
        size += len(some[0])
        if size >= TOKENS_AT_ONCE:
            columns, held, size = list(zip(*held, strict=True)), [], 0
            del some
            yield tuple(np.concatenate(columns.pop(0)) for _ in range(3))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def _pack(*arrays: np.ndarray) -> bytes:
    """The arrays, compressed with the first bytes of all their values together."""
    sizes = np.array([a.nbytes for a in arrays], np.int64)
    planes = (np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T.tobytes() for a in arrays)
    raw = b"".join([sizes.tobytes(), *planes])
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpack(data: bytes, *kinds: type) -> list[np.ndarray]:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    at, out = 8 * len(kinds), []
    for size, kind in zip(np.frombuffer(raw, np.int64, len(kinds)), kinds, strict=True):
        planes = np.frombuffer(raw, np.uint8, size, at).reshape(np.dtype(kind).itemsize, -1)
        out.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += int(size)
    return out


def _codes(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The place of each hash among the common ones, or their number."""
    near = np.searchsorted(common, hashes)
    near[near == len(common)] = 0
    return np.where(common[near] == hashes, near, len(common)).astype(np.uint16)


def _bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


#: By run of a context: code, length; hashes of contexts without a code.  By entry:
#: the word's code, how often it stands there, its text; hashes of words without a
#: code.  By text: row, id, kind.
PAYLOAD = (np.uint16, np.uint32, np.uint64, np.uint16, np.uint32, np.uint32, np.uint64, np.int64, np.int64, np.int8)


def deal(docs: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """(bucket, payload): the tokens of ``docs`` (row, doc_id, held_out, text),
    each under the bucket of its context, or of its common context and word."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, ids = batch.column(0).to_numpy(), batch.column(1)
            out, lacks = (x.to_numpy(zero_copy_only=False) for x in (batch.column(2), ids.is_null()))
            kind = (out + 2 * lacks).astype(np.int8)
            ids = ids.fill_null(0).to_numpy()
            for words, contexts, rows in _gathered(batch.column(3)):
                code = _codes(words, common)
                before = np.append(code[:1], code[:-1])
                other = np.append(True, contexts[1:] != words[:-1])
                before[other] = _codes(contexts[other], common)
                often = before < len(common)
                of = _bucket_of(np.where(often, contexts + SPREAD * words, contexts), buckets)
                fine = np.where(often, code.astype(np.uint64) << np.uint64(8), contexts >> np.uint64(40))
                order = np.argsort(of << np.uint64(40) | before.astype(np.uint64) << np.uint64(24) | fine, kind="stable")
                del often, fine, other
                words, contexts, rows = words[order], contexts[order], rows[order]
                code, before, of = code[order], before[order], of[order]
                # A pair that a text repeats is one entry.
                new = np.append(True, (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1]) | (rows[1:] != rows[:-1]))
                first = np.flatnonzero(new)
                times = np.diff(np.append(first, len(words))).astype(np.uint32)
                words, contexts, rows, code, before, of = (x[first] for x in (words, contexts, rows, code, before, of))
                cuts = np.searchsorted(of, np.arange(buckets + 1, dtype=np.uint64))
                found, payloads = np.flatnonzero(np.diff(cuts)), []
                for bucket in found:
                    part = slice(cuts[bucket], cuts[bucket + 1])
                    context, word = contexts[part], code[part]
                    runs = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
                    of_run = before[part][runs]
                    used, place = np.unique(rows[part], return_inverse=True)
                    payloads.append(_pack(
                        of_run, np.diff(np.append(runs, len(context))).astype(np.uint32), context[runs[of_run == len(common)]],
                        word, times[part], place.astype(np.uint32), words[part][word == len(common)],
                        np.diff(number[used], prepend=0), np.diff(ids[used], prepend=0), kind[used],
                    ))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(payloads, pa.binary())], ["bucket", "payload"])

    return docs.mapInArrow(scan, "bucket int, payload binary")


@dataclass
class Bucket:
    """The tokens of some contexts, and the (context, word) pairs they form."""

    words: np.ndarray  # distinct words
    contexts: np.ndarray  # distinct contexts
    shared: np.ndarray  # contexts that other buckets have tokens of
    word: np.ndarray  # of each pair
    context: np.ndarray
    customers: np.ndarray  # training tokens of each pair
    pair: np.ndarray  # of each entry
    times: np.ndarray  # tokens of each entry
    texts: np.ndarray  # the text of each entry: a place in the next three
    rows: np.ndarray
    ids: np.ndarray
    kinds: np.ndarray  # 1: held out; 2: without an id


def _numbered(codes: np.ndarray, rare: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, and the number of each code's hash among them."""
    others, at = np.unique(rare, return_inverse=True)
    number = codes.astype(np.int64)
    number[codes == len(common)] += at
    return np.concatenate((common, others)), number


def _load(payloads: list[bytes], common: np.ndarray) -> Bucket:
    parts, at = [], 0
    for data in payloads:
        contexts, runs, rare_contexts, words, times, places, rare_words, rows, ids, kinds = _unpack(data, *PAYLOAD)
        parts.append((contexts, runs, rare_contexts, words, times, places + np.uint32(at), rare_words, np.cumsum(rows), np.cumsum(ids), kinds))
        at += len(rows)
    contexts, runs, rare_contexts, words, times, texts, rare_words, rows, ids, kinds = (
        np.concatenate(x) for x in zip(*parts, strict=True)
    )
    parts.clear()
    contexts, context = _numbered(contexts, rare_contexts, common)
    words, word = _numbered(words, rare_words, common)
    pairs, pair = np.unique(np.repeat(context, runs) * len(words) + word, return_inverse=True)
    pair = pair.astype(np.int32)
    del context, word, rare_contexts, rare_words
    customers = np.bincount(pair, times * (kinds[texts] & 1 == 0), len(pairs)).astype(np.int64)
    # Only what occurs here keeps its number.
    of_context, context = np.unique(pairs // len(words), return_inverse=True)
    of_word, word = np.unique(pairs % len(words), return_inverse=True)
    return Bucket(
        words[of_word], contexts[of_context], of_context < len(common), word, context, customers,
        pair, times, texts, rows, ids, kinds,
    )


def table_weights(discount: float, most: int = EXACT) -> np.ndarray:
    """[c, t]: log of how much weight all seatings of c customers at t tables
    have together (generalised Stirling numbers)."""
    out = np.full((most + 1, most + 1), -np.inf)
    out[0, 0] = 0
    tables = np.arange(most + 1)
    for c in range(most):
        with np.errstate(divide="ignore", invalid="ignore"):
            stay = out[c] + np.log(np.maximum(c - discount * tables, 0))
        out[c + 1] = np.logaddexp(stay, np.append(-np.inf, out[c, :-1]))
    return out


def sample_tables(
    customers: np.ndarray, weight: np.ndarray, discount: float, exact: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Tables of each pair: t of c customers has chance ~ exact[c, t] weight^t."""
    tables = np.minimum(customers, 1)
    order = np.argsort(customers, kind="stable")
    cuts = np.searchsorted(customers[order], np.arange(2, len(exact) + 1))
    for c, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), 2):
        for some in np.split(order[a:b], range(1 << 16, b - a, 1 << 16)) if b > a else []:
            chance = exact[c, 1 : c + 1] + np.log(weight[some])[:, None] * np.arange(1, c + 1)
            chance = np.exp(chance - chance.max(1, keepdims=True)).cumsum(1)
            tables[some] = 1 + (chance < rng.random(len(some))[:, None] * chance[:, -1:]).sum(1)
    some = order[cuts[-1] :]
    if len(some):
        # Tables come as a Poisson process whose sizes are tilted so that the
        # expected customers are those there are: x solves a x (1-x)^(d-1) = c.
        c, a = customers[some].astype(float), weight[some]
        low, high = np.full(len(some), -60.0), np.zeros(len(some))  # log(1 - x)
        for _ in range(60):
            middle = (low + high) / 2
            more = a * -np.expm1(middle) * np.exp((discount - 1) * middle) > c
            low, high = np.where(more, middle, low), np.where(more, high, middle)
        rest, x = np.exp(high), -np.expm1(high)
        all_sizes = -np.expm1(discount * high)
        mean = x * discount * rest ** (discount - 1) / all_sizes
        square = mean + x**2 * discount * (1 - discount) * rest ** (discount - 2) / all_sizes
        count = a / discount * all_sizes
        spread = np.sqrt(count * np.maximum(0, 1 - mean**2 / square))
        tables[some] = np.clip(np.rint(rng.normal(count, spread)), 1, c)
    return tables


#: Of all training tokens: their number, distinct words, words that follow one and
#: two contexts, tables if each pair had one, those of them that no seating
#: changes, and pairs that occur once and twice.
TOKENS, WORDS, WORDS_ONE, WORDS_TWO, TABLES, FIXED, ONE, TWO = range(8)


@dataclass
class Totals:
    tokens: int
    words: int
    fixed: int
    discount: float
    parent_discount: float
    tables: list[float]  # in the parent's restaurant, after each sweep


@dataclass
class Sums:
    """What a bucket knows of all buckets: customers and tables of its words
    and its contexts."""

    words: np.ndarray
    word_tables: np.ndarray
    contexts: np.ndarray
    context_tables: np.ndarray


def _keys(bucket: Bucket) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the words and shared contexts, and their order.  Keys of
    contexts are odd."""
    keys = np.concatenate((bucket.words & ~np.uint64(1), bucket.contexts[bucket.shared] | np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    return keys[order], order


def _own(bucket: Bucket, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of a value of each pair, by word and by context."""
    return np.bincount(bucket.word, pairs, len(bucket.words)), np.bincount(bucket.context, pairs, len(bucket.contexts))


QUESTION = (np.uint64, np.int64, np.int64, np.int64)
ASKED = "part int, bucket int, payload binary"
TOLD = "bucket int, sweep int, part int, payload binary"


def _ask(number: int, parts: int, keys: np.ndarray, values: list[np.ndarray], totals: np.ndarray) -> pa.Table:
    """A bucket's questions: its keys, with what it adds to their sums."""
    cuts = np.searchsorted(_bucket_of(keys, parts), np.arange(parts + 1, dtype=np.uint64))
    payloads = [
        _pack(np.diff(keys[a:b], prepend=np.uint64(0)), *(v[a:b].astype(np.int64) for v in values), totals * (part == 0))
        for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
    ]
    return pa.table({
        "part": pa.array(np.arange(parts), pa.int32()), "bucket": pa.array(np.full(parts, number), pa.int32()),
        "payload": pa.array(payloads, pa.binary()),
    })


def _tell(asked: DataFrame, parts: int, sweep: int) -> tuple[DataFrame, np.ndarray]:
    """The sums for each bucket, in the order of its keys, and the totals."""

    def add(table: pa.Table) -> pa.Table:
        questions = [_unpack(x, *QUESTION) for x in table["payload"].to_pylist()]
        keys = np.concatenate([np.cumsum(q[0], dtype=np.uint64) for q in questions])
        distinct, at = np.unique(keys, return_inverse=True)
        first, second = (np.bincount(at, np.concatenate([q[i] for q in questions]), len(distinct)).astype(np.int64) for i in (1, 2))
        word = distinct & np.uint64(1) == 0
        n, tables = first[word], second[word]
        totals = np.array([n.sum(), (n > 0).sum(), (tables == 1).sum(), (tables == 2).sum(), tables.sum(), tables[n == tables].sum(), 0, 0])
        totals += sum(q[3] for q in questions)
        ends = np.cumsum([len(q[0]) for q in questions])[:-1]
        payloads = [_pack(first[x], second[x]) for x in np.split(at, ends)]
        return pa.table({
            "bucket": pa.array([*table["bucket"].to_pylist(), -1], pa.int32()),
            "sweep": pa.array([sweep] * (len(payloads) + 1), pa.int32()),
            "part": pa.array([*table["part"].to_pylist(), -1], pa.int32()),
            "payload": pa.array([*payloads, totals.astype(np.int64).tobytes()], pa.binary()),
        })

    told = asked.repartition(parts, "part").groupBy("part").applyInArrow(add, TOLD).checkpoint()
    totals = [np.frombuffer(r.payload, np.int64) for r in told.where("bucket = -1").select("payload").collect()]
    return told.where("bucket >= 0"), np.sum([np.zeros(8, np.int64), *totals], 0)


def _seat(bucket: Bucket, sums: Sums, totals: Totals, sweep: int, seed: list[int]) -> np.ndarray:
    """The tables of each pair, added up over ``SAMPLES`` seatings; the same on
    every call."""
    rng = np.random.default_rng(seed)
    exact = table_weights(totals.discount)
    chance = _parent(sums, totals, sweep)[bucket.word]
    tables = np.minimum(bucket.customers, 1)
    moving = np.flatnonzero(bucket.customers > 1)
    added = np.zeros(len(tables), np.int64)
    for i in range(BURN_IN + SAMPLES):
        at = np.where(bucket.shared, sums.context_tables, _own(bucket, tables)[1])
        weights = rng.standard_gamma(CONCENTRATION / totals.discount + at)
        weight = totals.discount * weights[bucket.context[moving]] * chance[moving]
        tables[moving] = sample_tables(bucket.customers[moving], np.maximum(weight, 1e-300), totals.discount, exact, rng)
        if i >= BURN_IN:
            added += tables
    return added


def _parent(sums: Sums, totals: Totals, sweep: int) -> np.ndarray:
    """Each word's chance in the restaurant without context."""
    new = CONCENTRATION + totals.parent_discount * totals.words
    return np.where(sums.words > 0, sums.word_tables - totals.parent_discount, new) / (CONCENTRATION + totals.tables[sweep])


def _count(bucket: Bucket, number: int, parts: int) -> pa.Table:
    """Asks for customers, and for tables if each pair had one."""
    (words, contexts), (next_to, after) = _own(bucket, bucket.customers), _own(bucket, np.minimum(bucket.customers, 1))
    keys, order = _keys(bucket)
    totals = np.zeros(8, np.int64)
    totals[[ONE, TWO]] = (bucket.customers == 1).sum(), (bucket.customers == 2).sum()
    values = [np.concatenate((a, b[bucket.shared]))[order] for a, b in ((words, contexts), (next_to, after))]
    return _ask(number, parts, keys, values, totals)


def _known(
    bucket: Bucket, number: int, told: list[tuple[int, int, bytes]], totals: Totals, seed: int, seated: bool = True
) -> tuple[Sums, np.ndarray]:
    """The sums after the last sweep told of, and the pairs' tables in it.
    Unless ``seated``, the tables of contexts that no other bucket shares are
    left out, which another seating does not need."""
    last = len(totals.tables) - 1
    answers = {sweep: [] for sweep in (0, last - 1, last)}
    for sweep, _, data in sorted(told):
        if sweep in answers:
            answers[sweep].append(_unpack(data, np.int64, np.int64))
    _, order = _keys(bucket)
    both = np.empty((2, len(order)))
    for i in (0, 1):
        both[i, order] = np.concatenate([a[i] for a in answers[0]])
    n, moving = len(bucket.words), order[(both[0] != both[1])[order]]
    own, tables = bucket.customers, np.minimum(bucket.customers, 1)

    def sums() -> Sums:
        contexts = np.stack([_own(bucket, own)[1], _own(bucket, tables)[1]]).astype(float)
        contexts[:, bucket.shared] = both[:, n:]
        return Sums(both[0, :n], both[1, :n], *contexts)

    for sweep in range(max(1, last - 1), last + 1):
        if sweep == last and seated:
            tables = _seat(bucket, sums(), totals, sweep - 1, [seed, sweep, number]) / SAMPLES
        both[1, moving] = np.concatenate([a[0] for a in answers[sweep]]) / SAMPLES
    return sums(), tables


def _sweep(bucket: Bucket, number: int, told: list, totals: Totals, seed: int, parts: int) -> pa.Table:
    """Seats all pairs and asks for the tables of what can have changed."""
    sums, _ = _known(bucket, number, told, totals, seed, seated=False)
    words, contexts = _own(bucket, _seat(bucket, sums, totals, len(totals.tables) - 1, [seed, len(totals.tables), number]))
    first, _ = _known(bucket, number, told, Totals(**{**vars(totals), "tables": totals.tables[:1]}), seed)
    moves = np.concatenate((first.words != first.word_tables, (first.contexts != first.context_tables)[bucket.shared]))
    keys, order = _keys(bucket)
    some = moves[order]
    values = np.concatenate((words, contexts[bucket.shared]))[order][some]
    return _ask(number, parts, keys[some], [values, np.zeros(len(values))], np.zeros(8, np.int64))


def chances(bucket: Bucket, sums: Sums, tables: np.ndarray, totals: Totals) -> np.ndarray:
    """Each pair's chance of the word in the context, averaged over seatings."""
    parent = _parent(sums, totals, len(totals.tables) - 1)
    rest = CONCENTRATION + totals.discount * sums.context_tables[bucket.context]
    own = bucket.customers - totals.discount * tables
    return (own + rest * parent[bucket.word]) / (CONCENTRATION + sums.contexts[bucket.context])


#: Sums of logarithms travel as whole numbers of this size.
UNIT = 2.0**-28
#: Texts whose sums travel together.
TEXTS_TOGETHER = 1 << 12
SUMMED = (np.int64, np.int64, np.int8, np.int32, np.int32, np.int64, np.int64)
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"


def _text_sums(bucket: Bucket, known: np.ndarray, base: np.ndarray, score: np.ndarray) -> list[pa.Array]:
    """(texts, payload): what a bucket's tokens add to each text."""
    rows, place = np.unique(bucket.rows, return_inverse=True)  # a long text may come in several blocks
    of = place[bucket.texts]
    ids, kinds = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int8)
    ids[place], kinds[place] = bucket.ids, bucket.kinds
    sums = [
        np.bincount(of, bucket.times, len(rows)).astype(np.int32),
        np.bincount(of, bucket.times * known, len(rows)).astype(np.int32),
        *(np.rint(np.bincount(of, bucket.times * x, len(rows)) / UNIT).astype(np.int64) for x in (base, score)),
    ]
    groups, first = np.unique(rows // TEXTS_TOGETHER, return_index=True)
    payloads = [
        _pack(np.diff(rows[a:b], prepend=0), np.diff(ids[a:b], prepend=0), kinds[a:b], *(x[a:b] for x in sums))
        for a, b in zip(first, np.append(first[1:], len(rows)), strict=True)
    ]
    return [pa.array(groups, pa.int64()), pa.array(payloads, pa.binary())]


def _add_up(parts: DataFrame) -> DataFrame:
    """``SCORED`` of each text from what its tokens' buckets found."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, kinds, sums = None, None, None, None

        def told() -> pa.RecordBatch:
            some = np.flatnonzero(sums[0])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[some], mask=kinds[some] & 2 > 0), pa.array(kinds[some] & 1 > 0),
                    pa.array(sums[0, some]), pa.array(sums[1, some]),
                    pa.array(sums[2, some] * UNIT), pa.array(sums[3, some] * UNIT),
                ],
                [c.split()[0] for c in SCORED.split(", ")],
            )

        for batch in batches:
            for group, payload in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if group != now:
                    if now is not None:
                        yield told()
                    now, sums = group, np.zeros((4, TEXTS_TOGETHER), np.int64)
                    ids, kinds = np.zeros(TEXTS_TOGETHER, np.int64), np.zeros(TEXTS_TOGETHER, np.int8)
                rows, some, kind, *more = _unpack(payload.as_py(), *SUMMED)
                at = np.cumsum(rows) - group * TEXTS_TOGETHER
                ids[at], kinds[at] = np.cumsum(some), kind
                for total, x in zip(sums, more, strict=True):
                    total[at] += x
        if now is not None:
            yield told()

    return parts.repartition("texts").sortWithinPartitions("texts").mapInArrow(scan, SCORED)


def _common_words(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of tokens, and the hashes of the most frequent ones."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _, _ in _gathered(batch.column(0)):
                some, n = np.unique(words, return_counts=True)
                often = n >= COUNTED_FROM
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(some[often], np.uint64(0)).view(np.int64)), pa.array(np.append(n[often], len(words)))], ["word", "n"]
                )

    counted = texts.mapInArrow(scan, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    words, n = top["word"].to_numpy(), top["n"].to_numpy()
    hashes = words[words != 0].astype(np.int64).view(np.uint64)
    return int(n[words == 0].sum()), np.unique(np.append(hashes, START))


def _in_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """The same frame in another session."""
    name = f"texts_{uuid.uuid4().hex}"
    df.createGlobalTempView(name)
    try:
        return session.table(f"{session.conf.get('spark.sql.globalTempDatabase', 'global_temp')}.{name}")
    finally:
        df.sparkSession.catalog.dropGlobalTempView(name)


def score_texts(docs: DataFrame, seed: int = 1, tokens_in_bucket: int = TOKENS_IN_BUCKET, sweeps: int = SWEEPS) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)
    of every row of ``docs`` (doc_id, text, held_out).

    The model learns from the rows that are not held out.  Scores are log10
    probabilities of a text's words and its end; a word that the training
    texts lack counts as the one event of an unknown word.  Seatings are sampled
    until they settle; if ``sweeps`` are too few for that, it is an error.  ``base_score`` is
    that of single words, each counted half a time more.  A null text is
    empty; a null ``held_out`` counts as false.  Repeated rows are scored,
    and learned from, one by one.  Without training texts every token is
    unknown, which has probability one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Adaptive plans forget how a checkpoint is dealt out, and would deal the
    # tokens anew for every sweep.
    session = docs.sparkSession.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    # Once a checkpoint is written, what was shuffled for it is not read again.
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    texts = _in_session(docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
        F.col("text").cast("string"),
    ), session)
    size, common = _common_words(texts.select("text"))
    buckets = max(1, round(size / tokens_in_bucket))
    parts = -(-buckets // 4)
    dealt = deal(texts, buckets, common).repartition(buckets, "bucket").sortWithinPartitions("bucket").checkpoint()

    def count(table: pa.Table) -> pa.Table:
        return _count(_load(table["payload"].to_pylist(), common), table["bucket"][0].as_py(), parts)

    first, found = _tell(dealt.groupBy("bucket").applyInArrow(count, ASKED), parts, 0)
    told, latest = first, None

    def discount(one: int, two: int) -> float:
        return float(np.clip((one + 1) / (one + 2 * two + 2), 0.05, 0.95))

    totals = Totals(
        int(found[TOKENS]), int(found[WORDS]), int(found[FIXED]),
        discount(found[ONE], found[TWO]), discount(found[WORDS_ONE], found[WORDS_TWO]), [float(found[TABLES])],
    )

    def with_answers(work: Callable[[Bucket, int, list], pa.Table], schema: str) -> DataFrame:
        def both(tokens: pa.Table, answers: pa.Table) -> pa.Table:
            rows = list(zip(*(answers[c].to_pylist() for c in ("sweep", "part", "payload")), strict=True))
            return work(_load(tokens["payload"].to_pylist(), common), tokens["bucket"][0].as_py(), rows)

        return dealt.groupBy("bucket").cogroup(told.repartition(buckets, "bucket").groupBy("bucket")).applyInArrow(both, schema)

    for sweep in range(1, sweeps + 1):
        now = Totals(**{**vars(totals), "tables": list(totals.tables)})
        asked = with_answers(lambda bucket, number, rows, now=now: _sweep(bucket, number, rows, now, seed, parts), ASKED)
        more, found = _tell(asked, parts, sweep)
        told = first.unionByName(more) if latest is None else first.unionByName(latest).unionByName(more)
        latest = more
        totals.tables.append(totals.fixed + found[TOKENS] / SAMPLES)
        before, after = totals.tables[-2:]
        if abs(after - before) <= max(SETTLED * after, after**0.5):
            break
    else:
        raise RuntimeError(f"the seatings did not settle within {sweeps} sweeps; allow more")

    def score(bucket: Bucket, number: int, rows: list) -> pa.Table:
        sums, tables = _known(bucket, number, rows, totals, seed)
        chance, seen = chances(bucket, sums, tables, totals), sums.words[bucket.word]
        parts = _text_sums(bucket, (seen > 0)[bucket.pair], np.log10(seen + 0.5)[bucket.pair], np.log10(chance)[bucket.pair])
        return pa.table(parts, ["texts", "payload"])

    scale = float(np.log10(totals.tokens + 0.5 * (totals.words + 1)))
    scored = _add_up(with_answers(score, "texts long, payload binary")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * scale).alias("base_score"), "score",
    )
    return _in_session(scored, docs.sparkSession)
