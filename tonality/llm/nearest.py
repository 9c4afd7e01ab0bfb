"""Exact search for the vectors with the largest inner products.

Distances from every vector to a few pivots are computed once.  For a query q
and a vector x, the triangle inequality gives |q - x| >= |d(q,p) - d(x,p)| for
every pivot p; the largest of these bounds limits the inner product, since
2 q.x = |q|^2 + |x|^2 - |q - x|^2.  Vectors are evaluated in order of their
limit, until no limit left reaches the query's k-th best score.

Vectors and queries are packed into blocks and dealt over the cells of a grid:
a cell holds one share of the queries and one share of the vectors.  So no task
sees all vectors, each block is copied only as often as the grid is wide, and
only the best k of a query leave a cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
PIVOTS = 16
#: Vectors that are packed together.
BLOCK = 4096
#: About how many queries and vectors meet in a cell at most.
QUERIES_IN_CELL = 1 << 15
VECTORS_IN_CELL = 1 << 20
STEP = 512
PACKED = "ids binary, vectors binary, width int"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x); without
    vectors that are null or hold a null or a component that isn't finite."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~bad).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
    )


def _pack(vectors: DataFrame) -> DataFrame:
    """Blocks of up to ``BLOCK`` vectors of one width."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            widths, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            starts = np.cumsum(widths) - widths
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                for some in np.split(rows, range(BLOCK, len(rows), BLOCK)):
                    values = flat[starts[some][:, None] + np.arange(width)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([ids[some].tobytes()]),
                            pa.array([values.astype(np.int64).tobytes()]),
                            pa.array([int(width)], pa.int32()),
                        ],
                        ["ids", "vectors", "width"],
                    )

    return vectors.select("vec_id", "vector").mapInArrow(scan, PACKED)


def _matrix(blocks: list[dict], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, vectors).  Floats hold their products exactly up to 2^53; larger
    ones stay whole numbers."""
    ids = np.concatenate([np.frombuffer(b["ids"], np.int64) for b in blocks])
    found = np.concatenate([np.frombuffer(b["vectors"], np.int64) for b in blocks]).reshape(len(ids), width)
    exact = width * float(np.abs(found).max(initial=0)) ** 2 < 2**51
    return ids, found.astype(np.float64) if exact else found


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors[:, None, :].astype(np.float64) - pivots[None]) ** 2).sum(2))


class Best:
    """The best k of each query of a block among the vectors seen so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.table, self.norms = _distances(queries, pivots), (queries.astype(float) ** 2).sum(1)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        self.evaluated = 0

    def see(self, ids: np.ndarray, vectors: np.ndarray, table: np.ndarray) -> None:
        norms, queries = (vectors.astype(float) ** 2).sum(1), self.queries
        if vectors.dtype != queries.dtype:
            vectors, queries = vectors.astype(np.int64), queries.astype(np.int64)
        for i, query in enumerate(queries):
            apart = np.abs(table - self.table[i]).max(1)
            # A little more than the limit, for what the roots are rounded by.
            limit = (self.norms[i] + norms - apart**2) / 2 + 1e-9 * (self.norms[i] + norms) + 1
            order = np.argsort(-limit)
            scores, names = self.found[i]
            for at in range(0, len(order), STEP):
                if len(scores) == self.k and limit[order[at]] < scores[-1]:
                    break
                some = order[at : at + STEP]
                some = some[ids[some] != self.ids[i]]
                self.evaluated += len(some)
                scores = np.concatenate((scores, (vectors[some] @ query).astype(np.int64)))
                names = np.concatenate((names, ids[some]))
                top = np.lexsort((names, -scores))[: self.k]
                scores, names = scores[top], names[top]
            self.found[i] = scores, names


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of ``vectors`` with the
    largest inner products with each vector of ``queries``.

    Both are (vec_id, vector of whole numbers) without nulls, as from
    ``whole_vectors``.  Rows with the query's own id are left out.  Equal
    scores rank by vec_id; fewer than k candidates are all returned.  Only
    vectors of one width are compared.  Repeated rows of ``vectors`` are
    candidates of their own; an id that ``queries`` repeats asks once, with
    its smallest vector.
    """
    spark = vectors.sparkSession
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    points: dict[int, np.ndarray] = {}
    for row in chosen:
        points.setdefault(len(row.vector), []).append(row.vector)
    points = {width: np.array(rows, float) for width, rows in points.items()}

    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked, held = queries.count(), vectors.count()
    across = asked // QUERIES_IN_CELL + 1
    # Cells are smaller while there are fewer of them than the cluster has cores.
    cores = int(spark.conf.get("spark.sql.shuffle.partitions"))
    down = max(held // VECTORS_IN_CELL + 1, min(held // BLOCK + 1, cores))

    def dealt(blocks: DataFrame, kind: int, column: F.Column, row: F.Column) -> DataFrame:
        return blocks.select((row * across + column).cast("int").alias("cell"), F.lit(kind).alias("kind"), "*")

    def own(count: int) -> F.Column:
        return F.pmod(F.xxhash64("ids"), F.lit(count))

    def every(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    met = dealt(_pack(queries).select("*", every(down).alias("at")), 0, own(across), F.col("at")).unionByName(
        dealt(_pack(vectors).select("*", every(across).alias("at")), 1, F.col("at"), own(down))
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, blocks, best = None, {}, {}

        def told() -> Iterator[pa.RecordBatch]:
            for some in best.values():
                sizes = [len(s) for s, _ in some.found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(some.ids, sizes)),
                        pa.array(np.concatenate([n for _, n in some.found])),
                        pa.array(np.concatenate([s for s, _ in some.found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                if row["cell"] != now:
                    yield from told()
                    now, blocks, best = row["cell"], {}, {}
                if row["kind"] == 0:  # a cell's queries come before its vectors
                    blocks.setdefault(width, []).append(row)
                elif width in blocks:
                    at = points.get(width, np.zeros((1, width)))
                    if width not in best:
                        best[width] = Best(*_matrix(blocks[width], width), at, k)
                    ids, values = _matrix([row], width)
                    best[width].see(ids, values, _distances(values, at))
        yield from told()

    found = (
        met.select("cell", "kind", "ids", "vectors", "width")
        .repartitionById(across * down, "cell")
        .sortWithinPartitions("cell", "kind")
        .mapInArrow(scan, "query_id long, vec_id long, score long")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
