"""Exact top-k search by inner product, using distributed histogram selection.

Queries and candidates are partitioned into blocks, and each task scores one tile (a query block by a candidate block).
Tasks emit only a histogram per query rather than raw scores, and the merged histograms identify the bin containing each
query's k-th highest score. The next pass subdivides that bin. Once the k-th score is located, a final pass selects the
candidates at or above it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from granary.llm.frames import leaves_only_its_result, count_partitions
from granary.scratch import MaterializedFrame, measure

_INT64_EXACT_LIMIT = 2**61
# For scores below each bound, the narrowest dtypes that represent every partial sum and score range exactly.
_DTYPES_BY_LIMIT = {
    2**23: (np.float32, np.int32),
    2**52: (np.float64, np.int64),
    _INT64_EXACT_LIMIT: (np.int64, np.int64),
}
_QUERY_BATCH_SIZE = 64
_TILES_PER_CORE = 2
_MIN_TILE_SIDE = 1024


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null if the vector is null or has a null or non-finite component."""
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@leaves_only_its_result
def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    n_bins: int = 256,
    query_block: int = 8192,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, as `query_id`, `rank` (1-based), `vec_id`, `score`.

    Both inputs need an integer `vec_id` and a `vector` of integers (see `quantize`); other columns are ignored. Ties
    go to the smaller id, and a query with fewer than `k` candidates returns them all. Rows with a null id, vector or
    component are dropped. Short and empty vectors are zero-padded. Duplicate candidates count separately; queries are
    deduplicated by id, keeping the greatest vector. Raises ValueError if a score might not fit in 62 bits. Each task
    holds at most roughly `query_block` queries and `candidate_block` candidates.
    """
    if k < 1 or n_bins < 2:
        raise ValueError("k must be at least 1 and n_bins at least 2")
    # Partition candidates by a materialized row id, so that a heavily duplicated vec_id does not cause skew.
    valid_candidates = measure(
        _filter_valid_vectors(candidates).withColumn(
            "number", F.monotonically_increasing_id()
        ),
        norm=F.max(_l2_norm()),
    )
    score_bound = F.ceil(
        F.least(
            _l2_norm() * (valid_candidates.metrics["norm"] or 0.0) * (1 + 1e-9),
            F.lit(float(_INT64_EXACT_LIMIT)),
        )
    )
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    bounded_queries = measure(
        unique_queries.withColumns({"low": -score_bound, "high": score_bound}),
        reach=F.max("high"),
    )
    exact_types = [
        types
        for bound, types in _DTYPES_BY_LIMIT.items()
        if (bounded_queries.metrics["reach"] or 0) < bound
    ]
    if not exact_types:
        raise ValueError(
            "the inner products of these vectors may overflow; quantize them more coarsely"
        )
    tiles = _TileGrid(
        valid_candidates,
        query_block,
        candidate_block,
        partial(_iter_score_batches, *exact_types[0], skip_own_id),
    )

    located = []
    remaining = bounded_queries.rows
    n_remaining = bounded_queries.count
    while n_remaining or not located:
        binned = remaining.withColumn("width", F.expr(f"(high - low) div {n_bins} + 1"))
        counts = tiles.run(
            binned,
            n_remaining,
            partial(_build_score_histograms, k, n_bins),
            "vec_id long, bin long, n long",
        )
        narrowed = measure(
            _narrow_score_ranges(binned, counts, k),
            remaining=F.count_if(~F.col("is_located")),
        )
        located.append(narrowed.rows.filter("is_located"))
        remaining = narrowed.rows.filter("not is_located")
        n_remaining = narrowed.metrics["remaining"]

    thresholds = reduce(DataFrame.unionByName, located)
    tile_top_k = tiles.run(
        thresholds,
        bounded_queries.count,
        partial(_select_top_k_candidates, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _l2_norm() -> Column:
    return F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


@dataclass(frozen=True)
class _TileGrid:
    candidates: MaterializedFrame
    query_block: int
    candidate_block: int
    score: Callable

    def run(
        self, queries: DataFrame, n_queries: int, summarize: Callable, schema: str
    ) -> DataFrame:
        """Cogroup every query block with every candidate block, and summarize each tile's scores."""
        n_rows, n_columns = self._grid(n_queries)
        score = self.score

        def process_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            parts = [
                summarize(*scored) for scored in score(tile_queries, tile_candidates)
            ]
            return pa.concat_tables(parts) if parts else pa.table({})

        row = F.pmod(F.xxhash64("vec_id"), F.lit(n_rows))
        column = F.pmod(F.xxhash64("number"), F.lit(n_columns))
        n_tiles = n_rows * n_columns
        query_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
        candidate_tiles = F.sequence(column, F.lit(n_tiles - 1), F.lit(n_columns))
        cogrouped = _group_by_tile(queries, query_tiles, n_tiles).cogroup(
            _group_by_tile(self.candidates.rows, candidate_tiles, n_tiles)
        )
        return cogrouped.applyInArrow(process_tile, schema)

    def _grid(self, n_queries: int) -> tuple[int, int]:
        """Return the grid shape. Large square tiles minimize replication, so shrink them only enough to use all cores."""
        target_tiles = (
            _TILES_PER_CORE
            * self.candidates.rows.sparkSession.sparkContext.defaultParallelism
        )
        area = max(n_queries * self.candidates.count // target_tiles, _MIN_TILE_SIDE**2)
        n_rows = count_partitions(n_queries, min(math.isqrt(area), self.query_block))
        width = min(
            count_partitions(area, count_partitions(n_queries, n_rows)),
            self.candidate_block,
        )
        return n_rows, count_partitions(self.candidates.count, width)


def _group_by_tile(vectors: DataFrame, tiles: Column, n_tiles: int) -> GroupedData:
    # Tiles are compute-heavy for their byte size, so assign them round-robin to partitions that are not coalesced.
    n_partitions = min(
        n_tiles, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    replicated = vectors.withColumn("tile", F.explode(tiles)).withColumn(
        "turn", (F.col("tile") % n_partitions).cast("int")
    )
    return (
        replicated.drop("number")
        .repartitionById(n_partitions, "turn")
        .groupBy("turn", "tile")
    )


def _iter_score_batches(
    number_type: type,
    score_type: type,
    skip_own_id: bool,
    queries: pa.Table,
    candidates: pa.Table,
) -> Iterator[tuple]:
    """Yield each query batch with the candidate ids, the score matrix and a mask of scores at or above `low`."""
    if not (len(queries) and len(candidates)):
        return
    n_dimensions = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    ids = candidates["vec_id"].to_numpy()
    candidate_matrix = _to_matrix(candidates, n_dimensions, number_type)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        scores = (
            _to_matrix(batch, n_dimensions, number_type) @ candidate_matrix.T
        ).astype(score_type)
        is_eligible = scores >= batch["low"].to_numpy().astype(score_type)[:, None]
        if skip_own_id:
            is_eligible &= batch["vec_id"].to_numpy()[:, None] != ids
        yield batch, ids, scores, is_eligible


def _to_matrix(vectors: pa.Table, n_dimensions: int, number_type: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors["vector"]).to_numpy()
    matrix = np.zeros((len(vectors), n_dimensions), number_type)
    matrix[np.arange(n_dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors["vector"]
    ).to_numpy()
    return matrix


def _build_score_histograms(
    k: int, n_bins: int, queries: pa.Table, _, scores: np.ndarray, contends: np.ndarray
) -> pa.Table:
    """Count scores per query and bin, with `n_bins` as the overflow bin.

    Bins below the tile's local k-th score cannot affect the result and are omitted.
    """
    counts = np.empty((len(queries), n_bins + 1), np.int64)
    for row, (low, width) in enumerate(
        zip(queries["low"].to_pylist(), queries["width"].to_pylist())
    ):
        bins = (scores[row][contends[row]] - low) // width
        counts[row] = np.bincount(np.minimum(bins, n_bins), minlength=n_bins + 1)
    n_higher = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (n_higher < k))
    return pa.table(
        {"vec_id": queries["vec_id"].take(rows), "bin": bins, "n": counts[rows, bins]}
    )


def _narrow_score_ranges(queries: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """Narrow each query's range to the bin of its k-th score. With fewer than k candidates there is no such bin."""
    descending_window = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    kth_bins = (
        counts.groupBy("vec_id", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("reached", F.sum("n").over(descending_window))
        .filter((F.col("reached") >= k) & (F.col("reached") - F.col("n") < k))
    )
    low = F.col("low") + F.zeroifnull("bin") * F.col("width")
    is_located = F.col("bin").isNull() | (F.col("width") == 1) | (F.col("reached") == k)
    return queries.join(kth_bins, "vec_id", "left").select(
        "vec_id",
        "vector",
        low.alias("low"),
        (low + F.col("width") - 1).alias("high"),
        is_located.alias("is_located"),
    )


def _select_top_k_candidates(
    k: int, queries: pa.Table, ids: np.ndarray, scores: np.ndarray, contends: np.ndarray
) -> pa.Table:
    """Select a tile's top k per query at or above the threshold. Among ties, only its smallest ids can make the global top k."""
    rows, columns = np.nonzero(contends)
    columns = columns[np.lexsort((ids[columns], -scores[rows, columns], rows))]
    is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    rows, columns = rows[is_top_k], columns[is_top_k]
    top_scores = scores[rows, columns].astype(np.int64)
    return pa.table(
        {
            "query_id": queries["vec_id"].take(rows),
            "vec_id": ids[columns],
            "score": top_scores,
        }
    )
