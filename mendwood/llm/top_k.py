"""Exact top-k search by inner product over integer vectors, pruned by segment statistics.

Split two vectors into segments of n components. Their squared distance is at least the sum over segments of
n * ((difference of means)^2 + (difference of standard deviations)^2), and finer segments give a tighter bound (Hwang,
Han and Ahn, 2012). Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, this gives an upper bound on the inner product. Candidates
are tested coarse to fine against a query's current k-th best score, and only those that pass are scored exactly.

Queries are partitioned into blocks and candidates into tiles of bounded size. Blocks are written to shared storage.
Each task receives a tile and the paths of a group of blocks (a lane), which it memory-maps one at a time. This avoids
shuffling queries to every tile or candidates to every block. Tiles are searched in rounds of increasing size. Each
round uses the k-th best scores from earlier rounds as thresholds, so it prunes from the first candidate and returns
few rows. Neither side is collected or broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendwood.llm.batches import run_start_mask
from mendwood.local import create_local_dataframe
from mendwood.sources import filesystem
from mendwood.sources.arrow_files import memory_map_batch, save_batch
from mendwood.workspace import new_scratch_path, ship_package, materialize

# Inner products of vectors within this squared norm fit in 64 bits.
MAX_SQUARED_NORM = 2.0**62
# Bounds are doubles. This tolerance, relative to the norms, keeps rounding errors from pruning a true result.
BOUND_TOLERANCE = 1e-9
# When more than this fraction of pairs remains, one matrix product is cheaper than evaluating pairs individually.
DENSE_FRACTION_THRESHOLD = 0.05
PAIRS_PER_STEP = 1 << 18
COMPONENTS_PER_GATHER = 1 << 18
VECTOR_COMPONENTS = 64
NO_SCORE_THRESHOLD = np.iinfo(np.int64).min


@dataclass(frozen=True)
class TilingSettings:
    """Block, tile and lane sizes, and the growth factor of search rounds.

    These limit memory use and shuffle size without affecting results. A vector counts as one unit of size per
    `VECTOR_COMPONENTS` components.
    """

    block_queries: int = 8192
    tile_candidates: int = 8192
    lane_blocks: int = 64
    wave_growth: int = 16


def quantise_vector(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component x, or null if it is null, non-finite or exceeds 62 bits."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantise_component)


def segment_lengths(dimension: int) -> list[int]:
    """Return segment lengths from coarse to fine, dividing by four at each level down to two components."""
    lengths = [2]
    while 4 * lengths[0] < dimension:
        lengths.insert(0, 4 * lengths[0])
    return lengths


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so their distances lower-bound the vector distances."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), -1, length).astype(float)
    return np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _compute_pair_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the selected pairs in batches."""
    products = np.empty(len(rows), left.dtype)
    batch_size = max(COMPONENTS_PER_GATHER // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def prune_candidates(
    query_levels: list[np.ndarray],
    candidate_levels: list[np.ndarray],
    thresholds: np.ndarray,
) -> tuple:
    """Return the (query, candidate) indices whose upper bound meets the query's threshold at every resolution.

    Segment statistics preserve vector norms, so their inner product is an upper bound on that of the vectors.
    """
    levels = list(zip(query_levels, candidate_levels))
    keep_mask = np.ones((len(thresholds), len(candidate_levels[0])), bool)
    while (
        levels
        and np.count_nonzero(keep_mask) > DENSE_FRACTION_THRESHOLD * keep_mask.size
    ):
        query_stats, candidate_stats = levels.pop(0)
        keep_mask &= query_stats @ candidate_stats.T >= thresholds[:, None]
    rows, columns = np.nonzero(keep_mask)
    for query_stats, candidate_stats in levels:
        meets_threshold = (
            _compute_pair_products(query_stats, candidate_stats, rows, columns)
            >= thresholds[rows]
        )
        rows = rows[meets_threshold]
        columns = columns[meets_threshold]
    return rows, columns


def search_tile(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
    min_scores: np.ndarray | int = NO_SCORE_THRESHOLD,
) -> tuple:
    """Find each query's top `k` candidates that meet its minimum score.

    Returns arrays of query indices, candidate ids and scores. `candidate_ids` must be sorted in ascending order.
    """
    lengths = segment_lengths(queries.shape[1])
    query_levels = [segment_statistics(queries, length) for length in lengths]
    candidate_levels = [segment_statistics(candidates, length) for length in lengths]
    tolerance = (
        BOUND_TOLERANCE
        * np.linalg.norm(query_levels[0], axis=1)
        * np.linalg.norm(candidate_levels[0], axis=1).max()
    )
    top_k = np.empty((3, 0), np.int64)
    # Ties go to earlier candidates, so later ones must exceed the k-th best score by at least 1.
    thresholds = np.full(len(queries), min_scores)
    start, step, max_step = 0, 4 * k, max(PAIRS_PER_STEP // len(queries), 4 * k)
    while start < len(candidates):
        rows, columns = prune_candidates(
            query_levels,
            [level[start : start + step] for level in candidate_levels],
            thresholds - tolerance,
        )
        columns += start
        scores = _compute_pair_products(queries, candidates, rows, columns)
        is_eligible = (scores >= thresholds[rows]) & (
            query_ids[rows] != candidate_ids[columns]
        )
        top_k = np.hstack(
            [
                top_k,
                [
                    rows[is_eligible],
                    candidate_ids[columns[is_eligible]],
                    scores[is_eligible],
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        positions = np.arange(top_k.shape[1])
        ranks = positions - np.maximum.accumulate(positions * run_start_mask(top_k[0]))
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1] + 1
        top_k, start, step = top_k[:, ranks < k], start + step, min(2 * step, max_step)
    return tuple(top_k)


def _vector_lengths(table: pa.Table) -> np.ndarray:
    return pc.list_value_length(table["vector"]).to_numpy()


def _group_by_length(table: pa.Table) -> list[pa.Table]:
    """Bucket rows by vector length so that one long vector does not force extra padding on all the others."""
    _, exponents = np.frexp(_vector_lengths(table))
    return [table.filter(exponents == exponent) for exponent in np.unique(exponents)]


def _to_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    """Return a matrix with one vector per row, truncated or zero-padded to `dimension`."""
    matrix = np.zeros((len(table), dimension), np.int64)
    components = pc.list_flatten(pc.list_slice(table["vector"], 0, dimension))
    matrix[np.arange(dimension) < _vector_lengths(table)[:, None]] = components
    return matrix


def _find_top_pairs(block: pa.Table, tile: pa.Table, k: int) -> np.ndarray:
    """Run `search_tile` on Arrow tables and map query indices to ids. Missing components are treated as zero."""
    dimension = max(
        1, int(min(_vector_lengths(block).max(), _vector_lengths(tile).max()))
    )
    query_ids = block["id"].to_numpy()
    min_scores = block["floor"].fill_null(NO_SCORE_THRESHOLD).to_numpy()
    queries = _to_matrix(block, dimension)
    candidates = _to_matrix(tile, dimension)
    rows, candidate_ids, scores = search_tile(
        query_ids, queries, tile["id"].to_numpy(), candidates, k, min_scores
    )
    return np.array([query_ids[rows], candidate_ids, scores])


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    return vectors_df.filter(
        F.col("id").isNotNull() & (squared_norm <= MAX_SQUARED_NORM)
    )


def _assign_groups(
    df: DataFrame, group_column: str, group_size: int
) -> tuple[DataFrame, int]:
    """Materialize `df`, add a group id in `group_column`, and return it with the number of groups.

    Rows are hashed by file name and row index, so duplicates are spread across groups.
    """
    df = materialize(df, f"search-{group_column}s")
    weight = F.greatest(F.ceil(F.size("vector") / VECTOR_COMPONENTS), F.lit(1))
    n_groups = (df.agg(F.sum(weight)).first()[0] or 0) // group_size + 1
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    return df.withColumn(group_column, F.pmod(position_hash, F.lit(n_groups))), n_groups


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]).cast("long"), F.lit(values[-1])))


def _plan_search_rounds(n_tiles: int, growth_factor: int) -> Iterator[range]:
    """Yield consecutive tile ranges, multiplying the end index by `growth_factor` each round."""
    start, end = 0, growth_factor
    while start < n_tiles:
        yield range(start, min(end, n_tiles))
        start = end
        end = max(end * growth_factor, end + 1)


def _write_query_blocks(queries: DataFrame) -> DataFrame:
    """Write each query block to an Arrow file in shared storage and return the `block` ids and `file` paths."""
    spark = queries.sparkSession
    folder = new_scratch_path(spark, "query-blocks")
    filesystem.make_folder(spark, folder)
    uri = filesystem.uri(spark, folder)

    def write_block(key: tuple, block: pa.Table) -> pa.Table:
        (batch,), block_id = block.combine_chunks().to_batches(), key[0].as_py()
        save_batch(batch, path := f"{uri}/{block_id}.arrow")
        return pa.table({"block": [block_id], "file": [path]})

    return materialize(
        queries.groupBy("block").applyInArrow(write_block, "block long, file string"),
        "query-files",
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tiling: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    `queries` needs `query_id` and `vector`, and `candidates` needs `vec_id` and `vector`; other columns are ignored.
    Vectors are integer arrays, and shorter ones are zero-padded. A candidate with the same id as the query is
    excluded, and ties go to the smaller id. Rows are dropped if their id, vector or any component is null, or if their
    scores could overflow 64 bits. Duplicate candidates are ranked separately, queries are deduplicated, and different
    vectors with the same query id share one ranking. If either input is empty, the result is empty.
    """
    spark = queries.sparkSession
    ship_package(spark)
    queries, n_blocks = _assign_groups(
        _filter_valid_vectors(queries, "query_id").distinct(),
        "block",
        tiling.block_queries,
    )
    candidates, n_tiles = _assign_groups(
        _filter_valid_vectors(candidates, "vec_id"), "tile", tiling.tile_candidates
    )
    lanes = range(-(-n_blocks // tiling.lane_blocks))
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )

    def search_lane(lane: pa.Table, tile: pa.Table) -> pa.Table:
        blocks = (pa.table(memory_map_batch(path)) for path in lane["file"].to_pylist())
        candidate_groups = _group_by_length(tile.sort_by("id"))
        matches = [
            _find_top_pairs(query_group, candidate_group, k)
            for block in blocks
            for query_group in _group_by_length(block)
            for candidate_group in candidate_groups
        ]
        return pa.table(
            list(np.hstack([np.empty((3, 0), np.int64), *matches])),
            names=["query_id", "vec_id", "score"],
        )

    top_k = create_local_dataframe(
        spark, [], "query_id long, rank int, vec_id long, score long"
    )
    for tile_range in _plan_search_rounds(n_tiles, tiling.wave_growth):
        previous_top_k = (
            materialize(top_k, "best-so-far") if tile_range.start else top_k
        )
        min_scores = previous_top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        blocks = _write_query_blocks(queries.join(min_scores, "id", "left")).withColumn(
            "lane", F.col("block") % len(lanes)
        )
        grouped_blocks = blocks.withColumn("tile", _explode_range(tile_range)).groupBy(
            "lane", "tile"
        )
        tiles = candidates.filter(F.col("tile").between(tile_range[0], tile_range[-1]))
        grouped_candidates = tiles.withColumn("lane", _explode_range(lanes)).groupBy(
            "lane", "tile"
        )
        matches = grouped_blocks.cogroup(grouped_candidates).applyInArrow(
            search_lane, "query_id long, vec_id long, score long"
        )
        top_k = (
            matches.union(previous_top_k.drop("rank"))
            .select("query_id", rank, "vec_id", "score")
            .filter(F.col("rank") <= k)
        )
    return top_k
