"""Group near-duplicate embeddings using an inverted multi-index and exact cosine similarity.

Each vector is assigned to one home cell and probes as many nearest cells as the target recall
requires. Neighbouring cells share a shard, so a vector is shuffled once per shard rather than once
per cell, and stores only its first and last probed cells. Oversized shards are split into tiles of
bounded size. Tiles return link counts and spanning edges instead of all matching pairs.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    exists,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from wakeline.llm.arrays import lengths_to_offsets
from wakeline.llm.components import connected_components, with_components
from wakeline.llm.multi_index import MultiIndex
from wakeline.llm.vectors import as_matrix, is_finite_vector, normalize_rows
from wakeline.operators.balance import Lookup, join_lookup
from wakeline.shipping import ship_library
from wakeline.sources.workspace import materialize

_SHARD_KEY_COLUMNS = ["label", "width", "shard"]
_LINKS_SCHEMA = "node long, n_links long, vec_id long, reaches long"
# Leave headroom: a shard that exceeds one block doubles the shuffle of its query vectors.
_SHARD_FILL_FACTOR = 0.75
# Per-task array limits: values and flags per (vector, cell), and vectors per side of a comparison.
_PROBE_BATCH_SIZE = 1 << 20
_FLAG_BATCH_SIZE = 1 << 25
_VECTOR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Settings for linking same-label vectors with cosine similarity of at least ``min_cosine``.

    The codebooks are fitted on at most ``sample_vectors``, and sized for ``cell_vectors`` per cell.
    ``recall_queries`` of that sample are compared with all rows by brute force to measure recall.
    A task holds at most about ``tile_vectors`` indexed vectors and as many query vectors, or fewer
    if either side would otherwise exceed ``tile_components`` vector components.
    """

    min_cosine: float = 0.93
    target_recall: float = 0.99
    sample_vectors: int = 65_536
    recall_queries: int = 2_048
    cell_vectors: int = 16
    tile_vectors: int = 32_768
    tile_components: int = 1 << 21
    seed: int = 0

    def block_vectors(self, width: int) -> int:
        """Return the number of vectors of dimension ``width`` that fit in one side of a tile."""
        return max(1, min(self.tile_vectors, self.tile_components // width))


class EmbeddingGroups(NamedTuple):
    """The grouped rows, the cells probed per vector, and the recall relative to brute force."""

    rows: DataFrame
    visited_cells: int
    measured_recall: float | None


def find_near_duplicate_embeddings(
    embeddings: DataFrame, settings: EmbeddingDedupSettings = EmbeddingDedupSettings()
) -> EmbeddingGroups:
    """Return ``vec_id``, ``n_links``, ``component_id`` (minimum connected id) and ``kept`` per row.

    Only vectors with the same non-null ``label`` and the same length are compared. A vector that is
    null, empty or zero, or has a null or non-finite element, is never linked. A row with a null id
    is never linked, has a null component and is kept. Identical vectors are linked, including those
    in duplicate rows. Other columns are ignored, and empty input produces empty output.
    """
    ship_library(embeddings.sparkSession)
    rows = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    is_valid_vector = is_finite_vector("embedding") & exists(
        "embedding", lambda value: value != 0
    )
    distinct_df = materialize(
        rows.filter(is_valid_vector & expr("vec_id is not null and label is not null"))
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": monotonically_increasing_id(), "width": F.size("embedding")}
        )
    )
    index, queries, cells_per_shard = _fit_index(distinct_df, settings)
    n_probes, recall = _calibrate_probes(distinct_df, index, queries, settings)
    broadcast_index = embeddings.sparkSession.sparkContext.broadcast(index)
    sharded_df = _assign_shards(distinct_df, broadcast_index, n_probes, cells_per_shard)
    links = materialize(
        _find_links_by_tile(sharded_df, broadcast_index, cells_per_shard, settings)
    )

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("vec_id", "reaches"))
    grouped_df = with_components(
        join_lookup(distinct_df, link_counts, ["node"], "left"), "vec_id", components
    )
    counted_df = grouped_df.withColumn(
        "n_links", expr("coalesce(n_links, 0) + copies - 1")
    )
    matched_df = counted_df.filter("n_links > 0").select(
        "label", "embedding", "n_links", "component_id"
    )
    result = join_lookup(rows, matched_df, ["label", "embedding"], "left").selectExpr(
        "vec_id",
        "if(vec_id is null, 0, coalesce(n_links, 0)) as n_links",
        "if(vec_id is null, null, coalesce(component_id, vec_id)) as component_id",
    )
    is_canonical = expr("vec_id <=> component_id")
    return EmbeddingGroups(result.withColumn("kept", is_canonical), n_probes, recall)


def _fit_index(
    distinct_df: DataFrame, settings: EmbeddingDedupSettings
) -> tuple[MultiIndex, pa.Table, int]:
    """Fit the index on a sample and return it with the recall queries and the cells per shard."""
    group_sizes = distinct_df.groupBy("label", "width").count()
    n_vectors, max_group_size = (
        count or 1 for count in group_sizes.agg(F.sum("count"), F.max("count")).first()
    )
    sample_key = pmod(xxhash64("vec_id", "embedding"), lit(n_vectors))
    sampled_df = distinct_df.filter(sample_key < settings.sample_vectors).withColumn(
        "lot", sample_key
    )
    sort_keys = [("lot", "ascending"), ("vec_id", "ascending")]
    sample = (
        _select_comparable_vectors(sampled_df, "lot", "vec_id")
        .toArrow()
        .sort_by(sort_keys)[: settings.sample_vectors]
    )
    points = (
        normalize_rows(as_matrix(sample["embedding"]))
        if len(sample)
        else np.zeros((1, 2))
    )
    codebook_size = max(
        1,
        min(
            math.ceil(math.sqrt(max_group_size / settings.cell_vectors)),
            len(points) // 16,
        ),
    )
    index = MultiIndex.fit(
        np.pad(points, ((0, 0), (0, points.shape[1] % 2))), codebook_size, settings.seed
    )
    vectors_per_shard = _SHARD_FILL_FACTOR * settings.block_vectors(index.width)
    cells_per_shard = max(
        1, int(codebook_size * codebook_size * vectors_per_shard / max_group_size)
    )
    return (
        index,
        sample.take(np.arange(min(len(sample), settings.recall_queries))),
        cells_per_shard,
    )


def _select_comparable_vectors(
    distinct_df: DataFrame, *extra_columns: str
) -> DataFrame:
    space_key = xxhash64("label", "width").alias("space")
    return distinct_df.select("node", space_key, "embedding", *extra_columns)


def _to_normalized_matrix(vectors: pa.Array, index: MultiIndex) -> np.ndarray:
    return normalize_rows(as_matrix(vectors, index.width))


def _calibrate_probes(
    distinct_df: DataFrame,
    index: MultiIndex,
    queries: pa.Table,
    settings: EmbeddingDedupSettings,
) -> tuple[int, float | None]:
    """Return the number of cells to probe and the resulting recall on the queries' true links.

    The target recall must also hold for synthetic neighbours exactly at the threshold, which are
    the hardest to find, since the queries may have few true neighbours or only very close ones.
    """
    true_links = _count_true_links_by_probes(
        distinct_df, index, queries, settings.min_cosine
    )
    points = _to_normalized_matrix(queries["embedding"], index)
    noise = np.random.default_rng(settings.seed).normal(size=points.shape)
    noise = normalize_rows(noise - (noise * points).sum(axis=1, keepdims=True) * points)
    synthetic_neighbours = (
        settings.min_cosine * points + math.sqrt(1 - settings.min_cosine**2) * noise
    )
    home_cells = index.nearest_cells(synthetic_neighbours, 1)
    synthetic_links = Counter(
        int(index.visit_numbers(*pair)[0]) for pair in zip(points, home_cells)
    )

    def get_required_probes(links: Counter) -> int:
        probe_counts = sorted(links)
        cumulative_links = np.cumsum(
            [links[probe_count] for probe_count in probe_counts]
        )
        return (
            probe_counts[
                np.searchsorted(
                    cumulative_links, settings.target_recall * cumulative_links[-1]
                )
            ]
            if links
            else 1
        )

    n_probes = max(
        get_required_probes(true_links), get_required_probes(synthetic_links)
    )
    n_retrieved = sum(
        count for probe_count, count in true_links.items() if probe_count <= n_probes
    )
    return n_probes, n_retrieved / true_links.total() if true_links else None


def _count_true_links_by_probes(
    distinct_df: DataFrame, index: MultiIndex, queries: pa.Table, min_cosine: float
) -> Counter:
    """Find the queries' links by brute force and count them by the number of probes required."""
    broadcast_inputs = distinct_df.sparkSession.sparkContext.broadcast((index, queries))

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, queries = broadcast_inputs.value
        query_vectors = normalize_rows(as_matrix(queries["embedding"]))
        points = _to_normalized_matrix(queries["embedding"], index)
        spaces, nodes = (
            queries[name].to_numpy()[:, None] for name in ("space", "node")
        )
        for batch in batches:
            for rows in pa.table(batch).to_batches(1024):
                cosines = (
                    query_vectors
                    @ normalize_rows(
                        as_matrix(rows["embedding"], query_vectors.shape[1])
                    ).T
                )
                is_match = (cosines >= min_cosine) & (
                    spaces == rows["space"].to_numpy()
                )
                is_match &= nodes != rows["node"].to_numpy()
                home_cells = index.nearest_cells(
                    _to_normalized_matrix(rows["embedding"], index), 1
                )[:, 0]
                counts = Counter()
                for query_idx in np.flatnonzero(is_match.any(axis=1)):
                    counts.update(
                        index.visit_numbers(
                            points[query_idx], home_cells[is_match[query_idx]]
                        ).tolist()
                    )
                if counts:
                    yield pa.record_batch(
                        {"visits": list(counts), "links": list(counts.values())}
                    )

    partial_counts = _select_comparable_vectors(distinct_df).mapInArrow(
        count_links, "visits long, links long"
    )
    return Counter(dict(partial_counts.groupBy("visits").sum("links").collect()))


def _assign_shards(
    distinct_df: DataFrame, index: Broadcast, n_probes: int, cells_per_shard: int
) -> DataFrame:
    """Add each vector's ``home`` cell, ``last_cell`` probed, and the ``shards`` that it probes."""

    def build_routes(points: np.ndarray) -> pa.Array:
        cells = index.value.nearest_cells(points, n_probes)
        shards = np.sort(cells.astype(np.int64) // cells_per_shard, axis=1)
        is_new_shard = np.diff(shards, axis=1, prepend=-1) > 0
        shard_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(is_new_shard.sum(axis=1)), shards[is_new_shard]
        )
        fields = {"home": cells[:, 0], "last_cell": cells[:, -1], "shards": shard_lists}
        return pa.record_batch(fields).to_struct_array()

    @arrow_udf("home int, last_cell int, shards array<long>")
    def route_vectors(vectors: pa.Array) -> pa.Array:
        points = _to_normalized_matrix(vectors, index.value)
        batches = np.array_split(
            points, len(points) * n_probes // _PROBE_BATCH_SIZE + 1
        )
        return pa.concat_arrays(map(build_routes, batches))

    sharded_df = distinct_df.withColumn("route", route_vectors("embedding"))
    return materialize(sharded_df.select(*distinct_df.columns, "route.*"))


def _find_links_by_tile(
    sharded_df: DataFrame,
    index: Broadcast,
    cells_per_shard: int,
    settings: EmbeddingDedupSettings,
) -> DataFrame:
    """Compare each block of a shard's indexed vectors with each block of its query vectors.

    In column names, ``resident`` refers to the indexed side and ``visitor`` to the query side.
    """
    query_df = sharded_df.withColumn("shard", explode("shards")).drop("shards")
    is_home_shard = expr(f"shard = home div {cells_per_shard}")
    block_vectors = settings.block_vectors(index.value.width)
    block_counts = query_df.groupBy(*_SHARD_KEY_COLUMNS).agg(
        ceil(count_if(is_home_shard) / block_vectors).alias("resident_blocks"),
        ceil(F.count("*") / block_vectors).alias("visitor_blocks"),
    )
    non_empty_shards = Lookup(block_counts.filter("resident_blocks > 0"))
    query_df = non_empty_shards.join_to(query_df, _SHARD_KEY_COLUMNS)

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return rows.withColumns(
            {
                "is_resident": lit(side == "resident"),
                f"{side}_block": pmod(xxhash64("node"), f"{side}_blocks"),
                f"{other_side}_block": explode(
                    sequence(lit(0), col(f"{other_side}_blocks") - 1)
                ),
            }
        ).drop("resident_blocks", "visitor_blocks")

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _Tile(tile, index.value, settings.min_cosine).links()

    indexed_df = assign_tiles(query_df.filter(is_home_shard), "resident", "visitor")
    tiles = indexed_df.unionByName(assign_tiles(query_df, "visitor", "resident"))
    tile_keys = [*_SHARD_KEY_COLUMNS, "resident_block", "visitor_block"]
    # Repartition explicitly, or Spark would coalesce these small but compute-heavy partitions.
    n_tiles = (
        non_empty_shards.rows.agg(
            expr("sum(resident_blocks * visitor_blocks)")
        ).first()[0]
        or 1
    )
    n_partitions = min(
        n_tiles, 64 * sharded_df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        tiles.repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(find_tile_links, _LINKS_SCHEMA)
    )


class _Tile:
    """One block of a shard's indexed vectors, paired with one block of its query vectors.

    ``query_rows`` and ``indexed_rows`` are row indices into the tile.
    """

    def __init__(self, rows: pa.Table, index: MultiIndex, min_cosine: float) -> None:
        self._index, self._min_cosine = index, min_cosine
        (
            self._nodes,
            self._ids,
            self._copies,
            self._is_resident,
            self._homes,
            self._last_cells,
        ) = (
            rows[name].to_numpy()
            for name in ("node", "vec_id", "copies", "is_resident", "home", "last_cell")
        )
        self._units = normalize_rows(as_matrix(rows["embedding"]))
        matches_index_width = self._units.shape[1] == index.width
        self._points = (
            self._units
            if matches_index_width
            else _to_normalized_matrix(rows["embedding"], index)
        )

    def links(self) -> pa.Table:
        """Return each linked vector's link count and minimum connected id within this tile."""
        unique_ids, id_indices = np.unique(self._ids, return_inverse=True)
        counts = np.zeros(len(id_indices), np.int64)
        roots = np.arange(len(unique_ids))
        for query_rows, indexed_rows in self._candidates():
            is_match = (
                self._units[query_rows] @ self._units[indexed_rows].T
                >= self._min_cosine
            )
            is_match &= self._nodes[query_rows, None] != self._nodes[indexed_rows]
            if not is_match.any():
                continue
            query_rows = query_rows[is_match.any(axis=1)]
            is_match = is_match[is_match.any(axis=1)]
            is_match &= self._counted_here(query_rows, indexed_rows)
            counts[query_rows] += is_match @ self._copies[indexed_rows]
            counts[indexed_rows] += self._copies[query_rows] @ is_match
            query_pos, indexed_pos = np.nonzero(
                is_match
                & (
                    roots[id_indices[query_rows], None]
                    != roots[id_indices[indexed_rows]]
                )
            )
            _union_components(
                roots,
                id_indices[query_rows][query_pos],
                id_indices[indexed_rows][indexed_pos],
            )
        columns = {"node": self._nodes, "n_links": counts, "vec_id": self._ids}
        return pa.table(columns | {"reaches": unique_ids[roots[id_indices]]}).filter(
            counts > 0
        )

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each cell's query rows and indexed rows in batches of bounded size."""
        query_rows = np.flatnonzero(~self._is_resident)
        indexed_rows = np.flatnonzero(self._is_resident)
        indexed_rows = indexed_rows[np.argsort(self._homes[indexed_rows])]
        cells, starts = np.unique(self._homes[indexed_rows], return_index=True)
        rows_by_cell = np.split(indexed_rows, starts[1:])
        for query_batch in _chunk_rows(
            query_rows, _FLAG_BATCH_SIZE // (len(cells) + 1) + 1
        ):
            chunks = _chunk_rows(query_batch, _PROBE_BATCH_SIZE // (len(cells) + 1) + 1)
            probe_masks = np.hstack(
                [self._visits(chunk, cells).T.copy() for chunk in chunks]
            )
            for probe_mask, cell_rows in zip(probe_masks, rows_by_cell):
                yield from product(
                    _chunk_rows(query_batch[probe_mask]), _chunk_rows(cell_rows)
                )

    def _visits(self, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return self._index.visits(self._points[rows], self._last_cells[rows], cells)

    def _counted_here(
        self, query_rows: np.ndarray, indexed_rows: np.ndarray
    ) -> np.ndarray:
        """Return a mask that prevents pairs from being double-counted.

        Two vectors that probe each other's cell are found twice, so the pair counts only when the
        query has the smaller node id.
        """
        cells, cell_indices = np.unique(self._homes[query_rows], return_inverse=True)
        is_mutual = self._visits(indexed_rows, cells).T[cell_indices]
        return ~is_mutual | (self._nodes[query_rows, None] < self._nodes[indexed_rows])


def _chunk_rows(rows: np.ndarray, size: int = _VECTOR_BATCH_SIZE) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of each pair in ``a`` and ``b`` using vectorized union-find.

    ``roots`` maps each element to the smallest index in its component and is updated in place.
    """
    while (needs_merge := roots[a] != roots[b]).any():
        a = roots[a[needs_merge]]
        b = roots[b[needs_merge]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots[:] = next_roots
