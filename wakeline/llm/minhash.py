"""Group near-duplicate documents using MinHash LSH, signature filtering and exact verification.

Candidate pairs are never materialized. Buckets with the same leader (minimum document id) form a
group whose texts are compared in tiles of bounded size, and a tile returns only the edges that
merge components. An oversized group is first tiled against its leader, which merges a large cluster
of near duplicates in linear time. Members still outside the group's largest component are then
compared with all other members, so no candidate is missed.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wakeline.llm.arrays import binary_array
from wakeline.llm.columns import apply_per_batch, text_bytes
from wakeline.llm.components import connected_components, with_components
from wakeline.llm.shingles import MinHashSettings, ShingleSets, compute_band_keys
from wakeline.operators.balance import join_lookup
from wakeline.sources.workspace import materialize

# Approximate limits on the text size and document count of a block. A tile is a pair of blocks.
BLOCK_BYTES = 4 << 20
_DOCS_PER_BLOCK = 1024

_SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, bands array<long>"
# The text fingerprint distinguishes rows that share an id.
_DOC_KEY_COLUMNS = ["doc_id", "fingerprint"]


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the minimum id in the connected component, and that document is ``kept``.
    Every link is verified on the full shingle sets; a pair exactly at the threshold is linked.

    A null or wordless text has no shingles and is never linked. A row with a null id is never
    linked, has a null component and is kept. Rows that share an id share a component. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("fingerprint"),
        text_bytes().alias("text"),
    )
    sketch = apply_per_batch(
        partial(_compute_sketches, settings=settings),
        col("text"),
        result=_SKETCH_SCHEMA,
    )
    # A text cannot be split, so weighting it above half a block would only create empty blocks.
    block_fraction = expr(
        f"least(greatest(length(text) / {block_bytes}, 1 / {_DOCS_PER_BLOCK}), 0.5D)"
    )
    sketched_df = texts.select(
        *_DOC_KEY_COLUMNS, block_fraction.alias("share"), sketch.alias("sketch")
    )
    sketches = materialize(sketched_df.select(*_DOC_KEY_COLUMNS, "share", "sketch.*"))

    valid_sketches = _with_canonical_ids(
        sketches.filter("doc_id is not null and n_shingles > 0")
    )
    near_duplicate_edges = _find_near_duplicate_components(
        valid_sketches.filter("doc_id = original"), texts, settings
    )
    components = connected_components(
        near_duplicate_edges.union(valid_sketches.select("doc_id", "original"))
    )
    grouped_df = with_components(
        sketches.select("doc_id", "n_shingles"), "doc_id", components
    )
    return grouped_df.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    Ties on id are broken by the text that sorts first. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, settings).filter("doc_id is not null")
    duplicate_ids = materialize(
        groups.groupBy("doc_id", "kept").count().filter("not kept or count > 1")
    )
    unique_df = join_lookup(
        docs, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    tied_df = join_lookup(
        docs, duplicate_ids.filter("kept").select("doc_id"), ["doc_id"], "left_semi"
    )
    first_rows = tied_df.groupBy("doc_id").agg(
        min_by(struct("*"), text_bytes()).alias("row")
    )
    deduplicated_df = unique_df.unionByName(first_rows.select("row.*"))
    return deduplicated_df.select(
        *[deduplicated_df[deduplicated_df.columns.index(name)] for name in docs.columns]
    )


def _compute_sketches(texts: pa.Array, settings: MinHashSettings) -> pa.Array:
    shingle_sets = ShingleSets(texts, settings.shingle_words)
    signatures = shingle_sets.signatures(settings)
    bands = compute_band_keys(signatures, settings.band_rows)
    row_offsets = np.arange(len(texts) + 1)
    normalized_texts = shingle_sets.words.joined(shingle_sets.words.offsets).to_pylist()
    fields = {
        "n_shingles": shingle_sets.sizes,
        "digest": pa.array(
            [hashlib.sha256(text).digest() for text in normalized_texts]
        ),
        # One byte per MinHash value is enough for filtering: collisions cause no false negatives.
        "signature": binary_array(
            signatures.astype(np.uint8).ravel(), row_offsets * settings.hashes
        ),
        "bands": pa.ListArray.from_arrays(row_offsets * bands.shape[1], bands.ravel()),
    }
    return pa.record_batch(fields).to_struct_array()


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the minimum id with the same words. Only these ids are bucketed."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), _rows()
    )
    joined_df = join_lookup(
        sketches, digest_groups.filter("rows > 1").drop("rows"), ["digest"], "left"
    )
    return joined_df.withColumn("original", coalesce("original", "doc_id"))


def _find_near_duplicate_components(
    sketches: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    members = _get_bucket_members(sketches)
    candidate_sketches = join_lookup(
        sketches,
        members.select(*_DOC_KEY_COLUMNS).distinct(),
        _DOC_KEY_COLUMNS,
        "left_semi",
    )
    signatures = candidate_sketches.select(*_DOC_KEY_COLUMNS, "signature").distinct()
    candidates = materialize(
        join_lookup(texts, signatures, _DOC_KEY_COLUMNS).distinct()
    )

    leader_tiles = _build_leader_tiles(
        members.withColumn("component_id", col("doc_id"))
    )
    components = connected_components(
        _verify_candidate_edges(leader_tiles, candidates, settings)
    )
    multi_block_members = with_components(
        members.filter("blocks > 1").drop("blocks"), "doc_id", components
    )
    return components.union(
        _verify_candidate_edges(
            _build_unmatched_tiles(multi_block_members), candidates, settings
        )
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per document and ``leader``, the minimum id of a shared LSH bucket."""
    entries = sketches.select(
        *_DOC_KEY_COLUMNS, "share", explode("bands").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(F.min("doc_id").alias("leader"), _rows())
    colliding_entries = join_lookup(
        entries, buckets.filter("rows > 1").drop("rows"), ["bucket"]
    )
    members = materialize(colliding_entries.drop("bucket").distinct())
    block_counts = members.groupBy("leader").agg(ceil(F.sum("share")).alias("blocks"))
    return join_lookup(
        members, block_counts.filter("blocks > 1"), ["leader"], "left"
    ).fillna(1, "blocks")


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of a group, replicating the leader to every tile."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    blocks = when(expr("doc_id = leader"), all_blocks).otherwise(
        array(_assign_block("blocks"))
    )
    return members.withColumn("block", explode(blocks)).withColumn(
        "partner", col("block")
    )


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of members outside a group's largest component with all its blocks."""
    component_sizes = members.groupBy("leader", "component_id").agg(
        F.sum("share").alias("share")
    )
    groups = (
        component_sizes.groupBy("leader")
        .agg(
            max_by("component_id", struct("share", "component_id")).alias("main"),
            ceil(F.max("share")).alias("main_blocks"),
            ceil(F.sum("share") - F.max("share")).alias("stray_blocks"),
            _rows(),
        )
        .filter("rows > 1")
    )
    is_main = expr("component_id = main")
    n_unmatched_blocks = col("stray_blocks")
    block = when(is_main, n_unmatched_blocks + _assign_block("main_blocks")).otherwise(
        _assign_block("stray_blocks")
    )
    n_partners = when(is_main, n_unmatched_blocks).otherwise(
        n_unmatched_blocks + col("main_blocks")
    )
    blocked_df = join_lookup(members, groups, ["leader"]).withColumn("block", block)
    return blocked_df.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))


def _verify_candidate_edges(
    tiles: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return verified edges between components within each (``block``, ``partner``) tile."""
    tile_key = array("leader", least("block", "partner"), greatest("block", "partner"))
    tile_members = tiles.select(
        *_DOC_KEY_COLUMNS,
        "component_id",
        tile_key.alias("tile"),
        expr("block <= partner").alias("is_left"),
        expr("block >= partner").alias("is_right"),
    )
    min_agreement = settings.min_agreement

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _merge_components(tile, settings, min_agreement)

    return (
        tile_members.join(candidates, _DOC_KEY_COLUMNS)
        .groupBy("tile")
        .applyInArrow(verify_tile, "a long, b long")
    )


def _merge_components(
    tile: pa.Table, settings: MinHashSettings, min_agreement: int
) -> pa.Table:
    """Compare each left text with the right texts in other components, merging on a match."""
    initial_ids = tile["component_id"].to_numpy()
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(len(tile), -1)
    component_ids = initial_ids.copy()
    is_pending = tile["is_right"].to_numpy()
    shingle_sets = None
    for left_row in np.flatnonzero(tile["is_left"].to_numpy()):
        is_pending[left_row] = False
        candidates = np.flatnonzero(
            is_pending & (component_ids != component_ids[left_row])
        )
        candidates = candidates[
            np.count_nonzero(signatures[candidates] == signatures[left_row], 1)
            >= min_agreement
        ]
        if len(candidates):
            shingle_sets = shingle_sets or ShingleSets(
                tile["text"].combine_chunks(), settings.shingle_words
            )
            ids_to_merge = component_ids[
                [
                    left_row,
                    *candidates[
                        shingle_sets.similar(left_row, candidates, settings.threshold)
                    ],
                ]
            ]
            component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
    return pa.table({"a": initial_ids, "b": component_ids}).filter(
        initial_ids != component_ids
    )


def _rows() -> Column:
    return count("*").alias("rows")


def _assign_block(block_count_column: str) -> Column:
    return pmod(xxhash64("leader", *_DOC_KEY_COLUMNS), block_count_column)
