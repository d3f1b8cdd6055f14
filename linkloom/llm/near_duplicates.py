"""Group near-duplicate documents without materialising all pairs within a group.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. The rest are bucketed by MinHash band. Buckets with the same smallest id, their *leader*, are
   merged into one *candidate group*, so two near-duplicates are compared once, not once per band.
3. A task iterates over a group's members. It prunes their candidates with the Bayesian test,
   verifies the rest on the full sets, skips those already connected, and returns a spanning forest.
4. A large group is split into blocks with the leader replicated to each, which connects a large set
   of near-duplicates in linear time. Only members left outside their group's largest component are
   compared with the other blocks, in tiles. No candidate is missed, and task size stays bounded.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    segment_sums,
    union_pairs,
)
from linkloom.llm.groups import (
    TILE_COLUMNS,
    connected_components,
    assign_tiles,
    join_skewed_groups,
    with_group_aggregates,
)
from linkloom.llm.minhash import HASH_TYPE, MinHashScheme
from linkloom.llm.tasks import map_groups, map_text_batches, sanitize_text
from linkloom.operators.lineage import checkpoint, staged
from linkloom.operators.skew import broadcast_if_small
from linkloom.sources.storage import releasing_scratch

# A document takes one slot in a block, plus one more per this many shingles.
SHINGLES_PER_SLOT = 1000
# Above this many blocks, counting a group's shingles is cheaper than replicating its texts to tiles.
MANY_BLOCKS = 4


def find_near_duplicate_groups(
    documents: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_size: int = 1000,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with too few words is a single
    shingle; a null or blank text has no shingles and is never linked. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``. Rows with a null id
    are dropped. If several rows share an id, the text with the largest hash is used. Other columns
    are ignored.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", sanitize_text().alias("text")
    )
    sketches = staged(_compute_sketches(texts, scheme))
    non_empty = sketches.filter("n_shingles > 0")
    duplicates = staged(_find_identical_sets(non_empty))
    originals = non_empty.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    members = staged(_build_candidate_groups(originals, scheme, block_size))
    find_links = partial(_find_verified_links, texts, sketches, scheme)

    links = find_links(_diagonal_tiles(members))
    labels = connected_components(links, "doc_id")
    multi_block_members = members.filter("n_blocks > 1")
    if not multi_block_members.isEmpty():
        linkable_members = _prune_unlinkable_members(
            multi_block_members, texts, sketches, scheme
        )
        extra_links = find_links(
            _unresolved_tiles(linkable_members, labels, block_size)
        )
        if not extra_links.isEmpty():
            labels = connected_components(links.union(extra_links), "doc_id")

    duplicate_groups = duplicates.groupBy("original").agg(F.count("*").alias("n_rows"))
    duplicate_groups = staged(
        duplicate_groups.join(
            labels.toDF("original", "component_id"), "original", "left"
        )
    )
    duplicate_labels = join_skewed_groups(
        duplicates, duplicate_groups, "original", "doc_id"
    )
    labels = labels.union(
        duplicate_labels.select("doc_id", F.coalesce("component_id", "original"))
    )
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(labels, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return one row per kept document, with all columns. Rows with a null ``doc_id`` all remain."""
    with releasing_scratch(documents.sparkSession):
        groups = find_near_duplicate_groups(documents, scheme)
        groups = checkpoint(
            groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
        )
    deduplicated = documents.join(
        broadcast_if_small(groups.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = groups.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = documents.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        selected_row = F.max_by(F.struct("*"), F.xxhash64(sanitize_text()))
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id")
            .agg(selected_row.alias("row"))
            .select("row.*")
        )
    return deduplicated.select(*(f"`{name}`" for name in documents.columns))


def _compute_sketches(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles, bounds = scheme.shingle_sets(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": np.diff(bounds),
            "set_hash": segment_sums(shingles, bounds).view(np.int64),
            "signature": [row.tobytes() for row in scheme.signatures(shingles, bounds)],
        }

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, set_hash bigint, signature binary"
    row_sketches = map_text_batches(
        texts.withColumn("text_hash", F.xxhash64("text")), sketch_batch, schema
    )
    fingerprint = F.struct("set_hash", F.xxhash64("signature")).alias("fingerprint")
    selected_sketch = F.max_by(
        F.struct("n_shingles", "signature", fingerprint), "text_hash"
    )
    doc_sketches = row_sketches.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), selected_sketch.alias("sketch")
    )
    return doc_sketches.select("doc_id", "n_rows", "sketch.*")


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to its ``original``, the smallest id with the same shingle set."""
    fingerprints = sketches.select("doc_id", "fingerprint")
    duplicates = with_group_aggregates(
        fingerprints, "fingerprint", "doc_id", "n_rows > 1", original=F.min("doc_id")
    )
    return duplicates.filter("doc_id != original").select("doc_id", "original")


def _build_candidate_groups(
    sketches: DataFrame, scheme: MinHashScheme, block_size: int
) -> DataFrame:
    """Return each ``leader``'s members, their shared ``bands`` bitmask and the group's ``n_blocks``."""
    band_bytes = scheme.band_hashes * HASH_TYPE.itemsize
    postings = sketches.select(
        "*", F.explode(F.lit(list(range(scheme.n_bands)))).alias("band")
    )
    postings = postings.select(
        "doc_id",
        "band",
        F.expr(f"CAST(1 + n_shingles DIV {SHINGLES_PER_SLOT} AS INT) AS places"),
        F.expr(
            f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket"
        ),
    )
    collisions = with_group_aggregates(
        postings, "bucket", "doc_id", "n_rows > 1", leader=F.min("doc_id")
    )
    band_mask = F.expr("bit_or(shiftleft(1L, band)) AS bands")
    members = staged(collisions.groupBy("leader", "doc_id", "places").agg(band_mask))
    n_blocks = _count_blocks(F.sum("places"), block_size)
    return with_group_aggregates(members, "leader", "doc_id", n_blocks=n_blocks).drop(
        "n_rows"
    )


def _count_blocks(n_slots: Column, block_size: int) -> Column:
    return F.ceil(n_slots / block_size).cast("int")


def _block_hash() -> Column:
    return F.hash("leader", "doc_id")


def _diagonal_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group into one tile per block, replicating the leader to every block."""
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    hashed_block = F.array(F.pmod(_block_hash(), "n_blocks"))
    blocks = F.when(F.expr("doc_id = leader"), all_blocks).otherwise(hashed_block)
    assigned = members.withColumn("block", F.explode(blocks))
    return assigned.withColumns(
        {"known": F.col("doc_id"), **dict.fromkeys(TILE_COLUMNS, F.col("block"))}
    )


def _prune_unlinkable_members(
    members: DataFrame, texts: DataFrame, sketches: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Drop members of very large groups that have too many unique shingles to be linked.

    These are documents that share just one long passage, or copies with slightly too many edits.
    They would miss the threshold even if the group's smallest member had all their other shingles.
    """
    large_group_members = members.filter(F.col("n_blocks") > MANY_BLOCKS)
    if large_group_members.isEmpty():
        return members

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        shingles, bounds = scheme.shingle_sets(batch["text"])
        return {
            "doc_id": batch["doc_id"].take(segment_ids(bounds)),
            "shingle": shingles.view(np.int64),
        }

    shingles = map_text_batches(
        _get_member_texts(texts, large_group_members),
        explode_shingles,
        "doc_id bigint, shingle bigint",
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.expr("count(*) n"), F.expr("min(doc_id) doc_id")
    )
    unique_counts = (
        doc_frequencies.filter("n = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )
    member_stats = large_group_members.join(
        sketches.select("doc_id", "n_shingles"), "doc_id"
    ).join(unique_counts, "doc_id", "left")
    member_stats = with_group_aggregates(
        staged(member_stats), "leader", "doc_id", smallest=F.min("n_shingles")
    )
    max_intersection = F.expr("n_shingles - coalesce(n_own, 0)")
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_intersection, F.lit(0)
    )
    linkable_members = member_stats.filter(
        scheme.is_link(max_intersection, min_union)
    ).select(*members.columns)
    return members.filter(F.col("n_blocks") <= MANY_BLOCKS).union(linkable_members)


def _unresolved_tiles(
    members: DataFrame, labels: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component with all members."""
    labelled = members.join(labels, "doc_id", "left")
    known_component = F.coalesce("component_id", "doc_id").alias("known")
    labelled = staged(
        labelled.select("leader", "doc_id", "bands", "places", known_component)
    )
    component_sizes = labelled.groupBy("leader", "known").agg(
        F.sum("places").alias("places")
    )
    group_stats = component_sizes.groupBy("leader").agg(
        F.sum("places").alias("n_rows"),
        F.max(F.struct("places", "known"))["known"].alias("main"),
        _count_blocks(F.sum("places") - F.max("places"), block_size).alias("n_outer"),
        _count_blocks(F.max("places"), block_size).alias("n_inner"),
    )
    unresolved = join_skewed_groups(
        labelled, staged(group_stats.filter("n_outer > 0")), "leader", "doc_id"
    )
    return staged(assign_tiles(unresolved, F.expr("known = main"), _block_hash()))


def _get_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    member_ids = broadcast_if_small(members.select("doc_id").distinct())
    member_texts = texts.join(member_ids, "doc_id", "left_semi")
    return member_texts.groupBy("doc_id").agg(
        F.max_by("text", F.xxhash64("text")).alias("text")
    )


def _find_verified_links(
    texts: DataFrame, sketches: DataFrame, scheme: MinHashScheme, tiles: DataFrame
) -> DataFrame:
    """Return ``src``, ``dst`` edges forming a spanning forest of each tile's verified links."""
    tile_rows = (
        tiles.select("leader", *TILE_COLUMNS, "block", "doc_id", "bands", "known")
        .join(_get_member_texts(texts, tiles), "doc_id")
        .join(sketches.select("doc_id", "signature"), "doc_id")
    )
    spanning_forest = map_groups(
        tile_rows,
        ["leader", *TILE_COLUMNS],
        partial(_link_tile, scheme),
        "src bigint, dst bigint",
    )
    return staged(spanning_forest)


def _link_tile(scheme: MinHashScheme, tile: pa.RecordBatch) -> dict:
    bands = tile["bands"].to_numpy()
    blocks = tile["block"].to_numpy()
    is_diagonal = tile["first_block"][0] == tile["second_block"][0]
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), HASH_TYPE)
    signatures = signatures.reshape(len(tile), -1)
    ids, component_idx = np.unique(tile["known"].to_numpy(), return_inverse=True)
    roots, shingle_sets = np.arange(len(ids)), None
    for i in range(1, len(tile)):
        is_candidate = (bands[:i] & bands[i] != 0) & (
            roots[component_idx[:i]] != roots[component_idx[i]]
        )
        is_tile_pair = is_diagonal | (blocks[:i] != blocks[i])
        pending = scheme.survivors(
            signatures, i, np.flatnonzero(is_candidate & is_tile_pair)
        )
        chunk_size = 1
        while len(pending):
            shingle_sets = shingle_sets or _ShingleSets(scheme, tile["text"])
            linked = shingle_sets.linked(i, pending[:chunk_size])
            union_pairs(
                roots, component_idx[linked], np.full(len(linked), component_idx[i])
            )
            pending = pending[chunk_size:]
            chunk_size = 8 * chunk_size
            pending = pending[roots[component_idx[pending]] != roots[component_idx[i]]]
    is_non_root = roots != np.arange(len(ids))
    return {"src": ids[is_non_root], "dst": ids[roots[is_non_root]]}


class _ShingleSets:
    """A tile's shingle sets, dictionary-encoded so that membership tests use a small lookup table."""

    def __init__(self, scheme: MinHashScheme, texts: pa.Array):
        shingles, self.bounds = scheme.shingle_sets(texts)
        encoded = pa.array(shingles).dictionary_encode()
        self.scheme = scheme
        self.numbers = encoded.indices.to_numpy()
        self.marked = np.zeros(len(encoded.dictionary), bool)

    def linked(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        query_shingles = self.numbers[
            self.bounds[query_idx] : self.bounds[query_idx + 1]
        ]
        sizes = self.bounds[candidates + 1] - self.bounds[candidates]
        self.marked[query_shingles] = True
        is_shared = self.marked[
            self.numbers[concat_ranges(self.bounds[candidates], sizes)]
        ]
        self.marked[query_shingles] = False
        intersection = segment_sums(is_shared, lengths_to_bounds(sizes))
        return candidates[
            self.scheme.is_link(
                intersection, sizes + len(query_shingles) - intersection
            )
        ]
