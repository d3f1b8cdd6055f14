"""Near-duplicate embedding detection by collision counting over one-dimensional projections.

1. Compute a sketch of each vector's projections, and deduplicate identical vectors.
2. Assign large sets of near-duplicates to dense clusters (the ``crowd`` column). Links within a
   cluster are counted in bulk, so its members are compared only with vectors outside it.
3. Partition each label's sketches into tiles of bounded size. A very large label is first split into
   cells by sign bits, in several separate divisions, so each sketch is replicated to few tiles.
4. Scan each tile's sorted projections for candidate pairs with enough collisions.
5. Fetch only the candidates' vectors and verify them by exact cosine similarity. The full edge list
   is never materialized: each tile returns link counts and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import to_matrix, to_unit_vectors, union_pairs
from linkloom.llm.collisions import (
    CollisionScheme,
    find_candidate_pairs,
    compute_cell_codes,
    centre_sketches,
)
from linkloom.llm.crowds import NO_CLUSTER, pack_sign_bits, assign_dense_clusters
from linkloom.llm.groups import (
    TILE_COLUMNS,
    connected_components,
    assign_tiles,
    join_skewed_groups,
    with_group_aggregates,
)
from linkloom.llm.tasks import map_batches, map_groups
from linkloom.llm.words import concat_text_bytes
from linkloom.operators.lineage import staged
from linkloom.operators.sieve import BloomFilter

MAX_CELL_BITS = 30
# High-dimensional blocks get fewer rows, so they fit in memory even if every row is a candidate.
MAX_BLOCK_ELEMENTS = 1 << 22
_ELEMENTS_PER_BATCH = 1 << 21
_CANDIDATES_SCHEMA = (
    "tile string, vec_id bigint, weight bigint, row int, partners array<int>, thicket int,"
    " marks array<int>"
)


def find_similar_vector_groups(
    vectors: DataFrame,
    scheme: CollisionScheme = CollisionScheme(),
    block_size: int = 65_536,
    min_crowd: int = 128,
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Two ``embedding`` values are compared, in double precision, only if they have the same dimension
    and the same non-null ``label``. An embedding that is null, empty or all zeros, or contains a null
    or non-finite value, has no links. ``n_links`` counts direct links, ``component_id`` is the
    minimum ID in the connected component, and ``kept`` is true for the vector with that ID. Rows with
    a null ID are dropped. Duplicate IDs resolve to the row with the greatest label and embedding.
    Other columns are ignored, and empty input produces no rows.

    ``vectors`` is read several times, so persist it first if it is expensive to compute.
    ``block_size`` and ``min_crowd`` affect only performance.
    """
    deduped = _deduplicate_by_id(vectors)

    def join_embeddings(df: DataFrame) -> DataFrame:
        prefiltered = BloomFilter.of(df, "vec_id").passing(
            deduped.drop("label"), "vec_id"
        )
        return df.join(prefiltered, "vec_id")

    # Collapse identical vectors into one representative, weighted by their count.
    sketched = staged(_compute_sketches(deduped, scheme, block_size))
    shared_cols = (
        F.first(name).alias(name) for name in ("space", "block_size", "signs", "sketch")
    )
    distinct_vectors = sketched.groupBy("fingerprint").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"), *shared_cols
    )
    distinct_vectors = staged(distinct_vectors)
    with_space_sizes = with_group_aggregates(
        distinct_vectors, "space", "vec_id"
    ).withColumnRenamed("n_rows", "n_in_space")
    coded_vectors = staged(
        _with_cell_codes(
            assign_dense_clusters(with_space_sizes, join_embeddings, scheme, min_crowd),
            scheme,
        )
    )
    candidates = map_groups(
        _build_tiles(coded_vectors),
        ["cell", *TILE_COLUMNS],
        partial(_screen_tile, scheme),
        _CANDIDATES_SCHEMA,
    )
    link_counts = map_groups(
        join_embeddings(staged(candidates)),
        ["tile"],
        partial(_verify_tile, scheme.threshold),
        "vec_id bigint, n_links bigint, root bigint",
    )
    link_counts = staged(link_counts.union(_count_intra_cluster_links(coded_vectors)))

    edges = link_counts.filter("vec_id != root").selectExpr(
        "vec_id AS src", "root AS dst"
    )
    fingerprint_stats = (
        distinct_vectors.join(
            link_counts.groupBy("vec_id").agg(F.sum("n_links").alias("n")),
            "vec_id",
            "left",
        )
        .filter("n > 0 OR weight > 1")
        .join(connected_components(edges, "vec_id"), "vec_id", "left")
        .selectExpr(
            "fingerprint",
            "weight AS n_rows",
            "coalesce(n, 0) + weight - 1 AS n",
            "coalesce(component_id, vec_id) AS least",
        )
    )
    members = sketched.select("vec_id", "fingerprint")
    linked = join_skewed_groups(
        members, staged(fingerprint_stats), "fingerprint", "vec_id"
    )
    return deduped.join(linked, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(n, 0) AS n_links",
        "coalesce(least, vec_id) AS component_id",
        "coalesce(least = vec_id, true) AS kept",
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep one row per non-null ID. Embeddings are shuffled only if there are duplicate IDs."""
    valid_df = vectors.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "CAST(embedding AS array<double>) AS embedding",
    )
    if valid_df.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return valid_df
    max_per_id = valid_df.groupBy("vec_id").agg(
        F.expr("max(struct(label, embedding)) AS content")
    )
    return staged(max_per_id.select("vec_id", "content.*"))


def _compute_sketches(
    df: DataFrame, scheme: CollisionScheme, block_size: int
) -> DataFrame:
    """Compute each valid vector's ``fingerprint``, ``sketch`` and ``space`` (dimension and label)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                subset = batch.filter(dims == dim)
                sketches = scheme.sketches(to_unit_vectors(subset["embedding"]))
                yield dict(
                    zip(subset.schema.names, subset.columns),
                    block_size=[min(block_size, MAX_BLOCK_ELEMENTS // dim + 1)]
                    * len(subset),
                    signs=pack_sign_bits(sketches),
                    sketch=list(map(bytes, sketches)),
                )

    valid_df = df.filter(
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    ).selectExpr(
        "vec_id",
        "struct(xxhash64(label, embedding) a, xxhash64('again', label, embedding) b) fingerprint",
        "concat_ws(' ', size(embedding), string(label)) AS space",
        "embedding",
    )
    schema = (
        "vec_id bigint, fingerprint struct<a: bigint, b: bigint>, space string, block_size int,"
        " signs bigint, sketch binary"
    )
    return map_batches(valid_df, sketch_batches, schema)


def _with_cell_codes(df: DataFrame, scheme: CollisionScheme) -> DataFrame:
    """Add ``codes``, the vector's cell code in each division of its space."""

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for bits in pc.unique(batch["bits"]).to_pylist():
                subset = batch.filter(pc.equal(batch["bits"], bits))
                codes = _compute_division_codes(
                    _to_sketch_matrix(subset), bits, scheme.n_divisions(bits)
                )
                yield dict(
                    zip(subset.schema.names, subset.columns),
                    codes=np.transpose(codes).tolist(),
                )

    layout = _choose_cell_bits(F.expr("n_in_space / block_size"), scheme)
    passthrough_cols = ["vec_id", "weight", "space", "block_size", "crowd", "sketch"]
    schema = (
        "vec_id bigint, weight bigint, space string, block_size int, crowd bigint, sketch binary,"
        " bits int, codes array<int>"
    )
    return map_batches(
        df.select(*passthrough_cols, layout["bits"].alias("bits")), add_codes, schema
    )


def _choose_cell_bits(n_blocks: Column, scheme: CollisionScheme) -> Column:
    """Choose the number of sign ``bits`` that replicates each sketch to the fewest tiles."""
    layouts = [
        F.struct(
            (F.ceil(n_blocks / (1 << bits)) * scheme.n_divisions(bits)).alias("copies"),
            F.lit(bits).alias("bits"),
        )
        for bits in range(MAX_CELL_BITS + 1)
    ]
    return F.least(*layouts)


def _build_tiles(coded_vectors: DataFrame) -> DataFrame:
    """Split each ``cell`` into tiles covering all pairs except those within one large cluster."""
    cell_rows = coded_vectors.select(
        "*", F.posexplode("codes").alias("division", "code")
    ).drop("codes")
    cell_rows = cell_rows.withColumn(
        "cell", F.concat_ws(" ", "space", "division", "code")
    )
    n_members = F.expr(f"IF(crowd = {NO_CLUSTER} OR 2 * n < block_size, 0, n)")
    block_size = F.max("block_size")
    cluster_sizes = cell_rows.groupBy("cell", "block_size", "crowd").agg(
        F.count("*").alias("n")
    )
    cell_stats = cluster_sizes.groupBy("cell").agg(
        F.sum("n").alias("n_rows"),
        F.max(F.struct(n_members, "crowd"))["crowd"].alias("main"),
        F.ceil((F.sum("n") - F.max(n_members)) / block_size)
        .cast("int")
        .alias("n_outer"),
        F.ceil(F.max(n_members) / block_size).cast("int").alias("n_inner"),
    )
    with_cell_stats = join_skewed_groups(
        cell_rows,
        staged(cell_stats.filter("n_rows > 1 AND n_outer > 0")),
        "cell",
        "vec_id",
    )
    tiles = assign_tiles(
        with_cell_stats,
        F.expr("n_inner > 0 AND crowd = main"),
        F.hash("cell", "vec_id"),
    )
    vector_cols = ["vec_id", "weight", "crowd", "sketch"]
    return tiles.select(
        "cell", *TILE_COLUMNS, "block", "bits", "division", *vector_cols
    )


def _count_intra_cluster_links(coded_vectors: DataFrame) -> DataFrame:
    """Return each member's ``n_links`` within its cluster, and the minimum member ID as ``root``."""
    members = coded_vectors.filter(F.col("crowd") != NO_CLUSTER).select(
        "vec_id", "weight", "crowd"
    )
    with_cluster_stats = with_group_aggregates(
        members, "crowd", "vec_id", n=F.sum("weight"), root=F.min("vec_id")
    )
    return with_cluster_stats.selectExpr("vec_id", "n - weight AS n_links", "root")


def _to_sketch_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return concat_text_bytes(batch["sketch"])[0].view(np.int8).reshape(len(batch), -1)


def _compute_division_codes(
    sketches: np.ndarray, bits: int, n_divisions: int
) -> list[np.ndarray]:
    centred = centre_sketches(sketches)
    return [
        compute_cell_codes(centred, bits, (2, division))
        for division in range(n_divisions)
    ]


def _screen_tile(scheme: CollisionScheme, tile: pa.RecordBatch) -> dict:
    """Return each candidate ``row`` with its later ``partners`` and its dense group (``thicket``).

    Pairs that match on any exclusion key (``marks``) are skipped because they are counted elsewhere:
    in their cluster, in their own block's tile, or in an earlier division where they shared a cell.
    """
    tile = tile.sort_by("vec_id")
    tile_info = tile[:1].to_pylist()[0]
    sketches = _to_sketch_matrix(tile)
    row_indices = np.arange(len(tile))
    cluster_ids, first_indices, inverse = np.unique(
        tile["crowd"], return_index=True, return_inverse=True
    )
    group_ids = np.where(
        cluster_ids[inverse] == NO_CLUSTER, row_indices, first_indices[inverse]
    )
    blocks = (
        row_indices
        if tile_info["first_block"] == tile_info["second_block"]
        else tile["block"].to_numpy()
    )
    exclusion_keys = np.transpose(
        [
            group_ids,
            blocks,
            *_compute_division_codes(
                sketches, tile_info["bits"], tile_info["division"]
            ),
        ]
    )

    pairs = find_candidate_pairs(scheme, sketches, group_ids)
    left, right = pairs[
        :, (exclusion_keys[pairs[0]] != exclusion_keys[pairs[1]]).all(1)
    ]
    key_varies = np.zeros(exclusion_keys.shape, bool)
    member_indices, key_indices = np.nonzero(
        exclusion_keys != exclusion_keys[group_ids]
    )
    key_varies[group_ids[member_indices], key_indices] = True
    in_dense_group = key_varies.all(1)[group_ids]
    candidate_rows = np.unique(
        np.concatenate([left, right, row_indices[in_dense_group]])
    )
    offsets = np.searchsorted(left, np.append(candidate_rows, len(tile)))
    return {
        "tile": [" ".join(str(tile_info[name]) for name in ["cell", *TILE_COLUMNS])]
        * len(candidate_rows),
        "vec_id": tile["vec_id"].take(candidate_rows),
        "weight": tile["weight"].take(candidate_rows),
        "row": candidate_rows,
        "partners": pa.ListArray.from_arrays(offsets, right.astype(np.int32)),
        "thicket": np.where(in_dense_group, group_ids, -1)[candidate_rows],
        "marks": exclusion_keys[candidate_rows].tolist(),
    }


def _verify_tile(threshold: float, tile: pa.RecordBatch) -> dict:
    """Verify candidates and return each linked vector's weighted link count and tree ``root``."""
    tile = tile.sort_by("row")
    links = _LinkAccumulator(
        to_unit_vectors(tile["embedding"]), tile["weight"].to_numpy(), threshold
    )
    partners = np.searchsorted(tile["row"], tile["partners"].flatten())
    links.add_pairs(tile["partners"].value_parent_indices().to_numpy(), partners)

    group_ids = tile["thicket"].to_numpy()
    exclusion_keys = to_matrix(tile["marks"])
    order = np.argsort(group_ids, kind="stable")
    for members in np.split(
        order, np.flatnonzero(np.diff(group_ids[order], prepend=-1))
    )[1:]:
        links.add_thicket(members, exclusion_keys[members])
    ids = tile["vec_id"].to_numpy()
    has_links = links.counts > 0
    columns = {"vec_id": ids, "n_links": links.counts, "root": ids[links.roots]}
    return {name: column[has_links] for name, column in columns.items()}


class _LinkAccumulator:
    """Accumulates weighted link ``counts`` and union-find ``roots`` for a set of vectors."""

    def __init__(
        self, unit_vectors: np.ndarray, weights: np.ndarray, threshold: float
    ) -> None:
        self.units = unit_vectors
        self.weights = weights
        self.threshold = threshold
        self.counts = np.zeros(len(unit_vectors), np.int64)
        self.roots = np.arange(len(unit_vectors))

    def add_pairs(self, left: np.ndarray, right: np.ndarray) -> None:
        n_batches = len(left) * self.units.shape[1] // _ELEMENTS_PER_BATCH + 1
        for pairs in np.array_split(np.array([left, right]), n_batches, axis=1):
            pairs = pairs[
                :, np.einsum("ij,ij->i", *self.units[pairs]) >= self.threshold
            ]
            np.add.at(self.counts, pairs, self.weights[pairs[::-1]])
            union_pairs(self.roots, *pairs)

    def add_thicket(self, members: np.ndarray, exclusion_keys: np.ndarray) -> None:
        """Compare a dense group's members pairwise, skipping pairs within its largest cluster."""
        in_largest_cluster = (
            exclusion_keys[:, 0] == pc.mode(exclusion_keys[:, 0])[0]["mode"].as_py()
        )
        order = np.argsort(in_largest_cluster, kind="stable")
        n_outer = len(members) - in_largest_cluster.sum()
        members = members[order]
        exclusion_keys = exclusion_keys[order].T.copy()
        unit_vectors = self.units[members]
        batch_size = _ELEMENTS_PER_BATCH // len(members) + 1
        for start in range(0, n_outer, batch_size):
            left_slice = slice(start, min(start + batch_size, n_outer))
            right_slice = slice(start, None)
            is_link = np.triu(
                unit_vectors[left_slice] @ unit_vectors[right_slice].T
                >= self.threshold,
                1,
            )
            for key in exclusion_keys:
                is_link &= key[left_slice, None] != key[right_slice]
            left = members[left_slice]
            right = members[right_slice]
            self.counts[left] += np.einsum("ij,j", is_link, self.weights[right])
            self.counts[right] += np.einsum("i,ij", self.weights[left], is_link)
            while (
                is_unmerged := is_link & (self.roots[left, None] != self.roots[right])
            ).any():
                needs_merge = is_unmerged.any(0)
                union_pairs(
                    self.roots,
                    left[is_unmerged[:, needs_merge].argmax(0)],
                    right[needs_merge],
                )
