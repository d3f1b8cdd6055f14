"""Measure how the sources of a language diverge in their use of its common terms.

For each source, and for the language as a whole, each of the language's V common terms gets a
*share*, a smoothed relative frequency: 1 + floor(10^9 * (count + smoothing) / (N + smoothing * V)),
where N is the total count of those terms. Shares are integers, so all results are exact and
independent of summation order.

Only nonzero counts are stored. Distances are summed over tiles, each covering a subset of terms and
sources, so a term is never replicated for every pair of sources.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.common_terms import find_common_terms, count_terms
from linkloom.llm.groups import TILE_COLUMNS, assign_tiles
from linkloom.llm.tasks import map_groups, sanitize_text
from linkloom.operators.lineage import staged
from linkloom.operators.ordering import top_k
from linkloom.operators.sieve import BloomFilter
from linkloom.operators.skew import broadcast_if_small
from linkloom.sources.storage import releasing_scratch, new_scratch_path

SHARE_SCALE = 10**9


@dataclass(frozen=True)
class SourceProfiles:
    """Term distributions per ``lang`` and ``source``.

    ``shares`` holds the ``share`` and ``lang_share`` of each common ``term`` that a source uses.
    ``sources`` has one row per source, with its default ``share`` for unused terms and its
    language's ``n_terms`` and ``n_sources``.
    """

    shares: DataFrame
    sources: DataFrame

    def distances(self, tile_terms: int = 2048, tile_sources: int = 128) -> DataFrame:
        """Return the ``distance`` for each ordered pair of ``source`` and ``other`` per ``lang``.

        This is the L1 distance between their shares over all common terms, or 0 if there are none.
        The tile size affects performance only.
        """
        tile_counts = {
            "n_shards": F.expr(f"n_terms DIV {tile_terms} + 1"),
            "n_outer": F.ceil(F.col("n_sources") / tile_sources).cast("int"),
            "n_inner": F.lit(0),
        }
        term_rows = self.shares.withColumns(tile_counts)
        term_rows = term_rows.withColumn(
            "shard", F.pmod(F.xxhash64("term"), "n_shards")
        )
        default_rows = self.sources.withColumns(tile_counts)
        default_rows = default_rows.withColumn(
            "shard", F.expr("explode(sequence(0, n_shards - 1))")
        )
        rows = term_rows.unionByName(default_rows, allowMissingColumns=True)
        keys = ["lang", "shard", *TILE_COLUMNS]
        tiles = assign_tiles(rows, F.lit(False), F.hash("source"))
        tiles = tiles.select(*keys, "block", "source", "term", "share", "n_terms")
        schema = "lang string, source string, other string, distance bigint"
        partials = map_groups(tiles, keys, _compute_tile_distances, schema)
        return partials.groupBy("lang", "source", "other").agg(
            F.sum("distance").alias("distance")
        )

    def telling_terms(self, k: int) -> DataFrame:
        """Return each source's top ``k`` terms by ``excess`` over the language-wide share."""
        excess = self.shares.selectExpr(
            "lang", "source", "term", "share - lang_share AS excess"
        )
        return top_k(
            excess.filter("excess > 0"),
            ["lang", "source"],
            [F.desc("excess"), "term"],
            k,
        )

    def report(self, k: int = 50) -> DataFrame:
        """Return two rankings per ``lang`` and ``source``, as ``item``, ``value`` and ``rank``.

        Rows whose ``part`` is ``pair`` rank all other sources by distance; ``term`` rows rank the
        ``k`` most overrepresented terms. Both sort by descending value, with ties broken by the
        item's UTF-8 bytes.
        """
        distance_window = Window.partitionBy("lang", "source").orderBy(
            F.desc("distance"), "other"
        )
        pairs = self.distances().withColumn(
            "place", F.row_number().over(distance_window)
        )
        pairs = pairs.selectExpr(
            "lang", "source", "'pair'", "other", "distance", "place"
        )
        terms = self.telling_terms(k)
        terms = terms.selectExpr("lang", "source", "'term'", "term", "excess", "place")
        return pairs.union(terms).toDF(
            "lang", "source", "part", "item", "value", "rank"
        )


def profile_sources(
    documents: DataFrame, min_documents: int = 30, smoothing: int = 5
) -> SourceProfiles:
    """Profile each source on the terms found in at least ``min_documents`` documents of its ``lang``.

    Terms are counted over the full ``text``. A null text, language or ``source`` is treated as an
    empty string. Every row counts as a document, including duplicates. A source with no common
    terms still gets shares. Other columns, including ids, are ignored, and empty input yields no
    sources.
    """
    if smoothing < 1:
        raise ValueError("The smoothing must be at least 1")
    counts = _count_terms_by_source(documents, min_documents)
    source_keys = documents.select(
        *(sanitize_text(name).alias(name) for name in ("lang", "source"))
    )
    by_source = counts.unionByName(source_keys, allowMissingColumns=True).groupBy(
        "lang", "source"
    )
    sources = staged(by_source.agg(F.expr("coalesce(sum(n), 0) AS total")))
    languages = sources.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")
    )
    vocab_sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"))
    languages = languages.join(vocab_sizes, "lang", "left").fillna(0)
    sources = broadcast_if_small(sources.join(languages, "lang"))

    def compute_share(count: str, total: str) -> Column:
        # Use DECIMAL: on a large corpus, a count scaled by 10^9 can overflow 64 bits.
        scaled = f"CAST({count} + {smoothing} AS DECIMAL(20)) * {SHARE_SCALE}"
        return F.expr(f"1 + {scaled} DIV greatest({total} + {smoothing} * n_terms, 1)")

    source_cols = ["lang", "source", "n_terms", "n_sources"]
    shares = counts.join(sources, ["lang", "source"]).select(
        *source_cols,
        "term",
        compute_share("n", "total").alias("share"),
        compute_share("n_in_lang", "lang_total").alias("lang_share"),
    )
    return SourceProfiles(
        shares, sources.select(*source_cols, compute_share("0", "total").alias("share"))
    )


def _count_terms_by_source(documents: DataFrame, min_documents: int) -> DataFrame:
    """Materialize each common term's count per source (``n``) and per language (``n_in_lang``)."""
    spark = documents.sparkSession
    output_path = new_scratch_path(spark)
    join_keys = ["lang", "term"]
    with releasing_scratch(spark):
        batch_counts = count_terms(documents)
        terms = find_common_terms(batch_counts, min_documents).selectExpr(
            *join_keys, "n AS n_in_lang"
        )
        candidates = BloomFilter.of(terms, F.struct(*join_keys)).passing(
            batch_counts, F.struct(*join_keys)
        )
        # A term has one row per batch regardless of its frequency, so this shuffle has no hot keys.
        counts = (
            candidates.repartition(*join_keys)
            .selectExpr(
                *join_keys, "inline(arrays_zip(sources, counts)) AS (source, n)"
            )
            .groupBy(*join_keys, "source")
            .agg(F.sum("n").alias("n"))
            .join(terms, join_keys)
        )
        counts = counts.withColumn("term", F.col("term").cast("string"))
        counts.write.parquet(output_path)
    return spark.read.schema(counts.schema).parquet(output_path)


def _compute_tile_distances(tile: pa.RecordBatch) -> dict:
    """Compute this tile's partial distance for each pair of sources across its two blocks.

    Shard 0 contributes a baseline distance that assumes neither source uses any term. Each term
    then adds a correction to that baseline, which is zero if no source in the tile uses the term.
    """
    default_rows = tile.filter(tile["term"].is_null())
    term_rows = tile.filter(tile["term"].is_valid())
    terms = term_rows["term"].dictionary_encode()
    default_shares = default_rows["share"].to_numpy()
    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    source_indices = pc.index_in(term_rows["source"], default_rows["source"]).to_numpy()
    shares[source_indices, terms.indices.to_numpy()] = term_rows["share"].to_numpy()

    metadata = tile[:1].to_pylist()[0]
    blocks = default_rows["block"].to_numpy()
    n_unused = (metadata["n_terms"] if metadata["shard"] == 0 else 0) - shares.shape[1]
    is_pair = (
        blocks[:, None] + blocks == metadata["first_block"] + metadata["second_block"]
    )
    np.fill_diagonal(is_pair, False)
    distances = n_unused * np.abs(default_shares[:, None] - default_shares)
    for source, pair_mask in enumerate(np.triu(is_pair)):
        distances[source, pair_mask] += np.abs(shares[pair_mask] - shares[source]).sum(
            1
        )
    source, other = np.nonzero(is_pair)
    return {
        "lang": default_rows["lang"].take(source),
        "source": default_rows["source"].take(source),
        "other": default_rows["source"].take(other),
        "distance": distances[np.minimum(source, other), np.maximum(source, other)],
    }
