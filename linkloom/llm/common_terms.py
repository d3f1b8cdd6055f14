"""Find the terms with a high document frequency in each language by iterative prefix refinement.

This is an iceberg query: most distinct terms in a corpus are rare, and only the frequent ones are
needed. A term's document frequency never exceeds that of its prefixes, so documents are counted for
prefixes of 4, 8, 16, ... bytes, and only frequent prefixes are extended until they are whole terms.
A rare term is pruned at its first rare prefix, and its remaining bytes are never shuffled.

The texts are read once and pre-aggregated into per-batch term counts. Among a document's terms that
share a prefix, only the first counts that document. Summing the partial counts therefore gives an
exact distinct document count without shuffling document ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import lengths_to_bounds, segment_ids, segment_sums
from linkloom.llm.tasks import map_batches, rebatch_by_bytes, sanitize_text
from linkloom.llm.words import split_words
from linkloom.operators.lineage import save_with_metrics, staged
from linkloom.operators.sieve import BloomFilter

INITIAL_PREFIX_BYTES = 4
# Larger batches produce fewer partial counts per term. A task needs ten times this much memory.
COUNT_BATCH_BYTES = 1 << 25
# A term is a run of ASCII letters and non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_TERM_COUNTS_SCHEMA = (
    "lang string, term binary, n bigint, first_in array<int>, sources array<string>,"
    " counts array<int>"
)


def count_terms(documents: DataFrame) -> DataFrame:
    """Return materialised term counts for ``text``, one row per batch, ``lang`` and ``term``.

    Terms are UTF-8 encoded with A-Z lowercased. ``n`` is the number of occurrences, which ``counts``
    breaks down by ``sources``. For each prefix level, ``first_in`` holds the number of documents in
    which the term is the first with its prefix. A null text, language or source is treated as empty.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in rebatch_by_bytes(batches, COUNT_BATCH_BYTES):
            for lang in pc.unique(batch["lang"]):
                yield _count_batch_terms(batch.filter(pc.equal(batch["lang"], lang)))

    sanitized = documents.select(
        *(sanitize_text(name).alias(name) for name in ("lang", "source", "text"))
    )
    return staged(map_batches(sanitized, count_partition, _TERM_COUNTS_SCHEMA))


def find_common_terms(term_counts: DataFrame, min_documents: int) -> DataFrame:
    """Return each frequent ``term`` per ``lang``, with ``n_documents`` and occurrence count ``n``."""
    terms = reduce(
        DataFrame.union, find_common_prefixes(term_counts, min_documents)
    ).filter("is_whole")
    return terms.selectExpr("lang", "prefix AS term", "n_documents", "n")


def find_common_prefixes(
    term_counts: DataFrame, min_documents: int
) -> Iterator[DataFrame]:
    """Yield, per level, the materialised prefixes in at least ``min_documents`` of a ``lang``.

    A ``prefix`` shorter than its level's length is a complete term and is flagged ``is_whole``.
    """
    terms = term_counts.select("lang", "term", "n", "first_in")
    for level in count():
        length = INITIAL_PREFIX_BYTES << level
        prefix_counts = terms.groupBy("lang", _term_prefix(length)).agg(
            F.sum(F.col("first_in")[level]).alias("n_documents"), F.sum("n").alias("n")
        )
        common = prefix_counts.filter(F.col("n_documents") >= min_documents)
        common = common.withColumn("is_whole", F.octet_length("prefix") < length)
        common, metrics = save_with_metrics(
            common, staged, n_open=F.count_if(~F.col("is_whole"))
        )
        yield common
        if not metrics["n_open"]:
            return
        # Bloom filter false positives have a rare prefix, so the next count removes them.
        bloom_filter = BloomFilter.of(
            common.filter("NOT is_whole"), F.struct("lang", "prefix")
        )
        longer_terms = terms.filter(F.octet_length("term") >= length)
        terms = bloom_filter.passing(
            longer_terms, F.struct("lang", _term_prefix(length))
        )
        # The first level prunes few terms, so materialising its output would save nothing.
        if level:
            terms = staged(terms)


def _term_prefix(length: int) -> Column:
    return F.substring("term", 1, length).alias("prefix")


def _count_batch_terms(batch: pa.RecordBatch) -> dict:
    """Compute the term counts for a batch of documents in a single language."""
    words, bounds = split_words(batch["text"], _SEPARATORS)
    words = words.dictionary_encode()
    sources = batch["source"].dictionary_encode()
    order = pc.sort_indices(words.dictionary).to_numpy()
    terms = words.dictionary.take(order)
    n_sources = len(sources.dictionary)
    term_ids = np.argsort(order)[words.indices.to_numpy()]
    doc_ids = segment_ids(bounds)

    term_source_keys = term_ids * n_sources + sources.indices.to_numpy()[doc_ids]
    term_source_keys, counts = np.unique(term_source_keys, return_counts=True)
    term_bounds = np.searchsorted(
        term_source_keys, np.arange(len(terms) + 1) * n_sources
    )
    doc_term_keys = np.sort(doc_ids << 32 | term_ids)
    doc_term_keys = doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0]
    return {
        "lang": pa.repeat(batch["lang"][0], len(terms)),
        "term": terms,
        "n": segment_sums(counts, term_bounds),
        "first_in": _count_first_occurrences(
            terms, doc_term_keys >> 32, doc_term_keys & 0xFFFFFFFF
        ),
        "sources": pa.ListArray.from_arrays(
            term_bounds, sources.dictionary.take(term_source_keys % n_sources)
        ),
        "counts": pa.ListArray.from_arrays(term_bounds, counts.astype(np.int32)),
    }


def _count_first_occurrences(
    terms: pa.Array, doc_ids: np.ndarray, term_ids: np.ndarray
) -> pa.Array:
    """Compute ``first_in`` for the sorted ``terms`` from sorted (document, term) pairs."""
    lengths = pc.binary_length(terms).to_numpy()
    n_levels = np.frexp(lengths // INITIAL_PREFIX_BYTES)[1] + 1
    bounds = lengths_to_bounds(n_levels)
    counts = np.zeros(bounds[-1], np.int32)
    prefix_ids = np.zeros(len(terms), np.int32)
    for level in range(n_levels.max(initial=0)):
        is_active = n_levels > level
        prefixes = pc.binary_slice(
            terms.filter(is_active), 0, INITIAL_PREFIX_BYTES << level
        )
        prefix_ids[is_active] = prefixes.dictionary_encode().indices
        doc_ids = doc_ids[is_active[term_ids]]
        term_ids = term_ids[is_active[term_ids]]
        is_first = np.diff(doc_ids << 32 | prefix_ids[term_ids], prepend=-1) > 0
        first_counts = np.bincount(term_ids[is_first], minlength=len(terms))
        counts[bounds[:-1][is_active] + level] = first_counts[is_active]
    return pa.ListArray.from_arrays(bounds, counts)
