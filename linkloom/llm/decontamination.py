"""Detect benchmark items in a corpus, including paraphrased and reordered copies.

Every document passage is queried against a vector index of the benchmark's passages, using cosine
similarity in a latent semantic space. Each hit is verified by the longest common subsequence of
words between the surrounding text and the item: as a whole, or clause by clause if the clauses were
reordered. A lower similarity is accepted if the item's answer is also present.

A partial copy can have any cosine, and it tends to fall as more items share the space. An index of
the items' rare words therefore adds every other span that could contain an in-order copy.

The benchmark is searched in blocks of bounded size, with one pass over the corpus per block. The
search never shuffles the corpus. Fitting shuffles it only if the list of duplicated texts is too
large to broadcast.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.latent_space import LatentSpace, fit_latent_space, inverse_frequencies
from linkloom.llm.leak_search import LEAKS_SCHEMA, LeakEvidence, LeakRules, LeakSearcher
from linkloom.llm.tasks import map_text_batches, sanitize_text
from linkloom.operators.lineage import staged
from linkloom.operators.skew import HotKeys, broadcast_if_small
from linkloom.sources.storage import releasing_scratch

# Total weight of the benchmark relative to the corpus when fitting. The space must distinguish the
# benchmark's items even when there are few of them.
BENCHMARK_WEIGHT = 8.0
# A task's partial sums take 26 MB regardless of input size, so give each task more text than that.
FIT_PASSAGES_PER_TASK = 300_000


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer_column: str | None = None,
    rank: int = 192,
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` found in its ``text``, with the match evidence.

    Both the IDF and the search cover all documents. The latent space has ``rank`` dimensions and is
    fitted on every benchmark and corpus passage, with duplicate texts counted once. Null texts are
    treated as empty. Duplicate rows and ids are reduced to the match with the highest similarity.
    Other columns are ignored, and the result is empty if either input is. Texts and items may have
    any length, but verifying a candidate takes time quadratic in the item's length.
    """
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    answer = sanitize_text(answer_column) if answer_column else F.lit("")
    items = benchmark.select(
        "item_id",
        F.concat_ws(" ", sanitize_text(), answer).alias("text"),
        answer.alias("answer"),
    )
    items = staged(items.distinct())
    with releasing_scratch(documents.sparkSession):
        space = _fit_search_space(texts, items, rank)

    n_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    block_leaks = []
    for block in range(n_blocks):
        queries = items.filter(
            F.pmod(F.hash("item_id", "text"), F.lit(n_blocks)) == block
        )
        searcher = texts.sparkSession.sparkContext.broadcast(
            LeakSearcher(space, rules, queries.toArrow())
        )
        block_leaks.append(
            staged(
                map_text_batches(
                    texts, partial(_find_batch_leaks, searcher), LEAKS_SCHEMA
                )
            )
        )
        searcher.unpersist()
    evidence = F.struct("similarity", "cosine", *LeakEvidence._fields[1:])
    pairs = reduce(DataFrame.union, block_leaks).groupBy("doc_id", "item_id")
    return pairs.agg(F.max(evidence).alias("best")).select(
        "doc_id", "item_id", "best.*"
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` is in ``leaks`` (null-safe), keeping all columns."""
    leaked_ids = broadcast_if_small(leaks.select("doc_id").distinct())
    return documents.join(
        leaked_ids, documents["doc_id"].eqNullSafe(leaked_ids["doc_id"]), "left_anti"
    )


def _fit_search_space(texts: DataFrame, items: DataFrame, rank: int) -> LatentSpace:
    idf, n_passages = inverse_frequencies(texts)
    _, n_item_passages = inverse_frequencies(items)
    n_passages = max(n_passages, 1)
    weight = max(BENCHMARK_WEIGHT * n_passages / max(n_item_passages, 1), 1.0)
    weighted_items = items.select("text", F.lit(weight).alias("weight")).distinct()
    training_df = _with_duplicate_weights(texts).union(staged(weighted_items))
    n_tasks = math.ceil((n_passages + n_item_passages) / FIT_PASSAGES_PER_TASK)
    return fit_latent_space(training_df.coalesce(n_tasks), idf, rank, weight)


def _with_duplicate_weights(texts: DataFrame) -> DataFrame:
    """Return each ``text`` with a ``weight`` that sums to 1 across its duplicates."""
    digests = texts.withColumn("digest", F.xxhash64("text"))
    duplicate_counts = broadcast_if_small(
        digests.groupBy("digest").count().filter("count > 1")
    )
    hot_keys = HotKeys.find(duplicate_counts, "digest", F.col("count"))
    with_counts = hot_keys.join(digests, duplicate_counts, "digest", ["doc_id"], "left")
    return with_counts.selectExpr("text", "1 / coalesce(count, 1) AS weight")


def _find_batch_leaks(search: Broadcast, batch: pa.RecordBatch) -> dict:
    return search.value.leaks_in(batch)
