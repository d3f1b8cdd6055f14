"""Queries that run each operator on a full stored table and return an easily compared result.

Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import personal_data, secret_scan
from linkloom.llm.chat_format import format_paths, extract_masked_texts, parse_turns
from linkloom.llm.context_tree import train_context_tree
from linkloom.llm.decontamination import find_leaks
from linkloom.llm.divergence import profile_sources
from linkloom.llm.exact_copies import find_exact_duplicate_groups
from linkloom.llm.importance import sample_by_weight, fit_importance
from linkloom.llm.near_duplicates import find_near_duplicate_groups
from linkloom.llm.packing import pack_documents
from linkloom.llm.personal_data_samples import generate_seed_examples
from linkloom.llm.quality import train_quality_model
from linkloom.llm.reply_trees import build_conversation_paths
from linkloom.llm.secret_samples import generate_seed_samples
from linkloom.llm.similar_vectors import find_similar_vector_groups
from linkloom.llm.spans import format_spans, filter_spans_by_kind
from linkloom.llm.tables import load_table
from linkloom.llm.token_counts import max_chars_within_budget, build_prefix_index
from linkloom.llm.unigrams import train_unigrams

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of the named tokenizer file."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold``, out of ``n_folds`` stable folds."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching item count and most similar item."""
    documents = load_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, load_table(spark, data_dir, "benchmark"))
    best_match = F.max(F.struct("similarity", "item_id"))
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n"), best_match.alias("best")
    )
    joined = documents.select("doc_id").join(leak_stats, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "coalesce(best.similarity, 0) AS similarity",
        "best.item_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good, holding out a third of labels to evaluate."""
    documents = load_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(3, 1)
    model = train_quality_model(
        documents, load_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and the characters that fit in ``limit`` tokens."""
    index = build_prefix_index(
        "text", get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    documents = load_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", n_bytes.alias("n_bytes"), index.alias("index")
    ).select(
        "doc_id",
        "n_bytes",
        "index.n_tokens",
        (F.col("index.n_tokens") > limit).alias("over_limit"),
        max_chars_within_budget(F.col("index"), limit).alias("chars_within_limit"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal data in each document, using a tagger trained on the seed examples."""
    documents = load_table(spark, data_dir, "documents")
    model = personal_data.train_personal_data_model(generate_seed_examples(documents))
    return _build_span_report(documents, model.spans("text"), personal_data.RULE_KINDS)


def secret_spans(
    spark: SparkSession, data_dir: str, min_log_ratio: float = secret_scan.MIN_LOG_RATIO
) -> DataFrame:
    """Detect secrets in each document, using models trained on the seed samples."""
    documents = load_table(spark, data_dir, "documents")
    model = secret_scan.train_secret_model(
        generate_seed_samples(documents), min_log_ratio
    )
    return _build_span_report(documents, model.spans("text"), secret_scan.RULE_KINDS)


def _build_span_report(
    documents: DataFrame, spans: Column, rule_kinds: Sequence[str]
) -> DataFrame:
    """Report counts and a digest of the rule matches (independent of training), plus all spans."""
    counts = {
        f"n_{kind}": F.size(filter_spans_by_kind("found", [kind]))
        for kind in rule_kinds
    }
    return documents.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        F.sha2(format_spans(filter_spans_by_kind("found", rule_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("found").alias("spans"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    window: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences and return the boundary records with token id checksums."""
    path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(load_table(spark, data_dir, "documents"), path, window)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and the text in its loss mask."""
    chats = format_paths(build_conversation_paths(turns))
    parsed = chats.select(
        "conv_id",
        parse_turns("formatted").alias("turns"),
        F.array_join(extract_masked_texts("formatted", "loss_mask"), "").alias(
            "learned"
        ),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(load_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context tree and unigram models.

    The unigram score is ``base_score``. A seventh of the documents is held out from both models.
    Rows that share an id are scored as one document. So are rows with a null id, which neither
    model is trained on.
    """
    documents = load_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(7, 2)
    unigrams = train_unigrams(documents.filter(~is_held_out))
    base_scores = unigrams.score(documents).withColumnRenamed("score", "base_score")
    tree = train_context_tree(documents.filter(~is_held_out), fold_case=True)
    tree_scores = tree.score(documents, was_learned=~is_held_out).withColumnRenamed(
        "doc_id", "scored_id"
    )
    return base_scores.join(tree_scores, F.expr("doc_id <=> scored_id")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigrams.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's similarity links and group within its label, and whether to keep it."""
    return find_similar_vector_groups(load_table(spark, data_dir, "embeddings"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group after whitespace normalization, and the one to keep."""
    return find_exact_duplicate_groups(load_table(spark, data_dir, "documents"))


def source_divergence(
    spark: SparkSession, data_dir: str, min_documents: int = 30, k: int = 50
) -> DataFrame:
    """Report each source's distance to the others in its language, and its distinctive terms."""
    return profile_sources(
        load_table(spark, data_dir, "documents"), min_documents
    ).report(k)


def importance_sample(
    spark: SparkSession, data_dir: str, percent: int = 10, seed: int = 2024
) -> DataFrame:
    """Weight each document by similarity to the benchmark, and return its ``rank`` if sampled."""
    documents = load_table(spark, data_dir, "documents")
    model = fit_importance(documents, load_table(spark, data_dir, "benchmark"))
    return sample_by_weight(model.weigh(documents), percent, seed=seed).drop("n_words")
