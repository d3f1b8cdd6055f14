import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkloom.llm.__main__ import main
from linkloom.llm.latent_space import fit_latent_space, inverse_frequencies
from linkloom.llm.quality import train_quality_model
from linkloom.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from linkloom.llm.tables import SCHEMAS, load_table
from tests.compare import assert_same_rows, to_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, records, table


def test_packed_documents_have_passed_every_stage(spark, corpus, texts):
    tokens_by_doc = defaultdict(list)
    for segment in records(corpus_pipeline.run(spark, corpus).orderBy("start")):
        tokens_by_doc[segment["doc_id"]] += np.frombuffer(
            segment["ids"], "<u4"
        ).tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    packed = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    labels = dict(
        to_tuples(load_table(spark, corpus, "labels").select("doc_id", "quality"))
    )
    benchmark_items = [
        text for _, text in to_tuples(load_table(spark, corpus, "benchmark"))
    ]

    assert np.mean([n in packed for n, quality in labels.items() if not quality]) < 0.15
    assert np.mean([n in packed for n, quality in labels.items() if quality]) > 0.7
    assert len(set(packed.values())) == len(packed)
    assert not any(item in text for item in benchmark_items for text in packed.values())
    assert not any(re.search("[0-9a-f]{24}", text) for text in packed.values())
    changed = [text for doc_id, text in packed.items() if text != texts[doc_id]]
    assert changed and all(
        re.search(r"\[(ASSIGN|ACCESS|HEX|RANDOM)\]", text) for text in changed
    )


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, corpus, name, stage, is_empty):
    rows = [
        (-1 - n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 30_000)])
    ]
    rows = [] if is_empty else [*rows, rows[4], (None, None), (None, None)]
    input_df = table(spark, SCHEMAS["documents"], rows)
    result_df = stage(spark, input_df, corpus)
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(rows)
    elif name == "quality":
        train_dfs = (
            load_table(spark, corpus, table_name)
            for table_name in ("documents", "labels")
        )
        scores = to_tuples(
            input_df.select(train_quality_model(*train_dfs).score("text"))
        )
        assert result_df.dtypes == input_df.dtypes
        assert_same_rows(
            result_df,
            [row for row, (p,) in zip(to_tuples(input_df), scores) if p >= 0.5],
        )
    else:
        n_duplicates = 2 if rows and name == "near_duplicates" else 0
        assert result_df.dtypes == input_df.dtypes
        assert len(to_tuples(result_df)) == len(rows) - n_duplicates


def test_quality_filter_on_unlabeled_shard_matches_full_corpus(spark, corpus):
    docs_df, labels_df = (
        load_table(spark, corpus, name) for name in ("documents", "labels")
    )
    shard_df = docs_df.join(labels_df, "doc_id", "left_anti")
    filtered_shard_df, filtered_corpus_df = (
        corpus_pipeline.filter_quality(spark, df, corpus) for df in (shard_df, docs_df)
    )
    assert_same_rows(
        filtered_shard_df, filtered_corpus_df.join(labels_df, "doc_id", "left_anti")
    )
    assert 0 < filtered_shard_df.count() < 0.95 * shard_df.count()


def test_redaction_preserves_variable_names_and_schema(spark, corpus):
    # The credential is a dummy value for this test.
    input_df = table(
        spark, "doc_id bigint, text string", [(1, 'db_password = "abcdef123456";')]
    )
    redacted_df = corpus_pipeline.redact_secrets(spark, input_df, corpus)
    assert redacted_df.dtypes == input_df.dtypes
    assert to_tuples(redacted_df.select("text")) == [('db_password = "[ASSIGN]";',)]


def test_job_runs_from_command_line(spark, corpus, texts, tmp_path, capsys):
    main(["token_counts", corpus, str(tmp_path)])
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == len(texts)


def test_decontamination_fits_on_all_input_documents(spark, corpus, monkeypatch):
    def simulate_large_corpus(df):
        idf, n_passages = inverse_frequencies(df)
        return idf, n_passages if "item_id" in df.columns else n_passages * 10**4

    def fit_spy(df, *args):
        fitted_texts.update(text for (text,) in to_tuples(df.select("text")))
        return fit_latent_space(df, *args)

    fitted_texts = set()
    rows = [(n, generate_prose(n, 100)) for n in range(50)]
    monkeypatch.setattr(
        "linkloom.llm.decontamination.inverse_frequencies", simulate_large_corpus
    )
    monkeypatch.setattr("linkloom.llm.decontamination.fit_latent_space", fit_spy)
    result_df = corpus_pipeline.decontaminate(
        spark, table(spark, SCHEMAS["documents"], rows), corpus
    )
    assert result_df.count() == len(rows)
    assert fitted_texts >= {text for _, text in rows}
