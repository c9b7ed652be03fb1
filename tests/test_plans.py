"""Physical-plan checks: no Python in row pipelines, shuffles only where intended."""

import contextlib
import io
import re

import pytest
from tessera.operators import sequences as sq
from tessera.operators import sizing
from tessera.plans import corpus, markup, sentences, sequences
from tessera.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", [
    corpus.stopwords_by_df, corpus.tf_idf, sentences.clean_sentences, sentences.hashing_tf,
    markup.markup_to_sentences, sequences.seq_rle_encode, sequences.seq_reverse,
])
def test_row_pipelines_run_no_python(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_training_sentences_shuffle_once_and_tokenize_once(spark, sf0001):
    plan = plan_of(sentences.clean_sentences(spark, sf0001))
    main = plan.split("BroadcastExchange")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(path", plan)) == 1
    assert "Exchange hashpartitioning(path" in main
    assert plan.count("regexp_extract_all(") == 1


@pytest.mark.parametrize("job", [corpus.tf_idf, corpus.top_tfidf_terms_per_doc])
def test_terms_are_not_shuffled_to_meet_their_document_frequencies(spark, sf0001, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(job(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_weights_are_ranked_in_parts_sized_by_text(spark, sf0001, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_TEXT_BYTES", 1000)
    assert "REPARTITION_BY_NUM" in plan_of(corpus.top_tfidf_terms_per_doc(spark, sf0001))


def test_hot_sequences_are_windowed_by_block(spark, sf0001):
    steps = read_table(spark, sf0001, "step_log")
    plan = plan_of(sq.ordered_steps(steps, block_rows=50))
    specs = re.findall(r"\], \[(seq_id#\d+L(?:, _blk#\d+L)?)\]", plan)
    assert any("_blk" in s for s in specs), plan
