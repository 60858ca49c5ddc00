"""Tests for recovery from job failure and executor loss."""

import pytest

import corpus_pipeline
from bayflow.llm.exact_dedup import find_copies
from bayflow.llm.simhash import find_near_copies
from tests.compare import collect_sorted_rows
from tests.llm.corpus import collect_doc_ids, generate_text, table


def test_resume_reruns_only_the_failed_stage(spark, tmp_path, monkeypatch):
    table(spark, enumerate("abcd")).write.parquet(str(tmp_path / "documents.parquet"))
    conditions = ["doc_id > 0", "raise_error('disk full') is null", "doc_id < 3"]

    def apply_next_filter(_, docs, __):
        return docs.filter(conditions.pop(0))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", apply_next_filter), ("second", apply_next_filter)],
    )
    with pytest.raises(Exception, match="disk full"):
        corpus_pipeline.resume(spark, str(tmp_path), str(tmp_path / "out"))
    for _ in range(2):
        assert collect_doc_ids(
            corpus_pipeline.resume(spark, str(tmp_path), str(tmp_path / "out"))
        ) == [1, 2]


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when their executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("find", [find_copies, find_near_copies])
def test_deduplication_is_deterministic_with_executor_loss_after_each_checkpoint(
    spark, monkeypatch, find
):
    docs = table(
        spark, [(n % 40, generate_text(n % 20, 30)) for n in range(120)]
    ).repartition(5)
    expected = collect_sorted_rows(find(docs).drop("document"))
    original_checkpoint = type(docs).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint_with_executor_loss)
    result = find(docs).drop("document")
    assert collect_sorted_rows(result) == expected
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result) == expected and collect_doc_ids(
        result.filter("kept")
    ) == list(range(20))
