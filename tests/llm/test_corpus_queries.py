"""Tests for the corpus queries and pipeline on the sample dataset, and for each stage on edge-case rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bayflow.catalog import load_sql_spec
from bayflow.llm import queries
from bayflow.llm.__main__ import main
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    collect_doc_ids,
    generate_text,
    run_sql,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "deduplicated_lines", "benchmark_overlap"]
)
def test_query_matches_sql_spec(spark, data_dirs, name):
    expected = run_sql(data_dirs["sample"], load_sql_spec(name))
    assert len(expected) > 0
    assert_same_rows(getattr(queries, name)(spark, data_dirs["sample"]), expected)


@pytest.mark.parametrize(
    "query, truth, is_right, accuracy",
    [
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.97),
        (queries.quality_scores, "labels", "predicted = quality", 0.98),
        (queries.predicted_languages, "documents", "lang_pred = lang", 0.99),
    ],
)
def test_models_meet_accuracy_target_on_held_out_documents(
    spark, data_dirs, query, truth, is_right, accuracy
):
    predictions = query(spark, data_dirs["large"])
    assert collect_doc_ids(
        predictions.filter("score between 0 and 1")
    ) == collect_doc_ids(queries.read(spark, data_dirs["large"], "documents"))
    held_out = predictions.filter("held_out").join(
        queries.read(spark, data_dirs["large"], truth), "doc_id"
    )
    assert held_out.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] >= accuracy


@pytest.mark.parametrize("data, recall", [("sample", 0.6), ("large", 0.85)])
def test_toxicity_meets_held_out_recall_and_false_positive_targets(
    spark, data_dirs, data, recall
):
    held_out = queries.toxicity_scores(spark, data_dirs[data]).filter("held_out")
    labelled_predictions = held_out.join(
        queries.read(spark, data_dirs[data], "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        collect_sorted_rows(labelled_predictions.groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[1] >= recall and positive_rate_by_label[0] <= 0.02


def test_cli_writes_query_result_and_does_not_overwrite_existing_output(
    spark, data_dirs, tmp_path
):
    arguments = [
        "token-counts",
        "--data",
        data_dirs["tiny"],
        "--out",
        str(tmp_path / "counts"),
    ]
    main(arguments)
    assert_same_rows(
        spark.read.parquet(arguments[-1]),
        queries.token_counts(spark, data_dirs["tiny"]),
    )
    with pytest.raises(Exception, match="already exists"):
        main(arguments)


def test_mixture_matches_domain_weights(spark, data_dirs):
    n_words = sum(
        len(row.text.split())
        for row in queries.read(spark, data_dirs["sample"], "documents").collect()
    )
    words_by_domain = dict(
        collect_sorted_rows(
            queries.source_mixture(spark, data_dirs["sample"])
            .groupBy("domain")
            .sum("n_used")
        )
    )
    assert sum(words_by_domain.values()) == n_words
    assert words_by_domain == pytest.approx(
        {domain: weight * n_words for domain, weight in queries.DOMAIN_WEIGHTS.items()},
        abs=1,
    )


def test_pipeline_removes_duplicates_and_contaminated_documents(spark, data_dirs):
    data_dir = data_dirs["sample"]
    output_ids = set(collect_doc_ids(corpus_pipeline.run(spark, data_dir)))
    deduplicated_ids = set(
        run_sql(data_dir, f"FROM ({load_sql_spec('exact_duplicates')}) WHERE kept")[
            "doc_id"
        ].to_pylist()
    )
    clean_ids = deduplicated_ids - set(
        run_sql(data_dir, load_sql_spec("benchmark_overlap"))["doc_id"].to_pylist()
    )
    assert output_ids <= clean_ids and len(output_ids) > len(clean_ids) / 2


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [None, 3, 3, 4, 5]),
        ("exact_dedup", [None, 2, 3, 4, 5]),
        ("near_dedup", [None, 1, 3, 4, 5]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("mixing", [None, 3, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dirs, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = data_dirs["tiny"]
    contaminated_text = f"{generate_text(5, 300)} {queries.read(spark, data_dir, 'benchmark').first().text}"
    rows = [
        (None, generate_text(0, 40)),
        (1, None),
        (2, ""),
        (3, generate_text(3, 40)),
        (3, generate_text(3, 40)),
        (4, generate_text(4, 99_999)),
    ]
    docs = with_conflicting_columns(
        table(spark, [(*row, "en") for row in [*rows, (5, contaminated_text)]])
    )
    result = stage(spark, docs, data_dir)
    assert collect_doc_ids(result) == kept
    assert name == "mixing" or result.dtypes == docs.dtypes
    assert stage(spark, table(spark, []), data_dir).collect() == []
