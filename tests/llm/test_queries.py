"""Shared corpus query and operator tests: SQL parity, edge cases, name collisions and plans."""

import re

import pytest
from pyspark.sql import functions as F

from tagtide.llm import queries, queries_sql
from tagtide.llm.byte_bpe import encode_documents
from tagtide.llm.decontamination import mark_contamination
from tagtide.llm.groups import with_group_aggregates
from tagtide.llm.language_id import fit_language_model, identify_language
from tagtide.llm.line_dedup import remove_repeated_lines
from tagtide.llm.minhash import near_duplicate_groups
from tagtide.llm.pii import detect_pii
from tagtide.llm.pii_training import (
    TaggerTrainingConfig,
    fit_pii_tagger,
    label_by_patterns,
)
from tagtide.llm.quality_classifier import fit_quality_model, score_quality
from tagtide.llm.quality_rules import assess_quality
from tagtide.storage.scratch import Workspace
from tests.llm.corpora import assert_matches_sql, documents, prose, read_parquet_rows

QUERIES = [
    queries.document_languages,
    queries.url_verdicts,
    queries.deduplicated_lines,
    queries.benchmark_contamination,
    queries.byte_pair_round_trip,
    queries.near_duplicates,
    queries.quality_scores,
    queries.token_file_round_trip,
    queries.personal_data,
    queries.rule_verdicts,
]
REFERENCE_SQL = {
    queries.url_verdicts: queries_sql.LISTED_URL_RULES_SQL,
    queries.deduplicated_lines: queries_sql.LINE_DEDUP_SQL,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.rule_verdicts: queries_sql.BASIC_TEXT_COUNTS_SQL,
}
# Each operator is keyed by one of the columns it adds.
OPERATORS = {
    "lang_pred": lambda docs: identify_language(
        docs, fit_language_model(docs, [], iterations=1)
    ),
    "removed_lines": remove_repeated_lines,
    "item_ids": lambda docs: mark_contamination(
        docs, docs.withColumn("item_id", F.lit(1))
    ),
    "token_ids": lambda docs: encode_documents(
        docs, {bytes([n]): n for n in range(256)}
    ),
    "component_id": near_duplicate_groups,
    "score": lambda docs: score_quality(
        docs, fit_quality_model(docs, docs.withColumn("quality", F.lit(1)))
    ),
    "pii_spans": lambda docs: detect_pii(
        docs, fit_pii_tagger(label_by_patterns(docs), TaggerTrainingConfig(steps=2))
    ),
    "p_good": assess_quality,
}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_queries_match_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_queries_return_one_row_per_input_row_for_malformed_and_empty_tables(
    spark, query, broken_corpus, empty_corpus
):
    result = query(spark, broken_corpus)
    empty_result = query(spark, empty_corpus)
    key = result.columns[0]
    input_rows = read_parquet_rows(
        broken_corpus, "pages" if key == "page_id" else "documents"
    )
    assert sorted(str(row[key]) for row in result.collect()) == sorted(
        str(r[key]) for r in input_rows
    )
    assert (empty_result.collect(), empty_result.dtypes) == ([], result.dtypes)


@pytest.mark.parametrize("added", OPERATORS)
def test_extra_columns_pass_through_despite_name_collisions(spark, added):
    extra_cols = [
        "key",
        "KEY_0",
        "found_0",
        "result_0",
        "salt",
        "node",
        "label",
        "lang",
        "a.b",
    ]
    # The text ends with a synthetic email address and an invalid UTF-8 byte.
    text = F.concat("text", F.lit(b" a@b.org \xff").cast("string"))
    docs = documents(spark, [(1, prose(1)), (2, prose(1))]).withColumn("text", text)
    result = OPERATORS[added](
        docs.withColumns({name: F.lit(name) for name in [*extra_cols, added]})
    )
    assert len(set(result.columns)) == len(result.columns)
    rows = result.drop("text").collect()
    assert [[row[name] for name in extra_cols] for row in rows] == [extra_cols] * 2
    assert all(row[added] != added for row in rows)


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.deduplicated_lines, queries.rule_verdicts]
)
def test_native_queries_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, monkeypatch, query
):
    dfs, original_save = [], Workspace.save
    monkeypatch.setattr(
        Workspace, "save", lambda *args: dfs.append(args[1]) or original_save(*args)
    )
    dfs.append(query(spark, sample_dir))
    for df in dfs:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    df = spark.range(6000).withColumn("key", F.greatest(F.col("id"), F.lit(5990)))
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        joined = with_group_aggregates(
            df, ["key"], [F.count("*").alias("size")], F.col("id")
        )
        partition_counts = (
            joined.where("size = 5991")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    finally:
        for name in conf:
            spark.conf.unset(name)
    assert sum(count for _, count in partition_counts) == 5991
    assert max(count for _, count in partition_counts) < 3000
