"""Test each corpus pipeline stage in sequence and every corpus query on empty tables."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from milepost.llm import queries
from milepost.sources.folders import materialize
from tests.llm.support import DOCUMENT_SCHEMA, make_corpus, make_documents, make_text
from tests.llm.test_html import PAGE_SCHEMA

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": PAGE_SCHEMA,
}


def write_dataset(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    # Synthetic data: the nonsense word "zorgl" is a placeholder for a toxic term.
    benchmark_text = make_text(1_001, 30)
    long_text = make_text(1_002, 2_500)
    toxic_rows = [
        (n, f"{make_text(n, 20)} zorgl {make_text(n + 500, 9)}", "aa")
        for n in range(200, 240)
    ]
    rows = [*make_corpus(150), *toxic_rows, (300, None, "aa"), (301, "12 34", None)]
    rows += [
        (302, long_text, "aa"),
        (303, f"{long_text} ka", "aa"),
        (304, f"{make_text(5_000, 9)} {benchmark_text}", "aa"),
    ]
    labels = [(n, int(n >= 200)) for n in [*range(150), *range(200, 230)]] + [(302, 0)]
    data_dir = write_dataset(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs_df = make_documents(spark, rows).withColumn("score", lit("kept"))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    dropped_ids_by_stage = [{300, 301}, set(range(200, 240)), {303}, {304}]
    for (name, stage), dropped_ids in zip(
        filter_stages, dropped_ids_by_stage, strict=True
    ):
        expected = {
            tuple(row) for row in docs_df.collect() if row.doc_id not in dropped_ids
        }
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert sorted(map(tuple, docs_df.collect())) == sorted(expected), name
    assert {row.doc_id for row in pack_stage(spark, docs_df, data_dir).collect()} == {
        *range(150),
        302,
    }


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_dataset(
        spark, tmp_path_factory.mktemp("no-corpus"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.document_toxicity,
        queries.near_duplicate_documents,
        queries.packed_documents,
        queries.benchmark_contamination,
        queries.similar_embeddings,
        queries.document_likelihoods,
        queries.page_main_texts,
        queries.archived_pages,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
