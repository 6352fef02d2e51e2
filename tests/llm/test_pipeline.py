"""Tests for each pipeline stage, and for every query on empty tables."""

import inspect
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.settings import read_table
from tests.llm import corpus
from tests.support import make_arrow_table, data_folder, collect_rows

QUERIES = [f for _, f in inspect.getmembers(queries) if inspect.getmodule(f) is queries]


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = StructType.fromDDL(getattr(corpus, name.upper()))
        pq.write_table(make_arrow_table([], schema), folder / f"{name}.parquet")
    return str(folder)


def run_stages(spark, docs, data_dir, tmp_path):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        yield (docs := spark.read.parquet(f"{tmp_path}/{name}"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    folder = data_folder("sf0.01")
    docs = read_table(spark, folder, "documents")
    *stage_outputs, encoded = run_stages(spark, docs, folder, tmp_path)
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    filtered, deduplicated, sanitized, mixed = (
        collect_rows(df) for df in stage_outputs
    )

    retained_ids = {row[0] for row in filtered}
    labels = corpus.read_shared_rows("labels", "doc_id", "quality")
    assert sum(
        (doc_id in retained_ids) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)
    assert {*deduplicated} < {*filtered} and len(
        {row[1] for row in deduplicated}
    ) == len(deduplicated)

    pii_pattern = re.compile(r"\w@\w|\d+\.\d+\.\d+\.\d+|\b4\d{15}\b|\+1 \(")
    rows_without_pii = {row for row in deduplicated if not pii_pattern.search(row[1])}
    assert rows_without_pii < {*sanitized} and len(sanitized) == len(deduplicated)
    assert all(
        not pii_pattern.search(text) and len(text) == n_chars
        for _, text, _, _, n_chars in sanitized
    )

    assert {*mixed} < {*sanitized} and max(Counter(mixed).values()) == 3
    assert Counter(collect_rows(encoded.select("doc_id"))) == Counter(
        row[:1] for row in mixed
    )


def test_edge_case_rows_and_extra_columns_pass_through_all_stages(
    spark, empty_folder, tmp_path
):
    # The email address is synthetic.
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.edge_case_rows("me@mail.example"))
    )
    *stage_outputs, encoded = run_stages(spark, docs, empty_folder, tmp_path)
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    assert [df.count() for df in (*stage_outputs, encoded)] == [18, 14, 14, 14, 14]
    assert ("[EMAIL]", 7, "extra") in collect_rows(
        stage_outputs[-1].select("text", "n_chars", "spans")
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_results(spark, empty_folder, query):
    assert collect_rows(query(spark, empty_folder)) == []
