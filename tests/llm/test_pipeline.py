"""End-to-end tests that each pipeline stage's output feeds the next. All documents are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from gridclim.llm import queries
from gridclim.llm.tables import materialise_as_parquet
from gridclim.llm.tokenizer import resolve_tokenizer_path
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_TEXTS, create_documents_df, junk, prose

BENCHMARK_ITEM = prose(40, 999)
HIGH_QUALITY_TEXTS = {doc_id: prose(150, doc_id) for doc_id in range(60)}
LOW_QUALITY_TEXTS = {doc_id: junk(150, doc_id) for doc_id in range(60, 90)}
INJECTED_TEXTS = {
    90: HIGH_QUALITY_TEXTS[0],
    91: f"{prose(99, 91)} {BENCHMARK_ITEM}",
    92: f"{prose(150, 92)} jo@mail.example",
}


@pytest.fixture
def folder(tmp_path):
    texts = HIGH_QUALITY_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {
            "doc_id": [*HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS],
            "quality": [1] * len(HIGH_QUALITY_TEXTS) + [0] * len(LOW_QUALITY_TEXTS),
        },
        "benchmark": {"item_id": [0], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return tmp_path


def test_packs_only_high_quality_deduplicated_decontaminated_and_redacted_texts(
    spark, folder
):
    token_ids_by_doc = {}
    for row in corpus_pipeline.run(spark, str(folder)).orderBy("start").collect():
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4")
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    expected = HIGH_QUALITY_TEXTS | {92: f"{prose(150, 92)} [EMAIL]"}
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, "a@b.c"], []], ids=["odd", "empty"]
)
def test_stages_preserve_schema_on_edge_case_and_empty_tables(spark, folder, texts):
    pq.write_table(
        pq.read_table(folder / "labels.parquet")[:0], folder / "labels.parquet"
    )
    documents_df = create_documents_df(spark, texts).withColumn(
        "n_chars", lit(None).cast("long")
    )
    documents_df, expected_dtypes = (
        documents_df.union(documents_df),
        documents_df.dtypes,
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        documents_df = materialise_as_parquet(
            stage(spark, documents_df, str(folder)), name
        )
        assert documents_df.dtypes == expected_dtypes
    ids = collect_sorted(documents_df, "doc_id")
    assert ids == [doc_id for doc_id in range(len(texts)) if doc_id not in (1, 2, 5)]
    assert documents_df.filter(
        "NOT n_chars <=> length(text) OR text = 'a@b.c'"
    ).isEmpty()
    assert (
        sorted(set(collect_sorted(pack(spark, documents_df, str(folder)), "doc_id")))
        == ids
    )
