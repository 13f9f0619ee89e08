"""Test the corpus pipeline end to end. All texts, including the abusive ones, are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from schoolpulse.llm.frames import stored
from schoolpulse.llm.queries import read_table
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    table,
    tokenizer,
)
from tests.rows import collect_tuples


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows=(), labels=(), items=()):
        make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        table(spark, "doc_id long, toxic int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        benchmark = table(spark, "item_id long, text string", items)
        benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_changes_only_its_target_documents(spark, corpus):
    item = generate_text(500, 20)
    unique_text = generate_text(501)
    clean = [(doc_id, generate_text(doc_id)) for doc_id in range(100)]
    toxic = [(doc_id, f"{generate_text(doc_id)} blorg") for doc_id in range(100, 125)]
    duplicate = (200, generate_text(1))
    partial_duplicate = (201, f"{generate_text(2)} {unique_text}")
    contaminated = (202, f"ask {item} now")
    rows = [
        *clean,
        *toxic,
        duplicate,
        partial_duplicate,
        contaminated,
        *edge_case_rows(),
    ]
    folder = corpus(
        rows, [(doc_id, int(doc_id >= 100)) for doc_id in range(120)], [(1, item)]
    )
    expected_changes = [
        (toxic, []),
        ([duplicate, *edge_case_rows()[1:3], (909, generate_text(909))], []),
        ([partial_duplicate], [(201, unique_text)]),
        ([contaminated], [(202, "ask now")]),
    ]

    docs, expected = read_table(spark, folder, "documents"), Counter(rows)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), (removed, added) in zip(filters, expected_changes, strict=True):
        input_df = docs
        docs = stored(stage(spark, docs, folder))
        expected = expected - Counter(removed) + Counter(added)
        assert docs.dtypes == input_df.dtypes
        assert Counter(collect_tuples(docs, "doc_id", "text")) == expected

    token_ids = defaultdict(list)
    ref_tokenizer = tokenizer()
    for doc_id, _, piece in collect_tuples(
        pack(spark, docs, folder), "doc_id", "piece", "ids"
    ):
        token_ids[doc_id] += np.frombuffer(piece, "<u4").tolist()
    assert token_ids.keys() == {doc_id for doc_id, _ in expected}
    assert [ref_tokenizer.decode(token_ids[doc_id][:-1]) for doc_id in (201, 906)] == [
        unique_text,
        generate_text(906, 12_000),
    ]


def test_pipeline_handles_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).collect() == []
