import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.tasks import store
from tests.llm.conftest import write_tables
from tests.llm.support import random_text
from tests.support import collect_tuples


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = random_text(1, 200)
    passage = random_text(2, 60)
    question = random_text(3, 20)
    texts = {
        1: "too short",
        2: original,
        3: original + " and more",
        4: f"{random_text(4, 80)} {passage}",
        5: f"{random_text(5, 80)}\n{passage}",
        6: f"{random_text(6, 80)} {question}",
    }
    corpus_dir = write_tables(
        tmp_path, documents=texts.items(), benchmark=[(1, question)]
    )
    docs_df = raw_df = queries.read(spark, corpus_dir, "documents")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    expected_changes = [{1: None}, {3: None}, {5: f"{random_text(5, 80)}\n"}, {6: None}]
    for (_, stage), change in zip(filter_stages, expected_changes, strict=True):
        docs_df = store(stage(spark, docs_df, corpus_dir))
        texts = {doc_id: text for doc_id, text in (texts | change).items() if text}
        assert (
            docs_df.schema == raw_df.schema
            and dict(collect_tuples(docs_df.select("doc_id", "text"))) == texts
        )
    reference_tokenizer = Tokenizer.from_file(queries.get_default_tokenizer_path())
    token_ids = dict(
        collect_tuples(encode(spark, docs_df, corpus_dir).select("doc_id", "ids"))
    )
    assert token_ids == {
        doc_id: reference_tokenizer.encode(text).ids for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("kind", "expected"), [("odd", {None, 4, 2**62}), ("empty", set())]
)
def test_handles_edge_case_and_empty_tables(spark, request, kind, expected):
    result_df = corpus_pipeline.run(spark, request.getfixturevalue(f"{kind}_corpus"))
    assert {row.doc_id for row in result_df.collect()} - {6} == expected


def test_cli_writes_job_output(spark, sample_dir, output_dir):
    main(["token_counts", sample_dir, output_dir])
    n_documents = queries.read(spark, sample_dir, "documents").count()
    assert spark.read.parquet(output_dir).count() == n_documents
