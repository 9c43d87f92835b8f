import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import CONFLICTING_COLUMN_NAMES, edge_case_documents, random_text

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def write_tables(directory, **tables):
    """Write all four tables as Parquet, with extra columns to expose column name collisions."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        schema = pa.schema(
            columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    duplicate_page = (1, "https://a.example/1", "<p>Twice")
    return write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (*row, None if row[0] == 4 else "xx") for row in edge_case_documents()
        ],
        labels=[
            (4, 1, 0),
            (4, 1, 0),
            (6, 0, 1),
            (1, 1, 1),
            (None, 1, 1),
            (9, None, None),
        ],
        benchmark=[(1, None), (2, ""), (3, "one"), (None, random_text("first", 30))]
        * 2,
        pages=[
            duplicate_page,
            duplicate_page,
            (2, None, None),
            (3, "", ""),
            (None, "no address", "<"),
            (4, "https://a.example/4", "<div>" * 5000 + "deep " * 200_000),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def sample_corpus(sample_dir):
    return sample_dir


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return str(Path(os.environ["TOKENIZER_DIR"]) / request.param)
