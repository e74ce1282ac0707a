"""Corpus and vocabulary fixtures."""

import pyarrow.parquet as pq
import pytest

from tagtide.llm.tables import CORPUS_SCHEMAS
from tagtide.llm.vocabularies import (
    MULTILINGUAL_RANKS_FILE,
    read_ranks,
    vocabulary_path,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_edge_case_rows, prose, table

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "HTTP://WWW.Example.COM/en/x",
    "http://example.com",
    "http://example.com?to=/en/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://İ.net/es/#a",
    "http://net/fr/?u=http://a.com/",
    "http://a.net/ES/\nline",
]


def write_corpus(spark, folder, **tables) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        df = table(spark, schema, tables.get(name, []))
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    """Write a corpus of edge-case URLs and texts (each text twice) with unique, non-null ids."""
    texts = [*EDGE_CASE_TEXTS, " a\nb \n\nc\nd", *EDGE_CASE_TEXTS, "z\na\n \nb\nc\n"]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("awkward-corpus"),
        documents=list(enumerate(texts)),
        pages=list(enumerate(EDGE_CASE_URLS)),
    )


@pytest.fixture(scope="session")
def broken_corpus(spark, tmp_path_factory):
    """Write a corpus with duplicate rows and ids, and nulls in every column of every table."""
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("broken-corpus"),
        documents=[
            (*row, ["aa", None, "bb"][i % 3])
            for i, row in enumerate(make_edge_case_rows())
        ],
        labels=[
            (100, 1),
            (100, 1),
            (101, 1),
            (101, 0),
            (None, 1),
            (4, None),
            (5, 0),
            (777, 1),
        ],
        pages=[
            *enumerate(EDGE_CASE_URLS),
            (None, None),
            (1, "http://a.org/"),
            (1, "http://a.org/"),
        ],
        benchmark=[(None, prose(103, 20)), (1, None), (2, ""), (2, ""), (3, "one")],
    )


@pytest.fixture(scope="session")
def ranks():
    return read_ranks(vocabulary_path(MULTILINGUAL_RANKS_FILE))
