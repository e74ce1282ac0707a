"""In-process tests for the corpus CLI commands."""

import pytest
from pyspark.errors import AnalysisException

from tagtide.llm.cli import build_parser
from tagtide.llm.token_files import read_token_files
from tagtide.llm.vocabularies import (
    MULTILINGUAL_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    vocabulary_path,
)
from tests.llm.conftest import write_corpus
from tests.llm.corpora import collect_by_doc_id, prose

FOOTER = "\n".join(prose(seed, 20) for seed in (501, 502, 503))
CLEAN = {doc_id: prose(doc_id) for doc_id in range(20)} | {20: f"{prose(20)}\n{FOOTER}"}
# The junk documents (symbols appended to every word) and the email address are synthetic.
JUNK = {doc_id: prose(doc_id).replace(" ", "$$$ ") for doc_id in range(100, 108)}
PLANTED_CASES = {
    200: f"{prose(200)}\n{FOOTER}",
    201: f"{CLEAN[1]} Too.",
    202: f"{prose(202)} {prose(900, 18)}",
    203: f"{prose(203)} Ask jo@example.org today.",
}
TEXTS = CLEAN | JUNK | PLANTED_CASES


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[(doc_id, text, "xx") for doc_id, text in TEXTS.items()],
        labels=[(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK],
        benchmark=[(1, prose(900, 18))],
        pages=enumerate(
            ["http://a.org/ads/1", "http://b.a.org/ads/2", "http://a.org/news"]
        ),
    )


@pytest.fixture
def command(spark, corpus, output):
    """Return a function that runs a command line, replacing ``~`` with the corpus directory."""

    def run_command(line, *extra_args):
        argv = [
            *line.replace("~", corpus).split(),
            *map(str, extra_args),
            "--output",
            output,
        ]
        args = build_parser().parse_args(argv)
        args.run(spark, args)

    return run_command


@pytest.mark.parametrize(
    "line, dropped, changed",
    [
        ("keep-by-rules", JUNK, {}),
        ("keep-by-score --labels ~/labels.parquet", JUNK, {}),
        ("dedup-lines", [], {200: prose(200)}),
        ("dedup", [201], {}),
        ("decontaminate --benchmark ~/benchmark.parquet", [202], {}),
        ("redact", [], {203: f"{prose(203)} Ask <EMAIL> today."}),
    ],
)
def test_cleaning_command_changes_only_targeted_documents(
    spark, command, output, line, dropped, changed
):
    command(f"{line} --docs ~/documents.parquet")
    result = spark.read.parquet(output)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert (
        collect_by_doc_id(result, "text")
        == {doc_id: text for doc_id, text in TEXTS.items() if doc_id not in dropped}
        | changed
    )


@pytest.mark.parametrize(
    "line, added",
    [
        ("languages --labelled ~/documents.parquet", "lang_pred"),
        ("encode", "token_ids"),
    ],
)
def test_command_with_vocabulary_adds_output_column(
    spark, command, output, line, added
):
    command(
        f"{line} --docs ~/documents.parquet --ranks",
        vocabulary_path(MULTILINGUAL_RANKS_FILE),
    )
    actual = collect_by_doc_id(spark.read.parquet(output), added)
    assert actual.keys() == TEXTS.keys() and all(actual.values())


def test_packed_files_are_readable_and_never_overwritten(spark, command, output):
    line = "pack --docs ~/documents.parquet --end-id 7 --plane-bits 1 --tokenizer"
    command(line, vocabulary_path(WORD_TOKENIZER_FILE))
    actual = collect_by_doc_id(read_token_files(spark, output), "token_ids")
    assert {doc_id: ids[-1] for doc_id, ids in actual.items()} == dict.fromkeys(
        TEXTS, 7
    )
    with pytest.raises(AnalysisException, match="already exists"):
        command(line, vocabulary_path(WORD_TOKENIZER_FILE))


def test_urls_command_applies_block_and_allow_options(spark, command, output):
    command("urls --pages ~/pages.parquet --block A.org/ads --allow b.a.org/ads")
    verdicts = dict(spark.read.parquet(output).select("page_id", "verdict").collect())
    assert verdicts == {0: "block", 1: "allow", 2: "allow"}
