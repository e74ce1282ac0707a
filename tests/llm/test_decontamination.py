import re

import pyarrow as pa
import pytest

from tagtide.llm import decontamination, queries
from tagtide.llm.decontamination import mark_contamination, remove_contaminated
from tagtide.llm.templates import NAME, NUMBER, UNIT, WORD, Tokens
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    prose,
    read_parquet_rows,
    table,
)

# These benchmark questions are synthetic.
QUESTION = "{0} walks {2} {4} and meets {1}. Then {0} and {1} ride {3} {4}. How far did {0} go?"
ITEMS = [
    (1, QUESTION.format("Alice", "Omar", 3, 12, "km")),
    (
        2,
        "Über die Straße läuft ein kleiner grüner Frosch, der den großen See am Waldrand sucht.",
    ),
    (3, "Why is the night sky dark?"),
    (4, "Yes or no?"),
]
CASES = {
    "verbatim": (ITEMS[0][1], [1], False),
    "shouted": (ITEMS[0][1].upper() + " " + ITEMS[1][1].upper(), [1, 2], False),
    "respaced": (
        ITEMS[1][1].lower().replace(" ", "\xa0—\n").replace(",", ""),
        [2],
        False,
    ),
    "new values": (
        QUESTION.format("Zoë", "Li", "seven", "1,200.5", "miles"),
        [1],
        True,
    ),
    "names mixed up": (
        "Ann walks 1 km and meets Bo. Then Cy and Di ride 2 miles. How far did Ed go?",
        [],
        False,
    ),
    "most of an item": (ITEMS[1][1].rpartition(" ")[0], [2], False),
    "a mere phrase": (" ".join(ITEMS[1][1].split()[:9]), [], False),
    "short item": (ITEMS[2][1], [3], False),
    "unspecific item": (ITEMS[3][1], [], False),
    "clean": ("", [], False),
}


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        f"{prose(i)} {case[0]} {prose(-i - 50)}"
        for i, case in enumerate(CASES.values())
    ]
    return documents(spark, enumerate(texts)), table(
        spark, "item_id long, text string", ITEMS * 2
    )


@pytest.fixture(scope="module")
def marked(corpus):
    return dict(
        zip(CASES, mark_contamination(*corpus).orderBy("doc_id").collect(), strict=True)
    )


@pytest.mark.parametrize("name", CASES)
def test_detects_contamination_without_false_positives(marked, name):
    _, item_ids, reparameterised = CASES[name]
    row = marked[name]
    assert (row.contaminated, row.item_ids) == (bool(item_ids), item_ids)
    assert row.reparameterised == reparameterised


def test_saturated_filter_does_not_change_results(corpus, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    clean_ids = {
        doc_id for doc_id, (_, item_ids, _) in enumerate(CASES.values()) if not item_ids
    }
    assert set(collect_by_doc_id(remove_contaminated(*corpus), "text")) == clean_ids


def test_tokens_are_classified_by_kind():
    tokens = Tokens.of(pa.array(["The cat of Éva ran 1,200.50km, twelve. 3.", "4"]))
    expected_kinds = [
        WORD,
        WORD,
        WORD,
        NAME,
        WORD,
        NUMBER,
        UNIT,
        NUMBER,
        NUMBER,
        NUMBER,
    ]
    assert (tokens.kinds.tolist(), tokens.bounds.tolist()) == (
        expected_kinds,
        [0, 9, 10],
    )


def test_sample_contamination_matches_substring_search(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"\w+", text.casefold()), ""])

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_parquet_rows(sample_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: sorted(item_id for item_id in items if items[item_id] in text)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_doc_id(
            queries.benchmark_contamination(spark, sample_dir), "item_ids"
        )
        == expected
    )
