import random

from tagtide.llm.line_dedup import remove_repeated_lines, deduplicate_lines
from tests.llm.corpora import collect_by_doc_id, documents


def deduplicate_sequentially(texts: list[str], window_size: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed = set()
        for start in range(len(non_blank_indices) - window_size + 1):
            indices = non_blank_indices[start : start + window_size]
            passage = tuple(lines[i].strip() for i in indices)
            if passage in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(passage)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return results


def test_line_dedup_matches_sequential_reference(spark):
    rng = random.Random(5)
    lines = ["a", " a", "b\r", "c", "d", "é", "🙂", "e", "f", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)]
    for window_size in (3, 1):
        result = remove_repeated_lines(
            documents(spark, reversed([*enumerate(texts)])), window_size
        )
        assert collect_by_doc_id(result, "text") == dict(
            enumerate(deduplicate_sequentially(texts, window_size))
        )


def test_overlapping_and_adjacent_windows_merge_into_ranges(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\ny\nz"),
        (3, "new\na\nb\nc\nd\nx\ny\nz\nown\nb\nc\nd"),
    ]
    row = remove_repeated_lines(documents(spark, rows)).filter("doc_id = 3").first()
    assert (row.text, row.n_removed_lines) == ("new\nown", 10)
    assert [tuple(line_range) for line_range in row.removed_lines] == [(1, 7), (9, 11)]


def test_windows_with_different_line_boundaries_are_not_duplicates(spark):
    rows = [(1, "ab\nc\nd"), (2, "a\nbc\nd")]
    assert collect_by_doc_id(
        remove_repeated_lines(documents(spark, rows)), "text"
    ) == dict(rows)


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    passage = "a\nb\nc"
    rows = [
        (None, passage + "\nrest"),
        (7, passage),
        (7, passage),
        (8, passage + "\n"),
        (9, None),
    ]
    actual = deduplicate_lines(documents(spark, [*rows, (10, "")])).collect()
    expected = [(10, ""), (7, passage), (7, passage), (9, None), (None, "rest")]
    assert sorted(map(tuple, actual), key=str) == expected


def test_shared_passage_is_kept_once_when_doc_ids_collide(spark):
    result = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert sorted(row.n_removed_lines for row in result.collect()) == [0, 3]
