"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n\n\n",
    "one",
    "12345 678",
    "It's  we'll\n\n they're\t'd 'LL  ",
    "naïve café İstanbul STRAßE ΟΔΟΣ. J̌ ǅ",
    "no\xa0break space\x85next line\x1cfile\x00null",
    "漢字とかな、🙂👩‍👩‍👧 𝒳𝒴 <|endoftext|> <|ENDOFTEXT|>",
    "x" * 5000,
    "7" * 5000,
    "a b a b a b a b\na b a b a b a b\na b a b a b a b",
]


def prose(seed: int, words: int = 80, syllables: list[str] = SYLLABLES) -> str:
    """Generate sentences of random words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(random_words[i : i + 9]).capitalize() + "." for i in range(0, words, 9)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, null ids, a duplicate row and an id conflict."""
    long_text = "\n".join(prose(seed, 40) for seed in range(1000, 1400))
    duplicate_row = (100, prose(100))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (99, long_text),
        duplicate_row,
        duplicate_row,
        (101, prose(101)),
        (101, prose(102)),
        (None, prose(103)),
        (None, None),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, "doc_id long, text string", rows)


def table(spark, schema: str, rows):
    arrow_schema = spark.createDataFrame([], schema).toArrow().schema
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(data, schema)


def collect_by_doc_id(df, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in df.select("doc_id", column).collect()}


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def assert_matches_sql(result, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the query on the columns it selects, ignoring row order."""
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.register(name, pq.read_table(Path(data_dir, f"{name}.parquet")))
    expected = connection.sql(sql)
    actual = map(tuple, result.select(*expected.columns).collect())
    assert sorted(actual) == sorted(expected.fetchall())
