from pyspark.sql import functions as F

import corpus_pipeline
from tagtide.llm.byte_bpe import decode_to_bytes
from tagtide.llm.tables import read_corpus_table
from tagtide.storage.scratch import materialize
from tests.llm.conftest import write_corpus
from tests.llm.corpora import collect_by_doc_id, prose


def test_each_stage_drops_targeted_documents_and_preserves_clean_ones(
    spark, tmp_path, ranks
):
    footer = "\n".join(prose(seed, 20) for seed in (501, 502, 503))
    clean = {doc_id: prose(doc_id) for doc_id in range(40)} | {
        40: f"{prose(40)}\n{footer}"
    }
    # Simulate low-quality documents by appending symbols to every word.
    junk = {doc_id: prose(doc_id).replace(" ", "$$$ ") for doc_id in range(100, 112)}
    planted_cases = {
        200: f"{prose(200)}\n{footer}",
        201: clean[40],
        202: clean[1] + " Too.",
        203: f"{prose(203)} {prose(900, 18)}",
    }
    texts = clean | junk | planted_cases
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in clean)) for doc_id in [*range(25), *range(100, 108)]
        ],
        benchmark=[(1, prose(900, 18))],
    )
    conflicting_cols = dict.fromkeys(
        ["score", "key", "key_0", "kept", "copies", "ranges_0"], F.lit("own")
    )
    docs = read_corpus_table(spark, corpus_dir, "documents").withColumns(
        conflicting_cols
    )
    *cleaning_stages, (_, encode) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), dropped_ids in zip(
        cleaning_stages, [set(junk), {201}, {202}, {203}], strict=True
    ):
        input_docs = docs
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        assert (
            set(collect_by_doc_id(input_docs, "text"))
            - set(collect_by_doc_id(docs, "text"))
            == dropped_ids
        )

    expected = clean | {200: prose(200)}
    assert collect_by_doc_id(docs, "text") == expected
    assert collect_by_doc_id(docs, "n_chars") == {
        doc_id: len(text) for doc_id, text in expected.items()
    }
    decoded_text = decode_to_bytes(F.col("token_ids"), ranks).cast("string")
    for encoded in (
        encode(spark, docs, corpus_dir),
        corpus_pipeline.run(spark, corpus_dir),
    ):
        assert (
            collect_by_doc_id(encoded.withColumn("text", decoded_text), "text")
            == expected
        )


def test_pipeline_handles_dirty_and_empty_tables(spark, broken_corpus, empty_corpus):
    ids = [row.doc_id for row in corpus_pipeline.run(spark, broken_corpus).collect()]
    assert ids.count(100) == 1
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
