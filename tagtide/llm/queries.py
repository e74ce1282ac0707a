"""Predefined queries ``query(spark, data_dir)`` that apply a corpus operator to a whole table."""

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import (
    byte_bpe,
    language_id,
    pii_training,
    quality_classifier,
    url_filter,
)
from tagtide.llm.batches import binary_array, counts_to_offsets, struct_array
from tagtide.llm.decontamination import mark_contamination
from tagtide.llm.line_dedup import remove_repeated_lines
from tagtide.llm.minhash import near_duplicate_groups
from tagtide.llm.pii import detect_pii
from tagtide.llm.pii_patterns import PII_KINDS
from tagtide.llm.quality_rules import assess_quality
from tagtide.llm.shingles import SimilarityConfig
from tagtide.llm.tables import in_fold, read_corpus_table
from tagtide.llm.token_files import map_token_files, write_token_files
from tagtide.llm.url_filter import ALLOW, BLOCK, ListedRule
from tagtide.llm.vocabularies import (
    MULTILINGUAL_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    read_ranks,
    vocabulary_path,
)
from tagtide.storage.scratch import new_scratch_path

URL_RULES = (
    ListedRule(ALLOW, "com"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)
END_OF_DOCUMENT = 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, of=5)
    )
    pieces = read_ranks(vocabulary_path(MULTILINGUAL_RANKS_FILE))
    model = language_id.fit_language_model(docs.filter(~F.col("held_out")), pieces)
    predictions = language_id.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL_RULES, falling back to rules mined from weak labels."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = url_filter.mine_block_rules(
        url_filter.generate_weak_labels(pages, URL_RULES)
    )
    return url_filter.filter_urls(pages, URL_RULES, mined_rules).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows; return each document's text and removed line count."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).drop("removed_lines")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contamination(_read_texts(spark, data_dir), benchmark).drop("text")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    ranks = read_ranks(vocabulary_path(MULTILINGUAL_RANKS_FILE))
    decoder = byte_bpe.Decoder(ranks)

    def sha256(values: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(data).hexdigest() for data in values.to_pylist()]
        )

    # Spark chains this to the encoder in one Python worker, so the ids never pass through the JVM.
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def summarize_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            yield struct_array(
                n_tokens=token_ids.value_lengths().cast(pa.int64()),
                ids_sha256=sha256(_pack_uint32(token_ids)),
                decoded_sha256=sha256(decoder.decode(token_ids)),
            )

    encoded = byte_bpe.encode_documents(_read_texts(spark, data_dir), ranks)
    return encoded.withColumn("summary", summarize_tokens("token_ids")).select(
        "doc_id", "summary.*"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates at 85% similarity and flag the document kept from each group."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(percent=85)
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of three folds from training."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", in_fold(1, of=3))
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(1, of=3))
    weights = quality_classifier.fit_quality_model(docs, labels)
    return quality_classifier.score_quality(docs, weights).drop("text")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""

    def summarize_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = batch["token_ids"]
        checksums = pa.array(
            map(zlib.crc32, _pack_uint32(token_ids).to_pylist()), pa.int64()
        )
        return (
            batch.select(["doc_id", "start"])
            .append_column("n_tokens", token_ids.value_lengths().cast(pa.int64()))
            .append_column("ids_crc32", checksums)
        )

    path = new_scratch_path(spark, "token-files")
    tokenizer_path = vocabulary_path(WORD_TOKENIZER_FILE)
    write_token_files(
        _read_texts(spark, data_dir), path, tokenizer_path, END_OF_DOCUMENT
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_token_files(spark, path, summarize_tokens, schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = _read_texts(spark, data_dir)
    tagger = pii_training.fit_pii_tagger(pii_training.label_by_patterns(docs))
    pattern_spans = F.filter("pii_spans", lambda span: span["by_pattern"])
    return detect_pii(docs, tagger).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes the weighted quality rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = assess_quality(_read_texts(spark, data_dir))
    return scored.select(
        "doc_id", *metric_cols, "base_failed", "kept", "p_good", "objections"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _pack_uint32(token_ids: pa.Array) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    flat_ids = token_ids.flatten().to_numpy().astype("<u4")
    return binary_array(
        flat_ids, counts_to_offsets(token_ids.value_lengths().to_numpy())
    )
