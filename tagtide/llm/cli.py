"""CLI commands for the corpus operators. Each reads Parquet and writes to a new directory.

The document cleaning commands preserve the input schema, so they can be chained.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tagtide.cli.options import add_command
from tagtide.llm import language_id, pii, pii_training, quality_rules, url_filter
from tagtide.llm.byte_bpe import encode_documents
from tagtide.llm.decontamination import remove_contaminated
from tagtide.llm.line_dedup import deduplicate_lines
from tagtide.llm.minhash import remove_near_duplicates
from tagtide.llm.plane_shards import ShardLayout
from tagtide.llm.quality_classifier import (
    ACCEPT_THRESHOLD,
    fit_quality_model,
    quality_score,
)
from tagtide.llm.shingles import SimilarityConfig
from tagtide.llm.token_files import write_token_files
from tagtide.llm.vocabularies import read_ranks

_OUTPUT_HELP = "a new folder for the result"
_RANKS_HELP = "a tokenizer's rank file"


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its ``(spark, args)`` handler."""
    parser = ArgumentParser(prog="tagtide.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    register = partial(
        add_command,
        subparsers,
        docs="a table with doc_id and text",
        output=_OUTPUT_HELP,
    )

    register(
        "languages",
        _identify_languages,
        labelled="a table with text and lang",
        ranks=_RANKS_HELP,
    )
    register("keep-by-rules", _filter_by_rules)
    score_parser = register(
        "keep-by-score", _filter_by_score, labels="a table with doc_id and quality"
    )
    score_parser.add_argument(
        "--min-score", type=float, default=ACCEPT_THRESHOLD, help="from 0 to 1"
    )
    register("dedup-lines", _dedup_lines)
    dedup_parser = register("dedup", _dedup_documents)
    dedup_parser.add_argument(
        "--percent", type=int, default=SimilarityConfig.percent, help="least similarity"
    )
    register("decontaminate", _decontaminate, benchmark="a table with item_id and text")
    register("redact", _redact)
    register("encode", _encode, ranks=_RANKS_HELP)
    pack_parser = register(
        "pack", _pack_tokens, tokenizer="a JSON file of the tokenizers library"
    )
    pack_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    pack_parser.add_argument(
        "--plane-bits", type=int, choices=(1, 8), default=ShardLayout.plane_bits
    )

    urls_parser = add_command(
        subparsers,
        "urls",
        _filter_urls,
        pages="a table with page_id, url",
        output=_OUTPUT_HELP,
    )
    urls_parser.add_argument(
        "--labelled", metavar="PATH", help="a table with url and blocked"
    )
    for verdict in (url_filter.ALLOW, url_filter.BLOCK):
        urls_parser.add_argument(
            f"--{verdict}",
            action="append",
            dest="listed",
            default=[],
            type=partial(_parse_listed_rule, verdict),
            metavar="HOST[/PATH]",
            help=f"always {verdict} this host and its subdomains; may be repeated",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = build_parser().parse_args(argv)
    with SparkSession.builder.appName(
        f"tagtide.llm {args.command}"
    ).getOrCreate() as spark:
        args.run(spark, args)


def _identify_languages(spark: SparkSession, args: Namespace) -> None:
    """Train a language identifier on labelled texts and add each document's predicted language."""
    labelled = spark.read.parquet(args.labelled)
    docs = spark.read.parquet(args.docs)
    model = language_id.fit_language_model(labelled, read_ranks(args.ranks))
    language_id.identify_language(docs, model).write.parquet(args.output)


def _filter_by_rules(spark: SparkSession, args: Namespace) -> None:
    """Filter documents by a weighted vote of the quality rules."""
    quality_rules.remove_low_quality(spark.read.parquet(args.docs)).write.parquet(
        args.output
    )


def _filter_by_score(spark: SparkSession, args: Namespace) -> None:
    """Train the quality classifier on labelled documents and filter by its score."""
    docs = spark.read.parquet(args.docs)
    weights = fit_quality_model(docs, spark.read.parquet(args.labels))
    docs.filter(quality_score(weights) >= args.min_score).write.parquet(args.output)


def _dedup_lines(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate three-line spans, keeping the first occurrence, and drop texts left empty."""
    deduplicate_lines(spark.read.parquet(args.docs)).write.parquet(args.output)


def _dedup_documents(spark: SparkSession, args: Namespace) -> None:
    """Keep one document per cluster of near duplicates."""
    docs = spark.read.parquet(args.docs)
    remove_near_duplicates(docs, SimilarityConfig(args.percent)).write.parquet(
        args.output
    )


def _decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain a benchmark item, even with different numbers, names or units."""
    docs = spark.read.parquet(args.docs)
    benchmark = spark.read.parquet(args.benchmark)
    remove_contaminated(docs, benchmark).write.parquet(args.output)


def _redact(spark: SparkSession, args: Namespace) -> None:
    """Replace email addresses, IP addresses, card numbers and phone numbers with labels."""
    docs = spark.read.parquet(args.docs)
    tagger = pii_training.fit_pii_tagger(pii_training.label_by_patterns(docs))
    redacted_text = pii.redact_spans(F.col("text"), pii.detect_pii_spans(tagger))
    docs.withColumn("text", redacted_text).write.parquet(args.output)


def _encode(spark: SparkSession, args: Namespace) -> None:
    """Replace each text with its byte-level BPE token ids."""
    encoded = encode_documents(spark.read.parquet(args.docs), read_ranks(args.ranks))
    encoded.drop("text").write.parquet(args.output)


def _pack_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write all token ids in document order, as compressed planes with a chunk index."""
    docs = spark.read.parquet(args.docs)
    layout = ShardLayout(plane_bits=args.plane_bits)
    write_token_files(docs, args.output, args.tokenizer, args.end_id, layout)


def _filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Classify pages by the allow/block lists, then by rules mined from supplied or weak labels."""
    pages = spark.read.parquet(args.pages).select("page_id", "url")
    if args.labelled:
        labelled = spark.read.parquet(args.labelled)
    else:
        labelled = url_filter.generate_weak_labels(pages, args.listed)
    mined_rules = url_filter.mine_block_rules(labelled)
    url_filter.filter_urls(pages, args.listed, mined_rules).write.parquet(args.output)


def _parse_listed_rule(verdict: str, text: str) -> url_filter.ListedRule:
    host, _, path = text.partition("/")
    return url_filter.ListedRule(verdict, host.lower(), f"/{path}")
