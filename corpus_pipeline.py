"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Empty tables pass through, and rows with a null id or
text are handled as described in each operator's docstring.

Run it as ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.byte_bpe import encode_documents
from tagtide.llm.decontamination import remove_contaminated
from tagtide.llm.line_dedup import deduplicate_lines
from tagtide.llm.minhash import remove_near_duplicates
from tagtide.llm.quality_classifier import (
    ACCEPT_THRESHOLD,
    fit_quality_model,
    quality_score,
)
from tagtide.llm.shingles import SimilarityConfig
from tagtide.llm.tables import read_corpus_table
from tagtide.llm.vocabularies import (
    MULTILINGUAL_RANKS_FILE,
    read_ranks,
    vocabulary_path,
)
from tagtide.storage.scratch import Workspace, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``; keep all if it is empty."""
    weights = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(weights) >= ACCEPT_THRESHOLD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, drop emptied documents and recompute ``n_chars``."""
    return deduplicate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates at 80% similarity, keeping the smallest id in each cluster."""
    return remove_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table; keep all if it is empty."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row. Null text yields no tokens."""
    ranks = read_ranks(vocabulary_path(MULTILINGUAL_RANKS_FILE))
    encoded = encode_documents(docs.select("doc_id", "text"), ranks).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each result is checkpointed as Parquet in ``spark.checkpoint.dir``, so losing an executor reruns
    at most one stage's tasks. A stage's intermediate input is deleted once its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = PIPELINE_STAGES
    with Workspace() as workspace:
        for _, stage in cleaning_stages:
            previous, docs = docs, workspace.save(stage(spark, docs, sf_dir))
            workspace.release(previous)
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline in its own Spark session and write the token ids as Parquet."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    with SparkSession.builder.appName("corpus pipeline").getOrCreate() as spark:
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
