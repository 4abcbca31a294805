"""Turn raw documents into packed training sequences: filter, deduplicate at three levels, and pack.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return the retained rows with their input columns.
Stage logic depends only on ``doc_id`` and ``text``, so other columns may be null and have any name. No stage
truncates long texts, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reviewtone.llm.exact_dedup import drop_exact_duplicates
from reviewtone.llm.jaccard import drop_near_duplicates
from reviewtone.llm.packing import pack_pieces
from reviewtone.llm.queries import toxicity_model, training_pieces
from reviewtone.llm.repeats import deduplicate_passages
from reviewtone.llm.tables import read_corpus, repartition_if_small
from reviewtone.llm.token_groups import SimilarityConfig
from reviewtone.llm.toxicity import drop_toxic
from reviewtone.llm.workspace import write_persistent_table, workspace
from reviewtone.session import build_session


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on ``docs`` and the ``labels`` table in ``sf_dir``, then drop toxic documents.

    A score equal to the threshold counts as toxic. Null and empty texts score like any non-abusive text.
    Duplicate rows and rows with a null id are each classified by their text.
    """
    docs = repartition_if_small(docs)
    return drop_toxic(docs, toxicity_model(docs, read_corpus(spark, sf_dir, "labels")))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id.

    A null text is treated as empty, a null id ranks lowest, and only one copy of a duplicate row is kept.
    """
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles and keep the smallest id in each cluster.

    The 80% threshold is inclusive. Rows with no words or a null id are kept, and rows that share an id are
    kept or dropped together.
    """
    return drop_near_duplicates(
        repartition_if_small(docs), SimilarityConfig(width=5, percent=80)
    )


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, drop documents left empty, and recompute ``n_chars``.

    The first occurrence in ascending id order is kept. Null and empty texts and rows with a null id pass through
    unchanged. Rows that share an id are not deduplicated against each other.
    """
    return deduplicate_passages(repartition_if_small(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ``ids`` and its position in a 2,048-token sequence.

    A null or empty text becomes a single end-of-document token. Duplicate rows and rows with a null id are all packed.
    """
    return pack_pieces(training_pieces(repartition_if_small(docs)))


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", dedup_exact),
    ("jaccard_dedup", dedup_near),
    ("substring_dedup", dedup_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus-pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return write_persistent_table(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("result", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.result)
