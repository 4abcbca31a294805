"""Queries that run the corpus operators on a directory of tables, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from reviewtone.llm.chat import format_chats
from reviewtone.llm.exact_dedup import find_exact_duplicates
from reviewtone.llm.jaccard import jaccard_components
from reviewtone.llm.language import fit_language_model, identify_languages
from reviewtone.llm.packing import tokenize_and_split, pack_pieces
from reviewtone.llm.repeats import remove_duplicate_spans
from reviewtone.llm.sentence_pieces import encode_texts
from reviewtone.llm.site_templates import extract_main_text
from reviewtone.llm.tables import read_corpus, repartition_if_small
from reviewtone.llm.token_groups import SimilarityConfig
from reviewtone.llm.top_k import quantize, top_k_inner_products
from reviewtone.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with 20% ``held_out`` from training for evaluation."""
    docs = read_corpus(spark, data_dir, "documents")
    is_holdout = _doc_id_fold(5) == 0
    predictions_df = identify_languages(
        repartition_if_small(docs), fit_language_model(docs.filter(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, with vectors quantized in steps of 1/64."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k_inner_products(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, and list the removed spans for each document."""
    return remove_duplicate_spans(_read_documents(spark, data_dir))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(
        repartition_if_small(read_corpus(spark, data_dir, "pages"))
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 85% Jaccard similarity of four-word shingles."""
    return jaccard_components(
        _read_documents(spark, data_dir), SimilarityConfig(width=4, percent=85)
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model, then decode it to show that the round trip is lossless."""
    return encode_texts(
        _read_documents(spark, data_dir),
        _resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding duplicates and earlier snapshots of other conversations."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning a checksum for each piece instead of its token ids."""
    return pack_pieces(
        training_pieces(_read_documents(spark, data_dir), tokenizer_dir).drop("ids")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to its exact-duplicate group, marking the one with the largest id as kept."""
    return find_exact_duplicates(read_corpus(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with 25% ``held_out`` from training for evaluation."""
    docs = _read_documents(spark, data_dir)
    scored_df = score_toxicity(
        docs, toxicity_model(docs, read_corpus(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity classifier, excluding the texts and labels in the 25% holdout set."""
    return fit_toxicity_model(
        docs.filter(~_is_toxicity_holdout()), labels.filter(~_is_toxicity_holdout())
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces of token ids, and add a CRC-32 checksum for each piece."""
    pieces = tokenize_and_split(
        docs, _resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus(spark, data_dir, "documents"))


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_toxicity_holdout() -> Column:
    return _doc_id_fold(4) == 2


def _doc_id_fold(folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds
