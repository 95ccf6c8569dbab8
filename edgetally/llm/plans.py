"""Entry points that run each operator with production settings, given a session and data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from edgetally.llm.corpus import in_fold, read_corpus_table, select_texts
from edgetally.llm.decontamination import find_contamination
from edgetally.llm.extraction import extract_main_text
from edgetally.llm.jaccard import cluster_similar_documents
from edgetally.llm.katz import fit_katz
from edgetally.llm.katz_scoring import score_documents, score_unigram_baseline
from edgetally.llm.language import fit_languages, identify_languages
from edgetally.llm.licenses import (
    summarize_document_licenses,
    find_notices,
    fit_license_model,
)
from edgetally.llm.lines import drop_lines, find_duplicate_lines
from edgetally.llm.packing import tokenize_and_split, pack_pieces
from edgetally.llm.quality import classify_quality

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, folds=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``keep`` flag from a model trained on trusted text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return classify_quality(docs, trusted_documents(spark, data_dir))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the corpus, keeping the first occurrence."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = drop_lines(
        docs.withColumn("chars_before", length("text")), find_duplicate_lines(docs)
    )
    return deduplicated.withColumn("chars_after", length("text"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_similar_documents(docs, shingle_words=4, threshold=0.85)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return summarize_document_licenses(
        docs, find_notices(docs, fit_license_model(docs))
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a Katz model trained on six of seven folds."""
    docs = select_texts(read_corpus_table(spark, data_dir, "documents"))
    is_held_out = in_fold(2, folds=7)
    model = fit_katz(docs.filter(~is_held_out))
    return (
        score_documents(docs, model)
        .join(score_unigram_baseline(docs, model), "doc_id")
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            lit(model.train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark contamination by overlapping words, items and spans."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("spans").cast("long").alias("n_spans"),
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum to keep the shuffle small.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )
