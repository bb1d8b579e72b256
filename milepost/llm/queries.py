"""Queries that run the corpus operators on a dataset directory. Each takes ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Queries that
train a model exclude one fold of the documents from training and flag it as ``held_out``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
)

from milepost.llm import (
    decontamination,
    language,
    language_model,
    simhash,
    toxicity,
    warc,
)
from milepost.llm.frames import in_fold
from milepost.llm.html_text import extract_main_text
from milepost.llm.neighbours import nearest_neighbours
from milepost.llm.packing import pack_pieces
from milepost.llm.tokens import tokenize_into_pieces
from milepost.sources.folders import make_work_folder
from milepost.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_NAME = "word_bpe_49k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, holding out a quarter."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    identifier = language.train_identifier(documents.filter(~held_out))
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_languages(texts, identifier).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity against the default (0.7) and per-language thresholds, holding out a third."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    classifier = toxicity.train_classifier(documents, labels)
    thresholds = toxicity.calibrate_thresholds(documents, labels, classifier)
    texts = documents.select("doc_id", held_out.alias("held_out"), "lang", "text")
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return toxicity.flag_toxic(texts, classifier, thresholds).select(
        "doc_id", "held_out", "score", predicted, "threshold", "flagged"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the placement of each piece."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum.

    The tokenizer is read from ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable).
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_file, END_ID, SEQUENCE_TOKENS, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item and report the matching item."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    n_tiles = coalesce(array_size("tiles"), lit(0)).alias("n_tiles")
    return decontamination.benchmark_overlaps(documents, benchmark).select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", n_tiles
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by cosine similarity of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's neural and unigram log10 probabilities, holding out a tenth."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(10, 0)
    model = language_model.train_language_model(documents.filter(~held_out))
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return language_model.score_texts(texts, model)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text and add its character count."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives in a work directory, read them back and return an inventory."""
    archive_dir = f"{make_work_folder(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_inventory(warc.read_archives(spark, archive_dir))
