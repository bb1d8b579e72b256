"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. It processes
the full output of the previous stage and trains on those documents only. All stages but the last
are filters: they preserve every column of ``docs`` and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.llm import decontamination, language, simhash, toxicity
from milepost.llm.frames import as_struct
from milepost.llm.queries import packing_manifest
from milepost.sources.folders import discard, materialize
from milepost.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a low language ID score."""
    identified = language.identify_languages(
        _with_row_struct(docs), language.train_identifier(docs)
    )
    return identified.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    labels = read_table(spark, sf_dir, "labels")
    classifier = toxicity.train_classifier(docs, labels)
    thresholds = toxicity.calibrate_thresholds(docs, labels, classifier)
    classified = toxicity.flag_toxic(_with_row_struct(docs), classifier, thresholds)
    return classified.filter(~col("flagged")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ID per group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4096 tokens."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        discard(stage_input)
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select classifier inputs, nesting the full row in ``row`` so outputs cannot overwrite it."""
    return docs.select(as_struct(docs.columns).alias("row"), "text", "lang")
