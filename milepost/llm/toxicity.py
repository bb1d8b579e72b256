"""Toxicity scoring with a CNN text classifier and per-language thresholds."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from milepost.llm.frames import bounded_sample, text_or_empty, with_text_fields
from milepost.llm.text_cnn import TextCnn
from milepost.operators.joins import broadcast_if_small, fits_broadcast
from milepost.sources.folders import materialize

DEFAULT_THRESHOLD = 0.7

_THRESHOLD_STEPS = 100


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per ``doc_id``, dropping nulls and resolving conflicts as toxic."""
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_500,
    max_example_bytes: int = 16_384,
    n_steps: int = 500,
) -> TextCnn:
    """Train the classifier on the full text of a bounded sample of labelled documents.

    A third of ``max_examples`` is reserved for the toxic class, which is usually rare. Texts longer
    than ``max_example_bytes`` are excluded and the rest are deduplicated. Unless both classes are
    present, the classifier predicts a constant score.
    """
    doc_labels = deduplicate_labels(labels)
    toxic = doc_labels.filter(col("label") == 1)
    non_toxic = doc_labels.filter(col("label") == 0)
    sampled_labels = bounded_sample(toxic, "doc_id", max_examples // 3).union(
        bounded_sample(non_toxic, "doc_id", max_examples - max_examples // 3)
    )
    examples = (
        documents.select("doc_id", text_or_empty())
        .join(broadcast(sampled_labels), "doc_id")
        .filter(octet_length("text") <= max_example_bytes)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("text"))
        .limit(max_examples)
        .toArrow()
    )
    return TextCnn.fit(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), n_steps
    )


def score_toxicity(documents: DataFrame, classifier: TextCnn) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, based only on each document's full text.

    Null and empty texts are scored as having no words. All rows, including duplicates, and all
    columns are preserved, except that an existing ``score`` is replaced. Requires no shuffle.
    """
    return with_text_fields(
        documents,
        lambda texts: {"score": pa.array(classifier.scores(texts))},
        "score double",
    )


def calibrate_thresholds(
    documents: DataFrame, labels: DataFrame, classifier: TextCnn, min_toxic: int = 20
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that maximises F1 over all its labelled documents."""
    doc_labels = materialize(deduplicate_labels(labels), "toxic-labels")
    texts = documents.select("doc_id", "lang", "text")
    if fits_broadcast(doc_labels):
        scored = score_toxicity(texts.join(broadcast(doc_labels), "doc_id"), classifier)
    else:
        # Scoring every text and shuffling the scores is cheaper than shuffling the texts.
        scored = (
            score_toxicity(texts, classifier).drop("text").join(doc_labels, "doc_id")
        )
    return materialize(best_thresholds(scored, min_toxic), "thresholds")


def best_thresholds(scored: DataFrame, min_toxic: int) -> DataFrame:
    """Grid-search thresholds 0.01 to 0.99 by F1, using a histogram of ``lang, score, label`` rows.

    Ties go to the threshold closest to the default. Languages with fewer than ``min_toxic`` toxic
    rows are omitted.
    """
    histogram = scored.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("bin")
    ).agg(count("*").alias("n_rows"), F.sum("label").alias("n_toxic"))
    is_flagged = (col("bin") >= col("step")).cast("int")
    candidates = (
        histogram.withColumn(
            "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (col("step") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.sum(is_flagged * col("n_toxic")).alias("n_caught"),
            F.sum(is_flagged * col("n_rows")).alias("n_flagged"),
            F.sum("n_toxic").alias("n_toxic"),
        )
        .filter(col("n_toxic") >= max(min_toxic, 1))
    )
    f1 = 2 * col("n_caught") / (col("n_flagged") + col("n_toxic"))
    sort_key = struct(f1, -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    return candidates.groupBy("lang").agg(
        max_by("threshold", sort_key).alias("threshold")
    )


def flag_toxic(
    documents: DataFrame, classifier: TextCnn, thresholds: DataFrame
) -> DataFrame:
    """Add ``score``, the ``threshold`` for each row's ``lang``, and a boolean ``flagged`` column.

    The default threshold applies when the language is null or has no threshold. Existing columns
    with these three names are replaced.
    """
    scored = score_toxicity(documents.drop("threshold", "flagged"), classifier)
    return (
        scored.join(broadcast_if_small(thresholds), "lang", "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("flagged", col("score") >= col("threshold"))
    )
