"""Vehicle classification and driving-style clustering based on driving behaviour."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from milepost.analytics.limits import posted_limits
from milepost.functions.predicates import in_traffic, all_not_null
from milepost.functions.values import normalize_vehicle_class
from milepost.models.result import ModelResult
from milepost.road import ROAD_SEGMENT, VEHICLE_CLASSES
from milepost.session import choose_num_partitions
from milepost.sources.folders import materialize

STYLE_FEATURES = ("avg_speed", "speed_sd", "avg_lane")

# Below this fraction of the posted limit, speed reflects congestion more than the vehicle.
_CRUISING_THRESHOLD = 0.65

# Sentinel outside the range of every feature, so that a tree split can isolate it.
_MISSING_VALUE = -1.0


def classify_vehicles(
    reports: DataFrame,
    vehicles: DataFrame,
    road_segments: DataFrame,
    train_before: str,
    seed: int = 1,
) -> ModelResult:
    """Predict each reporting vehicle's class from speed and lane features with a random forest.

    The model trains only on labelled vehicles registered before the date ``train_before``.
    ``confidence`` is the probability of the predicted class. The report gives the accuracy on the
    remaining labelled vehicles, along with the majority-class baseline.
    """
    features = _driving_features()
    vehicle_features = (
        reports.filter(all_not_null("vid"))
        .join(posted_limits(road_segments), list(ROAD_SEGMENT), "left")
        .groupBy("vid")
        .agg(
            *(
                coalesce(expr, lit(_MISSING_VALUE)).alias(c)
                for c, expr in features.items()
            )
        )
    )
    register = vehicles.withColumn(
        "declared_class", normalize_vehicle_class("vehicle_class")
    )
    split = (
        when(isnull("declared_class"), "unlabelled")
        .when(col("registered_on") < lit(train_before).cast("date"), "train")
        .otherwise("test")
    )
    dataset = vehicle_features.join(register, "vid", "left").select(
        "vid", split.alias("split"), "declared_class", *features
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    classified = _classify(assembler.transform(materialize(dataset, "habits")), seed)
    scored = classified.select(
        "vid", "split", "declared_class", "predicted_class", "confidence"
    )
    return ModelResult(scored, _compute_test_accuracy)


def suggest_register_updates(
    predictions: DataFrame, min_confidence: float = 0.75
) -> DataFrame:
    """Return confident predictions for vehicles whose registered class is missing or different."""
    is_mismatch = ~col("declared_class").eqNullSafe(col("predicted_class"))
    action = when(isnull("declared_class"), "fill").otherwise("question")
    return predictions.filter(
        is_mismatch & (col("confidence") >= min_confidence)
    ).select(
        "vid", action.alias("action"), "declared_class", "predicted_class", "confidence"
    )


def cluster_driving_styles(
    reports: DataFrame, n_clusters: int = 4, min_reports: int = 10, n_init: int = 2
) -> ModelResult:
    """Cluster vehicles with k-means on standardised mean speed, speed variability and mean lane.

    Keeps the lowest-cost model of ``n_init`` runs. The report gives each cluster's size and its
    centroid in the original feature units.
    """
    vehicles = (
        reports.filter(in_traffic(min_speed=1) & all_not_null("vid"))
        .groupBy("vid")
        .agg(
            avg("speed").alias("avg_speed"),
            stddev_pop("speed").alias("speed_sd"),
            avg("lane").alias("avg_lane"),
            count("*").alias("n_reports"),
        )
        .filter(col("n_reports") >= min_reports)
    )
    vehicles = materialize(vehicles.drop("n_reports"), "styles")
    stats = vehicles.agg(
        *(struct(avg(c), stddev_pop(c)) for c in STYLE_FEATURES)
    ).first()
    scaled_cols = {
        f"scaled_{name}": (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(STYLE_FEATURES, stats, strict=True)
        if stddev
    }
    if scaled_cols:
        assembler = VectorAssembler(inputCols=list(scaled_cols), outputCol="features")
        points = assembler.transform(vehicles.withColumns(scaled_cols))
        models = [
            KMeans(
                k=n_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="style"
            ).fit(points)
            for seed in range(n_init)
        ]
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )
    else:
        clustered = vehicles.withColumn("style", lit(0))
    return ModelResult(
        clustered.select("vid", *STYLE_FEATURES, "style"), _compute_style_centroids
    )


def _driving_features() -> dict[str, Column]:
    """Return the per-vehicle feature aggregates. Pace is speed divided by the posted limit."""
    is_moving = in_traffic(min_speed=1)
    speed = when(is_moving, col("speed"))
    lane = when(is_moving, col("lane"))
    pace = try_divide(speed, "speed_limit")
    is_cruising = pace >= _CRUISING_THRESHOLD
    return {
        "n_moving": count(speed),
        "mean_speed": avg(speed),
        "top_speed": F.max(speed),
        "mean_pace": avg(pace),
        "top_pace": F.max(pace),
        "cruising_pace": avg(when(is_cruising, pace)),
        "cruising_pace_sd": stddev_pop(when(is_cruising, pace)),
        "cruising_speed_sd": stddev_pop(when(is_cruising, speed)),
        "share_over_limit": avg((pace > 1).cast("int")),
        "mean_lane": avg(lane),
        "share_lane_1": avg((lane == 1).cast("int")),
        "share_lane_3": avg((lane == 3).cast("int")),
    }


def _classify(dataset: DataFrame, seed: int) -> DataFrame:
    """Add ``predicted_class`` and ``confidence`` (null with fewer than two training classes)."""
    train_df = dataset.filter(col("split") == "train")
    train_classes = [
        row[0] for row in train_df.select("declared_class").distinct().collect()
    ]
    if len(train_classes) < 2:
        fallback_class = (train_classes or VEHICLE_CLASSES)[0]
        return dataset.withColumns(
            {
                "predicted_class": lit(fallback_class),
                "confidence": lit(None).cast("double"),
            }
        )
    classes = lit(list(VEHICLE_CLASSES))
    labelled = train_df.withColumn(
        "label", array_position(classes, col("declared_class")) - 1
    )
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=7, minInstancesPerNode=4, seed=seed
    )
    # Bootstrap sampling depends on partitioning and row order, so fix both for reproducibility.
    n_partitions = choose_num_partitions(train_df.sparkSession, train_df.count())
    partitioned = labelled.repartition(n_partitions, "vid").sortWithinPartitions("vid")
    predictions = classifier.fit(partitioned).transform(dataset)
    return predictions.withColumns(
        {
            "predicted_class": get(classes, col("prediction").cast("int")),
            "confidence": array_max(vector_to_array(col("probability"))),
        }
    )


def _compute_test_accuracy(predictions: DataFrame) -> DataFrame:
    is_correct = col("predicted_class") == col("declared_class")
    return (
        predictions.filter(col("split") == "test")
        .groupBy("declared_class")
        .agg(count("*").alias("n"), count_if(is_correct).alias("n_right"))
        .agg(
            coalesce(F.sum("n"), lit(0)).alias("n_test"),
            (F.sum("n_right") / F.sum("n")).alias("accuracy"),
            (F.max("n") / F.sum("n")).alias("baseline_accuracy"),
        )
    )


def _compute_style_centroids(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("style").agg(
        count("*").alias("n_vehicles"),
        *(avg(name).alias(name) for name in STYLE_FEATURES),
    )
