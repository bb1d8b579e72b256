"""Separate the physical vehicles that report under one shared or cloned vehicle id.

A vehicle reports at a fixed interval, and its speed predicts its position at the next report. Each
sighting is linked to the later sighting nearest to that position, and a track is a chain of links.
Matching sorts by position within each id and timestamp, which avoids pairwise comparison of
sightings.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    isnull,
    lit,
    pmod,
    try_add,
    when,
)

from milepost.analytics.quality import suspect_vehicle_ids
from milepost.functions.predicates import in_range, all_not_null
from milepost.functions.time import floor_to
from milepost.operators.components import assign_node_ids, with_components
from milepost.operators.joins import broadcast_if_small
from milepost.road import (
    EAST,
    ENTRY_LANE,
    EXIT_LANE,
    FEET_PER_MILE,
    HOUR,
    REPORT_PERIOD,
)
from milepost.sources.folders import discard, materialize

_SIGHTING_KEY = ("vid", "time_s", "xway", "dir", "pos")


@dataclass(frozen=True)
class _LinkRule:
    """Links sightings ``beats`` report periods apart, within ``tolerance`` feet of prediction."""

    beats: int
    tolerance: int
    same_expressway: bool


# Ordered by decreasing confidence: the next report, one missing report, then an expressway change
# with zero, one or two missing reports. Each rule applies only to endpoints still unmatched.
_LINK_RULES = (
    _LinkRule(beats=1, tolerance=1320, same_expressway=True),
    _LinkRule(beats=2, tolerance=2640, same_expressway=True),
    _LinkRule(beats=1, tolerance=220, same_expressway=False),
    _LinkRule(beats=2, tolerance=2640, same_expressway=False),
    _LinkRule(beats=3, tolerance=2640, same_expressway=False),
)

# Default for a missing or out-of-range speed.
_ASSUMED_SPEED = 55


def split_shared_ids(reports: DataFrame) -> DataFrame:
    """Run `assign_tracks` on the reports of all ids with physically impossible movement."""
    suspect_ids = materialize(suspect_vehicle_ids(reports).select("vid"), "suspects")
    return assign_tracks(
        reports.join(broadcast_if_small(suspect_ids), "vid", "left_semi")
    )


def assign_tracks(reports: DataFrame) -> DataFrame:
    """Assign each sighting (an id at one time and position) to the track of one physical vehicle.

    ``n_reports`` is the number of reports aggregated into a sighting. A track covers one trip; its
    ``track_id`` is built from the id, time and position of its first sighting, and ``track_speed``
    is its mean speed. Sightings without a valid time or position are kept with a null track.
    """
    sightings = reports.groupBy(*_SIGHTING_KEY).agg(
        F.min("lane").alias("lane"),
        avg(when(in_range("speed"), col("speed"))).alias("speed"),
        count("*").alias("n_reports"),
    )
    phase = pmod("time_s", lit(REPORT_PERIOD))
    sightings = assign_node_ids(
        sightings,
        ["vid", "xway", "dir", phase, floor_to("time_s", HOUR)],
        order=["time_s", "pos"],
    )
    is_valid = all_not_null("vid", "time_s", "xway") & in_range("dir") & in_range("pos")

    endpoints = sightings.filter(is_valid).withColumn(
        "looks_ahead", explode(lit([True, False]))
    )
    matches = []
    for rule in _LINK_RULES:
        matches.append(materialize(_match_endpoints(endpoints, rule), "track-ends"))
        endpoints = matches[-1].filter(isnull("partner")).drop("partner")
    links = reduce(DataFrame.union, matches).filter(
        col("looks_ahead") & all_not_null("partner")
    )
    edges = links.select(col("node").alias("src"), col("partner").alias("dst"))
    components = with_components(sightings.filter(is_valid), edges)
    discard(*matches)

    # A track has at most one sighting per report period, even when its id is a hot key.
    window = (
        Window.partitionBy("component")
        .orderBy("time_s")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    tracked = components.withColumns(
        {
            "track_id": concat_ws(
                "/", *(first(name).over(window) for name in _SIGHTING_KEY)
            ),
            "track_speed": avg("speed").over(window),
        }
    )
    return tracked.unionByName(
        sightings.filter(~is_valid), allowMissingColumns=True
    ).select(*_SIGHTING_KEY, "lane", "speed", "n_reports", "track_id", "track_speed")


def summarize_tracks(sightings: DataFrame) -> DataFrame:
    """Aggregate `assign_tracks` output to one row per track: time range, distance, mean speed."""
    return (
        sightings.filter(all_not_null("track_id"))
        .groupBy("vid", "track_id", "dir")
        .agg(
            F.min("time_s").alias("start_time"),
            F.max("time_s").alias("end_time"),
            (F.max("pos") - F.min("pos")).alias("feet"),
            F.sum("n_reports").alias("n_reports"),
            avg("speed").alias("avg_speed"),
        )
    )


def _match_endpoints(endpoints: DataFrame, rule: _LinkRule) -> DataFrame:
    """Add ``partner``, pairing forward and backward endpoints that are mutual nearest neighbours.

    A forward (``looks_ahead``) endpoint is projected to its vehicle's predicted position. Mutual
    nearest neighbours are adjacent once all endpoints are sorted by position.
    """
    is_forward = col("looks_ahead")
    seconds = when(is_forward, rule.beats * REPORT_PERIOD).otherwise(0)
    feet = coalesce("speed", lit(_ASSUMED_SPEED)) * seconds * FEET_PER_MILE / HOUR
    predicted_pos = col("pos") + when(col("dir") == EAST, feet).otherwise(-feet)
    road_keys = ["xway", "dir"] if rule.same_expressway else ["dir"]
    window = Window.partitionBy("vid", *road_keys, "meeting_time").orderBy(
        "place", "node"
    )

    def lead(name: str) -> Column:
        return F.lead(name).over(window)

    def lag(name: str) -> Column:
        return F.lag(name).over(window)

    from_lane = when(is_forward, col("lane")).otherwise(lead("lane"))
    to_lane = when(is_forward, lead("lane")).otherwise(col("lane"))
    leaves_exit = (from_lane == EXIT_LANE) & (to_lane != EXIT_LANE)
    reenters = (to_lane == ENTRY_LANE) & (from_lane != ENTRY_LANE)
    is_candidate = (is_forward != lead("looks_ahead")) & ~(
        leaves_exit | reenters
    ).eqNullSafe(True)
    gap = col("gap")
    is_nearest = (
        (gap <= rule.tolerance)
        & ~(lag("gap") <= gap).eqNullSafe(True)
        & ~(lead("gap") < gap).eqNullSafe(True)
    )
    partner = when(col("takes_next"), lead("node")).when(lag("takes_next"), lag("node"))
    return (
        endpoints.withColumns(
            {"meeting_time": try_add("time_s", seconds), "place": predicted_pos}
        )
        .withColumn("gap", when(is_candidate, lead("place") - col("place")))
        .withColumn("takes_next", is_nearest)
        .select(*endpoints.columns, partner.alias("partner"))
    )
