"""Estimate each vehicle's speed relative to the surrounding traffic."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, monotonically_increasing_id

from milepost.analytics.flow import flow_reports
from milepost.functions.predicates import all_not_null
from milepost.operators.joins import fits_broadcast, find_hot_keys
from milepost.operators.windows import tumble
from milepost.road import ROAD_SEGMENT
from milepost.session import cached, choose_num_partitions
from milepost.sources.folders import discard, materialize


def fit_driver_speed_effects(
    reports: DataFrame, window_seconds: int = 900, sweeps: int = 10
) -> DataFrame:
    """Fit speed = cell base speed * vehicle factor, where a cell is one segment in one window.

    Factors are initialised to 1. Each sweep re-estimates all base speeds and then all factors, from
    one row per vehicle and cell. If the base speeds can be broadcast, those rows are partitioned by
    vehicle once and never reshuffled; rows for the few hot vehicle IDs are not repartitioned, and
    their factors are broadcast instead. Otherwise, every step is a shuffle join of materialized
    tables, and adaptive query execution handles the skew.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep is needed")
    cell_keys = ["window_start", *ROAD_SEGMENT]
    visits = _materialize_effects(
        tumble(
            flow_reports(reports, min_speed=1).filter(all_not_null("vid")),
            window_seconds,
        )
        .groupBy("vid", *cell_keys)
        .agg(count("*").alias("n"), F.sum("speed").alias("speed_sum"))
    )
    cells = _materialize_effects(
        visits.groupBy(cell_keys)
        .agg((F.sum("speed_sum") / F.sum("n")).alias("base"))
        .withColumn("cell", monotonically_increasing_id())
    )
    solve = _fit_with_broadcast if fits_broadcast(cells) else _fit_with_shuffle_joins
    factors = solve(visits, cells, cell_keys, sweeps)
    discard(visits, cells)
    return factors


def _fit_with_broadcast(
    visits: DataFrame, cells: DataFrame, place: list[str], sweeps: int
) -> DataFrame:
    hot_keys = _materialize_effects(
        find_hot_keys(visits.groupBy("vid").count(), ["vid"], "count")
    )
    cell_visits = visits.join(broadcast(cells), place).drop(*place, "base")
    hot_visits = _materialize_effects(
        cell_visits.join(broadcast(hot_keys), "vid", "left_semi")
    )
    regular_visits = cell_visits.join(broadcast(hot_keys), "vid", "left_anti")
    n_partitions = choose_num_partitions(visits.sparkSession, visits.count())
    with cached(regular_visits.repartition(n_partitions, "vid")) as by_vehicle:

        def update_bases(bases: DataFrame) -> DataFrame:
            regular_factors, hot_factors = (
                _estimate_factors(df, broadcast(bases))
                for df in (by_vehicle, hot_visits)
            )
            with_factors = by_vehicle.join(regular_factors.hint("shuffle_hash"), "vid")
            return _materialize_effects(
                _estimate_bases(
                    with_factors.unionByName(
                        hot_visits.join(broadcast(hot_factors), "vid")
                    )
                )
            )

        bases = _run_sweeps(update_bases, cells.select("cell", "base"), sweeps - 1)
        factors = _materialize_effects(
            _estimate_factors(by_vehicle.unionByName(hot_visits), broadcast(bases))
        )
    discard(hot_keys, hot_visits, bases)
    return factors


def _fit_with_shuffle_joins(
    visits: DataFrame, cells: DataFrame, place: list[str], sweeps: int
) -> DataFrame:
    cell_visits = _materialize_effects(visits.join(cells, place).drop(*place, "base"))

    def update_bases(bases: DataFrame) -> DataFrame:
        factors = _materialize_effects(_estimate_factors(cell_visits, bases))
        updated_bases = _materialize_effects(
            _estimate_bases(cell_visits.join(factors, "vid"))
        )
        discard(factors)
        return updated_bases

    bases = _run_sweeps(update_bases, cells.select("cell", "base"), sweeps - 1)
    factors = _materialize_effects(_estimate_factors(cell_visits, bases))
    discard(cell_visits, bases)
    return factors


def _run_sweeps(
    update: Callable[[DataFrame], DataFrame], bases: DataFrame, sweeps: int
) -> DataFrame:
    for _ in range(sweeps):
        previous_bases, bases = bases, update(bases)
        discard(previous_bases)
    return bases


def _estimate_factors(visits: DataFrame, bases: DataFrame) -> DataFrame:
    speed_sum = F.sum("speed_sum")
    n_reports = F.sum("n")
    factor = (speed_sum / F.sum(col("n") * col("base"))).alias("speed_factor")
    return (
        visits.join(bases, "cell")
        .groupBy("vid")
        .agg(
            n_reports.alias("n_reports"),
            (speed_sum / n_reports).alias("avg_speed"),
            factor,
        )
    )


def _estimate_bases(visits_with_factors: DataFrame) -> DataFrame:
    base = F.sum("speed_sum") / F.sum(col("n") * col("speed_factor"))
    return visits_with_factors.groupBy("cell").agg(base.alias("base"))


def _materialize_effects(df: DataFrame) -> DataFrame:
    return materialize(df, "speed-effects")
