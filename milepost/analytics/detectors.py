"""Virtual roadside detectors that count vehicles, since report counts overweight slow vehicles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    explode,
    floor,
    lead,
    lit,
    pmod,
    sequence,
    when,
)

from milepost.analytics.flow import GRID_SECONDS
from milepost.analytics.quality import MAX_FEET_PER_SECOND
from milepost.functions.predicates import all_of, in_range, all_not_null
from milepost.operators.sequences import with_lookahead
from milepost.operators.windows import tumble
from milepost.road import (
    CARRIAGEWAY,
    EAST,
    FEET_PER_MILE,
    HOUR,
    MAX_SILENCE,
    REPORT_KEY,
    SEGMENTS,
)

_LOCATION_COLUMNS = (*CARRIAGEWAY, "pos")
_CARRIAGEWAY_FEET = SEGMENTS * FEET_PER_MILE
_EXPRESSWAY_FEET = 2 * _CARRIAGEWAY_FEET


def _network_offset() -> Column:
    """Encode a location as feet along all concatenated carriageways; requires valid dir and pos."""
    xway = col("xway").cast("bigint")
    return xway * _EXPRESSWAY_FEET + col("dir") * _CARRIAGEWAY_FEET + col("pos")


def _decode_network_offset(offset_col: str) -> dict[str, Column]:
    """Decode a `_network_offset` into xway, dir and pos columns."""
    xway_offset = pmod(offset_col, lit(_EXPRESSWAY_FEET))
    location = {
        "xway": call_function(
            "div", col(offset_col) - xway_offset, lit(_EXPRESSWAY_FEET)
        ),
        "dir": call_function("div", xway_offset, lit(_CARRIAGEWAY_FEET)),
        "pos": xway_offset % _CARRIAGEWAY_FEET,
    }
    return {name: value.cast("int") for name, value in location.items()}


def vehicle_moves(reports: DataFrame) -> DataFrame:
    """Return plausible forward moves between consecutive locations, in ``feet`` and ``seconds``.

    Seconds in which a vehicle ID has conflicting locations are dropped; the rest are sorted in
    hourly blocks. Both steps shuffle nearly every report, so the location is encoded as a single
    offset to reduce shuffle size.
    """
    is_unique = F.min("offset") == F.max("offset")
    locations = (
        reports.filter(
            in_range("dir") & in_range("pos") & all_not_null(*REPORT_KEY, "xway")
        )
        .withColumn("offset", _network_offset())
        .groupBy(*REPORT_KEY)
        .agg(is_unique.alias("is_unique"), F.min("offset").alias("offset"))
        .filter("is_unique")
    )
    near_hour_start = pmod("time_s", lit(HOUR)) < MAX_SILENCE
    by_time = Window.partitionBy("vid", "block").orderBy("time_s")
    # Recomputed after the sort, which is cheaper than carrying the flag through it.
    in_own_block = col("time_s") - col("block") < HOUR
    current_loc = _decode_network_offset("offset")
    next_loc = _decode_network_offset("next_offset")
    direction_sign = when(col("dir") == EAST, 1).otherwise(-1)
    return (
        with_lookahead(locations, "time_s", HOUR, when=near_hour_start)
        .withColumns(
            {f"next_{name}": lead(name).over(by_time) for name in ("time_s", "offset")}
        )
        .filter(
            in_own_block
            & all_of(current_loc[name] == next_loc[name] for name in CARRIAGEWAY)
        )
        .withColumns(current_loc)
        .withColumn("feet", (next_loc["pos"] - col("pos")) * direction_sign)
        .withColumn("seconds", col("next_time_s") - col("time_s"))
        .filter(col("seconds") <= MAX_SILENCE)
        .filter(col("feet").between(1, MAX_FEET_PER_SECOND * col("seconds")))
        .select(*REPORT_KEY, *_LOCATION_COLUMNS, "feet", "seconds")
    )


def mile_marker_flows(
    reports: DataFrame, window_seconds: int = GRID_SECONDS
) -> DataFrame:
    """Return the crossing count and harmonic mean speed per mile marker and window.

    A move crosses the markers in (lower position, upper position]. Crossing times are interpolated
    assuming constant speed.
    """
    lower_pos = col("pos") - when(col("dir") == EAST, 0).otherwise(col("feet"))
    first_mile = floor(lower_pos / FEET_PER_MILE).cast("int") + 1
    last_mile = floor((lower_pos + col("feet")) / FEET_PER_MILE).cast("int")
    feet_to_marker = F.abs(col("mile") * FEET_PER_MILE - col("pos"))
    seconds_to_marker = call_function(
        "div", feet_to_marker * col("seconds"), col("feet")
    )
    crossings = (
        vehicle_moves(reports)
        .withColumn(
            "mile",
            explode(when(first_mile <= last_mile, sequence(first_mile, last_mile))),
        )
        .withColumn("time_s", col("time_s") + seconds_to_marker)
    )
    hours_per_mile = col("seconds") / HOUR / (col("feet") / FEET_PER_MILE)
    return (
        tumble(crossings, window_seconds)
        .groupBy(*CARRIAGEWAY, "mile", "window_start")
        .agg(
            count("*").alias("n_passages"), (1 / avg(hours_per_mile)).alias("avg_speed")
        )
    )
