"""Domain constants and types for the road network and vehicle position reports."""

from dataclasses import dataclass, fields

# Position report fields and their SQL types, in the order they appear in a raw line.
REPORT_TYPES = {
    "time_s": "bigint",
    "vid": "bigint",
    "speed": "int",
    "xway": "int",
    "lane": "int",
    "dir": "int",
    "seg": "int",
    "pos": "int",
}
REPORT_FIELDS = tuple(REPORT_TYPES)

# The natural key of a report, and the tie-breakers for duplicate keys in priority order.
REPORT_KEY = ("vid", "time_s")
TIE_FIELDS = ("xway", "dir", "seg", "pos", "lane", "speed")

MINUTE = 60
HOUR = 3600
DAY = 86400

# A vehicle reports at a fixed interval. A gap of over three intervals means it has left the road.
REPORT_PERIOD = 30
MAX_SILENCE = 3 * REPORT_PERIOD

# An expressway is a sequence of one-mile segments, numbered from its west end.
FEET_PER_MILE = 5280
SEGMENTS = 100
EAST, WEST = 0, 1
ENTRY_LANE, EXIT_LANE = 0, 4
TOP_SPEED = 100

# Key columns for a carriageway (one direction of an expressway) and for one of its segments.
CARRIAGEWAY = ("xway", "dir")
ROAD_SEGMENT = (*CARRIAGEWAY, "seg")

# The documented inclusive range of each field; None means unbounded on that side.
FIELD_RANGES = {
    "time_s": (0, None),
    "vid": (None, None),
    "speed": (0, TOP_SPEED),
    "xway": (0, 9),
    "lane": (ENTRY_LANE, EXIT_LANE),
    "dir": (EAST, WEST),
    "seg": (0, SEGMENTS - 1),
    "pos": (0, SEGMENTS * FEET_PER_MILE - 1),
}

VEHICLE_CLASSES = ("car", "van", "truck", "motorbike")


@dataclass(frozen=True)
class Section:
    """A range of segments monitored for speeding on every expressway.

    The range is inclusive, and a reversed range is empty. A vehicle is speeding when its mean
    speed within one window is strictly above the limit.
    """

    window_seconds: int
    start_segment: int
    end_segment: int
    speed_limit: int
    direction: int = EAST

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if isinstance(value, bool) or not isinstance(value, int):
                raise TypeError(f"{field.name} must be an integer, not {value!r}")
        if self.window_seconds < 1:
            raise ValueError(
                f"window_seconds must be positive, not {self.window_seconds}"
            )
