"""DuckDB SQL fragments shared across queries."""

from milepost.road import REPORT_FIELDS, REPORT_TYPES

FIELDS = ", ".join(REPORT_FIELDS)
IN_TRAFFIC = "lane BETWEEN 1 AND 3 AND speed BETWEEN 0 AND 100"
IN_SECTION = "dir = 0 AND seg BETWEEN 47 AND 52"
INTEGER_PATTERN = " *[+-]?[0-9]+ *"


def floor_to(time_col: str, interval: int | str) -> str:
    """Build an expression that rounds ``time_col`` down to a multiple of ``interval`` seconds."""
    return f"({time_col} - ({time_col} % {interval} + {interval}) % {interval})"


HOUR_START = floor_to("time_s", 3600)


def all_not_null(*columns: str) -> str:
    """Build a predicate that requires all the given columns to be non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def field_text(name: str) -> str:
    """Build an expression that extracts a ``raw_line`` field as a string."""
    return f"string_split(raw_line, ',')[{REPORT_FIELDS.index(name) + 1}]"


def field_value(name: str, fraction: bool = False) -> str:
    """Build an expression that parses a ``raw_line`` field as a number, or null on failure."""
    text_expr = field_text(name)
    sql_type = REPORT_TYPES[name]
    if fraction and name == "speed":
        return f"""CASE WHEN regexp_full_match({text_expr}, ' *[+-]?[0-9]+([.][0-9]+)? *')
            AND TRY_CAST(split_part({text_expr}, '.', 1) AS {sql_type}) IS NOT NULL
            THEN TRY_CAST({text_expr} AS DECIMAL(28, 18)) END"""
    return f"""CASE WHEN regexp_full_match({text_expr}, '{INTEGER_PATTERN}')
        THEN TRY_CAST({text_expr} AS {sql_type}) END"""


def parsed_lines(*fields: str, fraction: bool = False) -> str:
    """Build a subquery parsing ``fields`` from archived lines, flagged ``readable`` if all parse."""
    select_list = ", ".join(
        f"{field_value(name, fraction)} AS {name}" for name in fields
    )
    return f"(SELECT *, {all_not_null(*fields)} AS readable FROM (SELECT *, {select_list} FROM report_lines))"


def readable_lines(*fields: str, fraction: bool = False) -> str:
    """Build a subquery for archived lines in which all the given fields parse successfully."""
    return f"(SELECT * FROM {parsed_lines(*fields, fraction=fraction)} WHERE readable)"


def vehicle_window_totals(
    source: str, condition: str, window_seconds: int | str, keys: str = "vid"
) -> str:
    """Build a subquery that aggregates reports by window and ``keys`` (vehicle ID by default)."""
    return f"""(
        SELECT {floor_to("time_s", window_seconds)} AS window_start, {keys}, min(time_s) AS first_time,
               first(xway ORDER BY time_s, xway) AS xway, count(*) AS n_reports,
               sum(speed) AS speed_sum, sum(speed) / count(*) AS avg_speed
        FROM {source}
        WHERE {all_not_null("time_s", "vid", "speed", "xway")} AND {condition}
        GROUP BY window_start, {keys})"""


def speeding_findings(source: str = "position_reports") -> str:
    """Build a subquery for speeding violations in the watched section, per vehicle and window."""
    totals_sql = vehicle_window_totals(source, IN_SECTION, 600)
    return f"(SELECT * FROM {totals_sql} WHERE speed_sum > 55 * n_reports)"


def speeder_lists(source: str = "position_reports") -> str:
    """Build a subquery that lists speeding vehicle IDs per window and expressway."""
    return f"""(
        SELECT window_start, min(first_time) AS first_time, xway, count(*) AS n_vehicles,
               '[ ' || string_agg(vid::VARCHAR, ' - ' ORDER BY vid) || ' ]' AS vids
        FROM {speeding_findings(source)} GROUP BY window_start, xway)"""


def exit_usage(source: str = "position_reports") -> str:
    """Build a subquery that counts exit-lane reports per hour and expressway."""
    return f"""(
        SELECT {HOUR_START} AS window_start, min(time_s) AS first_time, xway, lane,
               count(*) AS n_reports
        FROM {source} WHERE lane = 4 AND {all_not_null("time_s", "xway")} GROUP BY ALL)"""


def segment_speeds(source: str = "position_reports") -> str:
    """Build a subquery ranking the watched segment's vehicles per hour by integer average speed."""
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY window_start ORDER BY avg_speed DESC, first_time, vid) AS place
        FROM (SELECT * REPLACE ((speed_sum // n_reports)::BIGINT AS avg_speed)
              FROM {vehicle_window_totals(source, "seg = 50", 3600)}))"""


def traffic_cells(window_seconds: int) -> str:
    """Build a subquery that aggregates travel-lane reports per segment and window."""
    return f"""(
        SELECT xway, dir, seg, {floor_to("time_s", window_seconds)} AS window_start, count(*) AS n_reports,
               sum(speed) AS speed_sum, avg(speed) AS avg_speed
        FROM position_reports
        WHERE {IN_TRAFFIC} AND {all_not_null("time_s", "xway", "dir", "seg")} GROUP BY ALL)"""


def numbered_runs(source: str, keys: str, order_col: str, max_gap: int) -> str:
    """Build a sessionization subquery: per key, ``run_no`` increments at gaps over ``max_gap``."""
    window_spec = f"(PARTITION BY {keys} ORDER BY {order_col})"
    return f"""(
        SELECT *, 1 + count(*) FILTER (gap > {max_gap}) OVER {window_spec} AS run_no
        FROM (SELECT *, {order_col} - lag({order_col}) OVER {window_spec} AS gap FROM {source}))"""


def stops(condition: str = "true") -> str:
    """Build a subquery for stops by vehicle and position, including their report times."""
    keys = "vid, xway, dir, lane, pos"
    stationary_sql = f"""(
        SELECT DISTINCT {keys}, time_s FROM position_reports
        WHERE speed = 0 AND {all_not_null("time_s", *keys.split(", "))} AND {condition})"""
    return f"""(
        SELECT {keys}, min(time_s) AS start_time, max(time_s) AS end_time,
               list(time_s ORDER BY time_s) AS times
        FROM {numbered_runs(stationary_sql, keys, "time_s", 90)} GROUP BY {keys}, run_no HAVING count(*) >= 4)"""
