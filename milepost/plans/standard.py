"""Default settings for the built-in queries."""

from milepost.road import Section

WATCHED_SECTION = Section(
    window_seconds=600, start_segment=47, end_segment=52, speed_limit=55
)
WATCHED_SEGMENT = 50

# Forecast models are trained on the first four hours of data.
FORECAST_SPLIT_TIME = 14400

# The vehicle classifier is trained on vehicles registered before this date.
CLASS_TRAINING_CUTOFF = "2022-01-01"
