"""Traffic feed models: forecasts, vehicle classes, driving styles, anomalies and tracking."""
