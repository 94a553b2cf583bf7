"""Spark-native monitor of monthly air-traffic routes.

The package turns yearly route files (delivered as ZIP archives of
``;``-separated CSV members, or landed as a raw text table) into a cleaned
fact table, monthly indicators with year-over-year change, a per-route
monitor with alert levels and reasons, and the small report tables a
dashboard or a static report needs.  Every step is a lazy DataFrame
transformation; only the sources, sinks and jobs run actions.
"""

from routewatch.config import MonitorConfig, DEFAULT_CONFIG

__all__ = ["MonitorConfig", "DEFAULT_CONFIG"]
