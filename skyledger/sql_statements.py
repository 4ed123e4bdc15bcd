"""DuckDB SQL stating what some queries return, used to test them.

Each statement lives in a ``.sql`` file beside the module whose query it
states, named after the query. The SQL reads the stored tables as views
named after them (dim_city, weather_raw, air_quality, ...).
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent

# Queries whose result is, by definition, another query's result.
SAME_RESULT = {
    "publish_table": "fct_weather_daily",
    "stream_weather_hourly": "stg_weather_hourly",
}


def result_statements() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file in the package."""
    found = {path.stem: path.read_text() for path in sorted(_ROOT.rglob("*.sql"))}
    for name, same in SAME_RESULT.items():
        if same in found:
            found[name] = found[same]
    return found
