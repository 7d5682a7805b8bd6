"""Default reporting dates for archive queries, used when no ``day`` is given.

For a live warehouse, the CLI passes yesterday's date instead.
"""

from __future__ import annotations

from datetime import date

REPORTING_DAY = date(2026, 2, 21)
NEW_YEAR = date(2026, 1, 1)
LAPSE_CUTOFF = date(2025, 12, 15)
FORECAST_START = date(2026, 2, 1)
