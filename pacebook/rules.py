"""Constants of the qualifying analysis, gathered in one frozen dataclass.

Every job takes a ``Rules`` argument that defaults to ``DEFAULT_RULES``, so a different
cutover date, floor or threshold is a parameter, not a code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The fourteen age bands of the standards, youngest first.
AGE_BANDS: tuple[str, ...] = (
    "Under 20", "20-24", "25-29", "30-34", "35-39", "40-44", "45-49",
    "50-54", "55-59", "60-64", "65-69", "70-74", "75-79", "80 and Over",
)

# Genders the standards define.
GENDERS: tuple[str, ...] = ("M", "F", "X")


@dataclass(frozen=True)
class Rules:
    """Thresholds and labels of the qualifying analysis."""

    # Races on or after this day are judged by the new (2026) limits.
    cutover: dt.date = dt.date(2024, 9, 1)
    # Fastest plausible marathon, 1:59:40, in seconds; faster finishes are dropped.
    floor_seconds: int = 7180
    # Outlier fences are Q1 - k*IQR and Q3 + k*IQR.
    iqr_multiplier: float = 1.5
    lower_quantile: float = 0.25
    upper_quantile: float = 0.75
    # Rank error of the sketch-based quartiles (the original cleaning used 1%).
    sketch_rank_error: float = 0.01
    valid_genders: tuple[str, ...] = GENDERS
    age_bands: tuple[str, ...] = AGE_BANDS
    # Race whose city is forced, and the city it gets.
    city_override_race: str = "Tokyo Marathon"
    city_override_value: str = "Tokyo"
    # State given to calendar rows without one (races outside the US).
    missing_state: str = "OCONUS"
    new_standard_label: str = "2026 BQ Standard"
    old_standard_label: str = "2020 BQ Standard"
    # Report thresholds.
    large_race_runners: int = 10000
    excluded_race: str = "Boston Marathon"
    sizeable_cell_runners: int = 100
    # Largest dimension table (rows) that joins may broadcast.
    broadcast_max_rows: int = 1_000_000


DEFAULT_RULES = Rules()
