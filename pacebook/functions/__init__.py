"""Column expressions shared by the operators: trimming, lenient parsing, banding."""

from pacebook.functions.text import (
    implied_age_band, lenient_date, lenient_int, trim_blank,
)
