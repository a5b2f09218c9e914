"""What a refresh changed, kept as a table: each run replaces the curated tables whole, so the
difference is lost once the earlier state is gone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pacebook.operators.quality import changes_between
from pacebook.sources.tables import read_table, write_table


def write_changes(before: DataFrame, after: DataFrame, path: str) -> DataFrame:
    """Write the result ids whose judged rows differ between two states; return them read back."""
    changes = changes_between(before, after)
    write_table(changes, path)
    return read_table(before.sparkSession, path, changes.schema)
