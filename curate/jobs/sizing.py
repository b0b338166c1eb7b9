"""Recommend Spark settings based on input size."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from curate.notices import Notice, Notify, log_notice
from curate.operators.deliveries import estimate_load_sizing
from curate.session import settings_for_input_size
from curate.sources.local import create_local_df


@dataclass(frozen=True)
class LoadSizing:
    """Size metrics (``figures``) and recommended Spark ``settings`` for each batch."""

    figures: DataFrame
    settings: dict[date, dict[str, str]]


def size_archived_batches(lines: DataFrame, notify: Notify = log_notice) -> LoadSizing:
    """Measure each batch in the line archive and recommend Spark settings for loading it."""
    sizing_df = estimate_load_sizing(lines)
    batches = sorted(sizing_df.collect())
    settings = {
        batch.batch_date: settings_for_input_size(batch.csv_bytes) for batch in batches
    }
    for batch_date, spark_conf in settings.items():
        notify(
            Notice(
                "LOAD_SETTINGS",
                " ".join(f"{name}={value}" for name, value in spark_conf.items()),
                batch_date,
            )
        )
    return LoadSizing(
        create_local_df(lines.sparkSession, batches, sizing_df.schema), settings
    )
