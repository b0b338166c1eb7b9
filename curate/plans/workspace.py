"""Scratch workspace setup for running a job against the tables in a data directory."""

from __future__ import annotations

from curate.schema import RECORD_SCHEMA
from curate.sources.archive import restore
from curate.sources.tables import Tables
from curate.storage.lake import Lake
from curate.storage.scratch import create_scratch_folder


def create_scratch_lake(
    tables: Tables, *, files: bool = False, history: bool = False, markers: bool = False
) -> Lake:
    """Create an empty scratch lake and optionally seed it with source files, curated history or markers."""
    lake = Lake.under(create_scratch_folder(tables.spark, "lake"))
    if files:
        restore(tables.lines, lake.landing)
    if history:
        lake.curated.adopt(tables.location("curated_customer"), RECORD_SCHEMA)
    if markers:
        lake.markers.load(tables.markers)
    return lake
