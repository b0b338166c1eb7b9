"""PII erasure for soft-deleted parties across the storage layers. All rows are retained for auditing."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curate.notices import Notice, Notify, log_notice
from curate.operators.erasure import find_erasable_parties, erased, find_unerased_rows
from curate.operators.merge import combine, to_merge_records
from curate.schema import BATCH, KEY, PERSONAL_COLUMNS
from curate.storage.lake import Lake
from curate.storage.quarantine import Quarantine
from curate.storage.scratch import store, workspace
from curate.storage.versioned import BatchTable, PublishedFolder, SnapshotTable

Layer = BatchTable | SnapshotTable | Quarantine


@dataclass(frozen=True)
class ErasureResult:
    """Erasure result for one layer. The erasure is not complete until ``old_folders`` have also been deleted."""

    layer: str
    parties: int
    rows: int
    old_folders: Sequence[str]


def erase_from_lake(
    lake: Lake, columns: Sequence[str] = PERSONAL_COLUMNS, notify: Notify = log_notice
) -> list[ErasureResult]:
    """Run :func:`erase_deleted` on the staging area, the curated table and the quarantine.

    Deletes in retracted batches are ignored. Delivered files and malformed lines are raw text and are not modified.
    """
    staged_rows = lake.staging.read(lake.withdrawn.unmarked(lake.staging.batch_dates()))
    layers = {
        "RAW": lake.staging,
        "CURATED": lake.curated,
        "QUARANTINE": lake.quarantine,
    }
    return erase_deleted(
        combine(lake.curated.read(), to_merge_records(staged_rows)),
        layers,
        columns,
        notify,
    )


def erase_deleted(
    records: DataFrame,
    layers: Mapping[str, Layer],
    columns: Sequence[str] = PERSONAL_COLUMNS,
    notify: Notify = log_notice,
) -> list[ErasureResult]:
    """Set ``columns`` to null in all ``layers`` for the parties that are currently soft-deleted in ``records``.

    Each layer is replaced atomically, and only if it has values to erase. Erasure does not change which parties are
    deleted, so the job is idempotent: a restart completes an interrupted run, and further runs write nothing.

    Superseded folders are deleted if this run wrote them through the same layer objects. All others, including
    adopted history, are reported in the result and in an ``ERASURE_INCOMPLETE`` notice until they are removed.
    """
    results = []
    with workspace(records.sparkSession, "erasure") as scratch_dir:
        parties = store(find_erasable_parties(records), scratch_dir / "parties")
        for name, layer in layers.items():
            result = ErasureResult(
                name,
                *_erase_layer(layer, parties, columns),
                _clean_up_superseded_folders(layer),
            )
            notify(
                Notice(
                    "ERASED", f"{name}: {result.rows} rows of {result.parties} parties"
                )
            )
            if result.old_folders:
                message = (
                    f"{name}: still to be removed: {', '.join(result.old_folders)}"
                )
                notify(Notice("ERASURE_INCOMPLETE", message, level=logging.WARNING))
            results.append(result)
    return results


def _erase_layer(
    layer: Layer, parties: DataFrame, columns: Sequence[str]
) -> tuple[int, int]:
    """Erase the parties' PII in one layer and return the affected party and row counts."""
    affected_rows = find_unerased_rows(layer.read(), parties, columns)
    erase_fn = partial(erased, parties=parties, columns=columns)
    count_exprs = F.countDistinct(KEY), F.count("*")
    if isinstance(layer, BatchTable):
        party_count, row_count, batch_dates = affected_rows.agg(
            *count_exprs, F.collect_set(BATCH)
        ).first()
        layer.revise(erase_fn, batch_dates)
    else:
        party_count, row_count = affected_rows.agg(*count_exprs).first()
        # Records superseded by increments are invisible to readers but still exist in the data files.
        if row_count or isinstance(layer, SnapshotTable) and layer.current().increments:
            layer.revise(erase_fn)
    return party_count, row_count


def _clean_up_superseded_folders(layer: Layer) -> list[str]:
    """Delete the superseded folders written by this run and return the remaining ones."""
    if not isinstance(layer, PublishedFolder):
        return layer.unused_folders()
    layer.retire_own_folders()
    return [*layer.unused_folders(), *layer.superseded_history()]
