"""Daily ingestion job, invoked by a scheduler with a batch date and the lake's locations."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row

from curate.defaults import ALLOWED_COUNTRIES, MAX_REJECT_RATIO
from curate.jobs.staging import (
    StagingStatus,
    separate_malformed,
    stage_and_mark,
    stage_deliveries,
)
from curate.jobs.validation import ValidationResult, raise_alerts, validate_hard
from curate.notices import Notice, Notify, log_notice
from curate.operators.merge import to_merge_records
from curate.operators.rules import soft_rules
from curate.schema import BATCH
from curate.storage.lake import Lake
from curate.storage.ledger import Attempt, RunLedger, StepResult, StepStatus
from curate.storage.scratch import materialize

STEPS = ("detect", "validate", "ingest")


def stage_and_merge(lake: Lake, *batch_dates: date) -> dict[date, StagingStatus]:
    """Load without validation: stage each batch that has no completion marker, then merge the staged rows.

    Batches staged by an earlier run are merged too, so a restart between the two steps is safe.
    """
    statuses = stage_deliveries(lake.landing, lake.staging, lake.markers, batch_dates)
    _merge_staged(lake, batch_dates)
    return statuses


def run_daily(
    lake: Lake,
    *batch_dates: date,
    merge: bool = True,
    restage: bool = False,
    distrust_files: bool = False,
    threshold: float = MAX_REJECT_RATIO,
    allowed_countries: Sequence[str] = ALLOWED_COUNTRIES,
    notify: Notify = log_notice,
) -> list[StepResult]:
    """Detect, validate and ingest one or more batches, and return the step results written to the ledger.

    Ingestion quarantines the rejects, stages the valid rows once, raises their alerts and, if ``merge`` is true,
    merges them into the curated table. A missing or blocked batch writes no data and does not stop the others.
    Batches processed together share their scans and a single rewrite of the curated table. Each batch ends with
    one ``RUN_SUCCEEDED`` or ``RUN_FAILED`` notice, even if the run raises an exception.

    Files are not reread for a batch with a completion marker: its staged rows are merged, and a ``LATE_FILES``
    notice lists any late-arriving files. Set ``restage`` to reload the batch, including those files.

    With ``distrust_files``, each file is parsed using its own header. Malformed lines are stored with their raw text
    (even for a blocked batch), count towards the reject threshold and are excluded from further processing.
    """
    journal = _RunJournal(lake.ledger, batch_dates)
    try:
        completed = (
            [] if restage else sorted(lake.markers.marked().intersection(batch_dates))
        )
        _report_late_files(lake, completed, notify)
        previous_results = lake.ledger.last_successes(completed)
        files = {
            day: lake.landing.data_files(day)
            for day in journal.open_batches()
            if day not in completed
        }
        journal.record(
            [
                *_reuse_previous_results("detect", completed, previous_results),
                *_detect_results(files),
            ]
        )

        delivered = [day for day in files if files[day]]
        validation = None
        if delivered:
            deltas, malformed_counts = _parse_batches(lake, delivered, distrust_files)
            validation = validate_hard(
                deltas,
                threshold=threshold,
                malformed_lines=malformed_counts,
                notify=notify,
            )
        journal.record(
            [
                *_reuse_previous_results("validate", completed, previous_results),
                *(_gate_result(validation, day) for day in delivered),
            ]
        )

        passed = journal.open_batches()
        if pending_files := {day: files[day] for day in passed if day in files}:
            validation.store_rejects(lake.quarantine)
            stage_and_mark(validation.clean, lake.staging, lake.markers, pending_files)
        alert_results = raise_alerts(
            lake.staging.read(passed), soft_rules(allowed_countries), notify
        ).collect()
        if merge:
            _merge_staged(lake, passed)
        journal.record(
            [_ingest_result(batch_date, alert_results) for batch_date in passed]
        )
    except BaseException as error:
        journal.record_error(error)
        raise
    finally:
        for notice in journal.notices():
            notify(notice)
    return journal.results


def _merge_staged(lake: Lake, batch_dates: Sequence[date]) -> None:
    """Merge the given batches that are staged and not retracted. If there are none, skip the table rewrite."""
    if staged_dates := lake.withdrawn.unmarked(
        lake.staging.batch_dates().intersection(batch_dates)
    ):
        lake.curated.merge(to_merge_records(lake.staging.read(staged_dates)))


def _parse_batches(
    lake: Lake, batch_dates: Sequence[date], distrust_files: bool
) -> tuple[DataFrame, dict[date, int]]:
    """Return the parsed deltas and the malformed line count per batch.

    The deltas are materialized so that the quality gate and staging see exactly the same rows.
    """
    if not distrust_files:
        return materialize(lake.landing.deltas(batch_dates), "delivered"), {}
    deltas = separate_malformed(
        lake.landing, lake.malformed, batch_dates, by_header=True
    )
    return deltas, dict(
        lake.malformed.read(batch_dates).groupBy(BATCH).count().collect()
    )


def _report_late_files(lake: Lake, batch_dates: Sequence[date], notify: Notify) -> None:
    for batch_date in batch_dates:
        if late_files := lake.markers.late_files(
            batch_date, lake.landing.arrivals(batch_date)
        ):
            notify(
                Notice(
                    "LATE_FILES",
                    f"not loaded: {', '.join(late_files)}",
                    batch_date,
                    logging.WARNING,
                )
            )


def _reuse_previous_results(
    step: str,
    completed: Sequence[date],
    previous_results: Mapping[tuple[date, str], StepResult],
) -> Iterator[StepResult]:
    """Yield each completed batch's previous result (``SKIPPED`` if none), so the ledger is consistent across reruns."""
    for day in completed:
        yield previous_results.get(
            (day, step),
            StepResult(
                day, step, StepStatus.SKIPPED, detail="the batch is marked done"
            ),
        )


def _detect_results(files: Mapping[date, Sequence[str]]) -> Iterator[StepResult]:
    for batch_date, file_names in files.items():
        if file_names:
            yield StepResult(
                batch_date, "detect", StepStatus.SUCCEEDED, len(file_names)
            )
        else:
            yield StepResult(
                batch_date, "detect", StepStatus.FAILED, 0, "no data file was delivered"
            )


def _gate_result(validation: ValidationResult, batch_date: date) -> StepResult:
    for result in validation.verdicts:
        if result.batch_date == batch_date:
            status = StepStatus.FAILED if result.blocked else StepStatus.SUCCEEDED
            return StepResult(
                batch_date, "validate", status, result.total_rows, str(result)
            )
    # A batch of header-only files has no quality gate result and passes by default.
    return StepResult(batch_date, "validate", StepStatus.SUCCEEDED, 0)


def _ingest_result(batch_date: date, alert_results: Sequence[Row]) -> StepResult:
    batch_alerts = [alert for alert in alert_results if alert.batch_date == batch_date]
    staged_count = batch_alerts[0].total_rows if batch_alerts else 0
    alert_codes = ",".join(alert.alert_code for alert in batch_alerts if alert.raised)
    return StepResult(
        batch_date, "ingest", StepStatus.SUCCEEDED, staged_count, alert_codes or None
    )


class _RunJournal:
    """Tracks one attempt's results. Each step is written to the ledger as it ends, in case the process is killed."""

    def __init__(self, ledger: RunLedger, batch_dates: Sequence[date]) -> None:
        self._ledger = ledger
        self._attempt = Attempt()
        self._batch_dates = sorted(set(batch_dates))
        self._steps_left = list(STEPS)
        self._failures: dict[date, StepResult] = {}
        self.results: list[StepResult] = []

    def open_batches(self) -> list[date]:
        """Return the batches that have not failed so far."""
        return [
            batch_date
            for batch_date in self._batch_dates
            if batch_date not in self._failures
        ]

    def record(self, results: Sequence[StepResult]) -> None:
        """Record the current step's results and mark the remaining steps as skipped for batches that failed it."""
        failures = {
            result.batch_date: result
            for result in results
            if result.status is StepStatus.FAILED
        }
        self._failures.update(failures)
        skipped = [
            StepResult(day, step, StepStatus.SKIPPED)
            for day in failures
            for step in self._steps_left[1:]
        ]
        if results:
            self._ledger.append(self._attempt, [*results, *skipped])
        self.results += [*results, *skipped]
        self._steps_left.pop(0)

    def record_error(self, error: BaseException) -> None:
        """Mark the current step as failed for all batches still in progress."""
        cause = f"{type(error).__name__}: {error}".splitlines()[0]
        step = self._steps_left[0]
        self.record(
            [
                StepResult(day, step, StepStatus.FAILED, detail=cause)
                for day in self.open_batches()
            ]
        )

    def notices(self) -> Iterator[Notice]:
        """Yield one success or failure notice per batch."""
        for batch_date in self._batch_dates:
            if failure := self._failures.get(batch_date):
                yield Notice(
                    "RUN_FAILED",
                    f"{failure.step} failed: {failure.detail}",
                    batch_date,
                    logging.ERROR,
                )
            else:
                yield Notice("RUN_SUCCEEDED", "the batch was ingested", batch_date)
