"""The run ledger: an audit log of step results for each job attempt and batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from enum import Enum
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from curate.functions.clock import utc_now
from curate.operators.latest import latest_per_key
from curate.schema import BATCH, build_schema
from curate.sources.local import create_local_df
from curate.storage.layout import FLAT
from curate.storage.location import Location

LEDGER_SCHEMA = build_schema(
    attempt_id=StringType(),
    started_at=TimestampNTZType(),
    finished_at=TimestampNTZType(),
    batch_date=DateType(),
    step=StringType(),
    status=StringType(),
    item_count=LongType(),
    detail=StringType(),
)


class StepStatus(Enum):
    """The final status of a step for a batch."""

    SUCCEEDED = "SUCCEEDED"
    FAILED = "FAILED"
    SKIPPED = "SKIPPED"


@dataclass(frozen=True)
class StepResult:
    """The outcome of one step for one batch. ``detail`` gives the cause of a failure or the alerts raised."""

    batch_date: date
    step: str
    status: StepStatus
    item_count: int | None = None
    detail: str | None = None


@dataclass(frozen=True)
class Attempt:
    """A single execution of a job."""

    attempt_id: str = field(default_factory=lambda: uuid4().hex)
    started_at: datetime = field(default_factory=utc_now)


class RunLedger:
    """An append-only Parquet folder of step results."""

    def __init__(self, root: Location) -> None:
        self.root = root

    def append(self, attempt: Attempt, results: Sequence[StepResult]) -> None:
        """Append step results, using the current UTC time as ``finished_at``."""
        audit_values = (attempt.attempt_id, attempt.started_at, utc_now())
        rows = [
            (
                *audit_values,
                r.batch_date,
                r.step,
                r.status.value,
                r.item_count,
                r.detail,
            )
            for r in results
        ]
        FLAT.write(
            create_local_df(self.root.spark, rows, LEDGER_SCHEMA).coalesce(1),
            self.root.path,
            append=True,
        )

    def history(self) -> DataFrame:
        """Return the results of all attempts."""
        if not self.root.exists():
            return create_local_df(self.root.spark, [], LEDGER_SCHEMA)
        return FLAT.read(self.root.spark, LEDGER_SCHEMA, self.root.path)

    def latest(self) -> DataFrame:
        """Return the results of the most recent attempt for each batch."""
        return latest_per_key(self.history(), [BATCH], ["started_at", "attempt_id"])

    def last_successes(
        self, batch_dates: Sequence[date]
    ) -> dict[tuple[date, str], StepResult]:
        """Return the most recent successful result of each step, keyed by batch date and step."""
        if not batch_dates:
            return {}
        condition = F.col(BATCH).isin(list(batch_dates)) & (
            F.col("status") == StepStatus.SUCCEEDED.value
        )
        latest_df = latest_per_key(
            self.history().filter(condition),
            [BATCH, "step"],
            ["started_at"],
            ties="one",
        )
        return {
            (batch_date, step): StepResult(
                batch_date, step, StepStatus.SUCCEEDED, *outcome
            )
            for batch_date, step, *outcome in latest_df.select(
                BATCH, "step", "item_count", "detail"
            ).collect()
        }
