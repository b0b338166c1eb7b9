"""Job notifications: counts, alerts, successes and failures.

Every job takes a ``notify`` callable. The default writes to the ``curate`` logger; pass your own to send
notifications to a pager or a chat channel.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

logger = logging.getLogger("curate")


@dataclass(frozen=True)
class Notice:
    """An event code and message for one batch or the whole run. ``level`` is a ``logging`` level."""

    code: str
    message: str
    batch_date: date | None = None
    level: int = logging.INFO


Notify = Callable[[Notice], None]


def log_notice(notice: Notice) -> None:
    """Write a notice to the log."""
    batch_suffix = f" {notice.batch_date}" if notice.batch_date else ""
    logger.log(notice.level, "%s%s: %s", notice.code, batch_suffix, notice.message)
