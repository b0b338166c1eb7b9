"""Container for a feed's storage layers, passed to jobs."""

from __future__ import annotations

from dataclasses import dataclass

from curate.schema import MALFORMED_SCHEMA
from curate.sources.landing import LandingZone
from curate.storage.curated import CuratedTable
from curate.storage.ledger import RunLedger
from curate.storage.location import Location
from curate.storage.quarantine import Quarantine
from curate.storage.staging import BatchMarkers, StagingArea
from curate.storage.versioned import BatchTable


@dataclass(frozen=True)
class Lake:
    """The storage layers of one feed, which may be on different file systems."""

    landing: LandingZone
    staging: StagingArea
    markers: BatchMarkers
    withdrawn: BatchMarkers
    malformed: BatchTable
    quarantine: Quarantine
    curated: CuratedTable
    ledger: RunLedger

    @classmethod
    def under(cls, root: Location) -> Lake:
        """Create a lake with the default folder structure, with all layers under ``root``."""
        return cls(
            landing=LandingZone(root / "landing" / "customer"),
            staging=StagingArea(root / "staging" / "customer"),
            markers=BatchMarkers(root / "markers" / "customer"),
            withdrawn=BatchMarkers(root / "withdrawn" / "customer"),
            malformed=BatchTable(
                root / "malformed" / "customer", schema=MALFORMED_SCHEMA
            ),
            quarantine=Quarantine(root / "quarantine" / "customer"),
            curated=CuratedTable(root / "curated" / "customer"),
            ledger=RunLedger(root / "ledger" / "customer"),
        )
