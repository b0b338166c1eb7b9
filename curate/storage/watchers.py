"""In-process callbacks that run when the application modifies a stored table."""

from __future__ import annotations

from collections.abc import Callable

from curate.storage.location import Location

_watchers: dict[str, tuple[Location, Callable[[], None]]] = {}


def register_watcher(name: str, root: Location, on_change: Callable[[], None]) -> None:
    """Register ``on_change`` to run after each change to the table at ``root``, replacing any watcher of that name."""
    _watchers[name] = root, on_change


def notify_watchers(root: Location) -> None:
    """Invoke the callbacks registered for the table at ``root``."""
    for watched_root, on_change in list(_watchers.values()):
        if (
            watched_root.spark.sparkContext is root.spark.sparkContext
            and watched_root.uri() == root.uri()
        ):
            on_change()
