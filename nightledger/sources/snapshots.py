"""Handle late-arriving terminal snapshots.

Applying a snapshot after a newer one would close validity periods before they start and mark stale
values as current. The entire late snapshot is quarantined so that it does not block later loads.
Jobs detect late snapshots from the terminal history, which is tagged with its latest snapshot date.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from datetime import date

from nightledger.model import TERMINALS
from nightledger.sources.inbox import TERMINAL_FILES, read_rows_for_dates
from nightledger.sources.parsing import to_quarantine_rows
from nightledger.sources.warehouse import Step, TableReader


class LateSnapshotWarning(UserWarning):
    """A terminal snapshot was skipped because a newer one had already been applied."""


def get_on_time_snapshot_dates(
    tables: TableReader, dates: Sequence[date]
) -> list[date]:
    latest_applied = max(tables.days(TERMINALS.history), default=None)
    return [day for day in dates if latest_applied is None or day > latest_applied]


def quarantine_late_snapshots(step: Step, dates: Sequence[date]) -> list[date]:
    """Quarantine snapshots older than the latest applied one and return the dates to apply."""
    on_time_dates = get_on_time_snapshot_dates(step, dates)
    if late_dates := sorted(
        set(dates) - set(on_time_dates) - step.days(TERMINALS.history)
    ):
        file_names = ", ".join(map(TERMINAL_FILES.file_name, late_dates))
        warnings.warn(
            f"quarantined as late: {file_names}", LateSnapshotWarning, stacklevel=2
        )
        late_rows = read_rows_for_dates(step, TERMINAL_FILES, late_dates)
        step.append("quarantine", to_quarantine_rows(late_rows, "late_snapshot"))
    return on_time_dates
