"""Ledger of loaded batches. It is committed atomically with the tables, so the two stay consistent."""

from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tillroll.sources.store import Snapshot, Transaction

# A batch is open while a stream is still appending to it.
OPEN = "open"
APPLIED = "applied"
SKIPPED = "skipped"
WITHDRAWN = "withdrawn"
_NOTE = "batches"
_WITHDRAWALS_NOTE = "withdrawn_in"
_RESET_NOTE = "reset_in"


def get_batch_entries(snapshot: Snapshot) -> dict[int, dict[str, Any]]:
    """Return each batch's ``status``, the ``version`` that set it, and its load's ``tables`` and ``counts``."""
    return {
        int(batch_id): entry
        for batch_id, entry in snapshot.notes.get(_NOTE, {}).items()
    }


def get_applied_batches(snapshot: Snapshot) -> list[int]:
    return [
        batch_id
        for batch_id, entry in get_batch_entries(snapshot).items()
        if entry["status"] == APPLIED
    ]


def get_open_batches(snapshot: Snapshot) -> list[int]:
    return sorted(
        batch_id
        for batch_id, entry in get_batch_entries(snapshot).items()
        if entry["status"] == OPEN
    )


def last_cleared_version(snapshot: Snapshot) -> Column:
    """Return the version in which a row's batch was last cleared by a withdrawal or reset, or 0 if it never was."""
    withdrawals = snapshot.notes.get(_WITHDRAWALS_NOTE, {}).items()
    versions = (
        when(col("batch_id") == int(batch_id), version)
        for batch_id, version in withdrawals
    )
    return coalesce(*versions, lit(snapshot.notes.get(_RESET_NOTE, 0)))


def is_applied(snapshot: Snapshot, batch_id: int) -> bool:
    return batch_id in get_applied_batches(snapshot)


def record_batch_status(
    txn: Transaction, batch_id: int, status: str, **details: Any
) -> None:
    txn.notes.setdefault(_NOTE, {})[str(batch_id)] = {
        "status": status,
        "version": txn.version,
        **details,
    }
    if status == WITHDRAWN:
        txn.notes.setdefault(_WITHDRAWALS_NOTE, {})[str(batch_id)] = txn.version


def clear_entries(txn: Transaction) -> None:
    if txn.notes.pop(_NOTE, None):
        txn.notes.pop(_WITHDRAWALS_NOTE, None)
        txn.notes[_RESET_NOTE] = txn.version
