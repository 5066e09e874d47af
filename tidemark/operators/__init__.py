"""Operators on DataFrames: ledger marks, change windows, merges and checks."""

from tidemark.operators.changes import changed_keys, changed_rows, enrich_changes, recompute, rows_after_target
from tidemark.operators.checks import duplicate_keys, null_rows, outcome, passed
from tidemark.operators.ledger import (
    FLOOR,
    LEDGER_SCHEMA,
    StagedMarks,
    capture_marks,
    commit_marks,
    committed_rows,
    open_ledger,
    previous_marks,
    reset_marks,
    staged_current,
    window_bounds,
    windows_frame,
    without_target,
)
from tidemark.operators.merge import apply_deliveries, apply_history, history, latest_versions, replace_groups, upsert

__all__ = [
    "FLOOR",
    "LEDGER_SCHEMA",
    "StagedMarks",
    "apply_deliveries",
    "apply_history",
    "capture_marks",
    "changed_keys",
    "changed_rows",
    "commit_marks",
    "committed_rows",
    "duplicate_keys",
    "enrich_changes",
    "history",
    "latest_versions",
    "null_rows",
    "open_ledger",
    "outcome",
    "passed",
    "previous_marks",
    "recompute",
    "replace_groups",
    "reset_marks",
    "rows_after_target",
    "staged_current",
    "upsert",
    "window_bounds",
    "windows_frame",
    "without_target",
]
