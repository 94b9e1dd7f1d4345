"""Reusable DataFrame operators."""

from crashlens.operators.versions import as_of, conflicting_versions, earliest_by_key, latest_by_key, merge_latest

__all__ = ["as_of", "conflicting_versions", "earliest_by_key", "latest_by_key", "merge_latest"]
