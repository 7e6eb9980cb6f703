"""Reusable DataFrame operators the reports are built from."""

from coopaudit.operators.dedup import latest_version, one_copy
from coopaudit.operators.graph import component_sizes, connected_components
from coopaudit.operators.joins import (
    DuplicateKeyError,
    assert_unique,
    membership_flag,
    one_to_one_join,
    validated_join,
)
from coopaudit.operators.matching import match_one_to_one
from coopaudit.operators.rules import drop_where, fails, first_failed, flag, holds
from coopaudit.operators.sequence import running_total, sequence_number
from coopaudit.operators.windows import last_marked_in_key, previous_in_key

__all__ = [
    "latest_version", "one_copy", "component_sizes", "connected_components",
    "DuplicateKeyError", "assert_unique", "membership_flag", "one_to_one_join", "validated_join",
    "running_total", "drop_where", "fails", "first_failed", "flag", "holds", "sequence_number",
    "last_marked_in_key", "match_one_to_one", "previous_in_key",
]
