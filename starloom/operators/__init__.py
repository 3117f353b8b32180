"""DataFrame-to-DataFrame building blocks of the jobs."""

from starloom.operators.aggregates import (conditional_sums, max_attributes, milestones,
                                           zero_if_null)
from starloom.operators.changes import (change_counts, keyed_delete, keyed_update, mirror,
                                        mirror_state, new_keys_only, predicate_delete,
                                        replace_period, snapshot_diff, update_from_lookup)
from starloom.operators.columns import drop_helpers, project_mapping, rename_columns
from starloom.operators.joins import code_class
from starloom.operators.sets import union_unknown_member

__all__ = [
    "change_counts", "code_class", "conditional_sums",
    "drop_helpers", "keyed_delete", "keyed_update", "max_attributes", "milestones",
    "mirror", "mirror_state", "new_keys_only", "predicate_delete",
    "project_mapping", "rename_columns", "replace_period", "snapshot_diff",
    "union_unknown_member", "update_from_lookup", "zero_if_null",
]
