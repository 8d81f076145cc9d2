"""Schema-independent DataFrame operators for snapshot-to-star-schema loading."""

from starloom.operators.checks import (
    check_column_bounds,
    check_delete_restrict,
    check_foreign_key,
    check_merge_cardinality,
    check_not_null,
    check_primary_key,
)
from starloom.operators.columns import map_attributes, override_values, project_columns
from starloom.operators.keys import assign_surrogate_keys, rank_globally, rank_within_groups
from starloom.operators.members import distinct_members, explode_members, lookup_existing_keys, published_member_keys
from starloom.operators.merge import (
    any_changed,
    changed_columns,
    classify_rows,
    merge_delete_missing,
    merge_insert,
    merge_sync,
    merge_update_all,
    merge_update_changed,
)
from starloom.operators.sizing import bounded_broadcast

__all__ = [
    "any_changed",
    "assign_surrogate_keys",
    "bounded_broadcast",
    "changed_columns",
    "check_column_bounds",
    "check_delete_restrict",
    "check_foreign_key",
    "check_merge_cardinality",
    "check_not_null",
    "check_primary_key",
    "classify_rows",
    "distinct_members",
    "explode_members",
    "lookup_existing_keys",
    "map_attributes",
    "merge_delete_missing",
    "merge_insert",
    "merge_sync",
    "merge_update_all",
    "merge_update_changed",
    "override_values",
    "project_columns",
    "published_member_keys",
    "rank_globally",
    "rank_within_groups",
]
