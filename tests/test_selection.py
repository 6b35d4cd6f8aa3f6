import pytest

from slicekeeper.queries import duckdb_sql, selection
from tests.oracle import compare

CASES = [
    ("match_tables", "MATCH_TABLES"),
    ("due_by_name", "DUE_BY_NAME"),
    ("due_by_query", "DUE_BY_QUERY"),
    ("due_tables", "DUE_TABLES"),
    ("due_days", "DUE_DAYS"),
    ("apply_restore_hold", "APPLY_RESTORE_HOLD"),
    ("scan_due_rows", "SCAN_DUE_ROWS"),
    ("policy_due_counts", "POLICY_DUE_COUNTS"),
    ("overlapping_policy_matches", "OVERLAPPING_POLICY_MATCHES"),
    ("unmatched_tables", "UNMATCHED_TABLES"),
]


@pytest.mark.parametrize("name,const", CASES)
def test_selection_matches_sql(spark, sf01, name, const):
    df = getattr(selection, name)(spark, sf01)
    missing, extra = compare(df, sf01, getattr(duckdb_sql, const))
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
