"""The data-quality checks against their reference SQL in DuckDB, on clean and odd tables."""

from __future__ import annotations

import pytest

from snowcart import jobs
from snowcart.operators import quality_sql
from tests.conftest import assert_same, data_dir, duck_for, duck_rows, rows_of

CASES = {
    "check_not_null": (jobs.check_not_null, quality_sql.CHECK_NOT_NULL),
    "check_primary_key": (jobs.check_primary_key, quality_sql.CHECK_PRIMARY_KEY),
    "check_unique": (jobs.check_unique, quality_sql.CHECK_UNIQUE),
    "check_foreign_key": (jobs.check_foreign_key, quality_sql.CHECK_FOREIGN_KEY),
    "check_predicate": (jobs.check_predicate, quality_sql.CHECK_PREDICATE),
    "check_delete_allowed": (jobs.check_delete_allowed, quality_sql.CHECK_DELETE_ALLOWED),
    "constraint_audit_all": (jobs.constraint_audit_all, quality_sql.CONSTRAINT_AUDIT_ALL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_check_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    got = rows_of(job(spark, root))
    want = duck_rows(duck_for(root), sql)
    assert_same(got, want, ordered=False)


def test_audit_has_all_48_rules(spark):
    audit = jobs.constraint_audit_all(spark, data_dir("sf0.01"))
    names = [r["constraint_name"] for r in audit.collect()]
    assert len(names) == 48 and len(set(names)) == 48
