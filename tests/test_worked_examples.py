"""Report tests on a small set of synthetic exports with hand-computed expected rows.

The reports are based on this Accounts result for the eight eligible accounts:

=====  ========  =======  ======  ==========================================
id     company   license  status  matches (score)
=====  ========  =======  ======  ==========================================
A      Acme Ltd  K1       Active  by id: A Acme Limited (80), A Acme (67)
A      Acme Ltd  K2       Active  the same, once as Admin and once as Owner
" B "  Bolt      K2       null    by license: B (100), as Admin and as Owner
null   Core      K-3      Active  by name: C (100), D (100), E Cores (89)
null   Zzz       K-3      null    none
null   null      K-3      Active  none
=====  ========  =======  ======  ==========================================
"""

from datetime import UTC, datetime
from functools import cache

import pytest

from tests.comparing import assert_same_rows
from tests.samples import write_tables
from tieout.cli import discover_queries
from tieout.queries import reconciliation
from tieout.sources.layouts import CRM, ROLES_LAYOUT, USAGE_LAYOUT

USAGE_ROWS = [
    ("A", "Acme Ltd", "Ann Lee", "ann@acme.example", "K1", "Active"),
    ("A", "Acme Ltd", "Ann Lee", "ann@acme.example", "K1", "Active"),
    ("A", "Acme Ltd", None, " NEW@acme.example", "K2", "Active"),
    ("A", "Acme Ltd", "Ned New", "new@acme.example", "K2", "Active"),
    (" B ", "Bolt", "Cy Fox", "cy@core.example", "K2", None),
    (None, "Core", "Cy Fox", "Cy@Core.example", "K-3", "Active"),
    (None, "Zzz", None, None, "K-3", None),
    (None, None, None, None, "K-3", "Active"),
    ("A", "Acme Ltd", "Lee, Ann", None, "K1", "Active"),
    ("A", None, None, None, None, None),
    (None, None, None, None, "K8", None),
    (None, None, None, None, "K9", None),
]
ROLE_ROWS = [
    ("K1", "Admin"),
    ("K1", "Admin"),
    ("K2", "Admin"),
    ("K2", "Owner"),
    ("K-3", "Admin"),
    ("K8", None),
]
CRM_ROWS = [
    (
        "A",
        "Acme Limited",
        "US",
        "1",
        "Sync; Backup",
        "Ann",
        "Lee",
        "ann@acme.example",
        "K1",
    ),
    ("A", "Acme", "USA", "1", " Sync; ", None, None, None, None),
    ("B", "Bolt", "US", None, None, None, None, None, "K2"),
    ("C", "Core", None, None, "Sync", "Cy", "Fox", "cy@core.example", "k3; k4"),
    ("D", "CORE", None, None, None, "Cy", "Fox", "CY@core.example ", None),
    ("E", "Cores", None, None, None, None, None, None, None),
    ("F", None, "US", "1", "Backup", None, None, None, None),
    ("F", "Flux", "US", "1", "Backup", None, None, None, None),
]
# These name pairs score 100, 100, 80, 50 and 0. The two reviews appended below contain nulls and are ignored.
REVIEWS = [
    ("a", "A", True),
    ("b", "b", True),
    ("ab", "abc", False),
    ("ab", "ba", True),
    ("a", "b", False),
]
REVIEWS += [("a", "a", None), (None, "a", True)]

ACME = ("A", "Acme Ltd")
CORE = (None, "Core", "K-3")
BOLT = (" B ", "Bolt")
_cached_reconcile_accounts = cache(reconciliation.reconcile_accounts)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def build_records(columns, rows, id_column="row_id"):
        return [dict(zip(columns, row)) | {id_column: i} for i, row in enumerate(rows)]

    changed_at = datetime(2025, 7, 1, tzinfo=UTC)
    change_rows = [
        (changed_at, "delete", 2),
        (changed_at, "delete", 5),
        (changed_at, "upsert", 5, "E", "Zzz"),
    ]
    tables = {
        "usage_export": build_records(USAGE_LAYOUT.columns, USAGE_ROWS),
        "role_export": build_records(ROLES_LAYOUT.columns, ROLE_ROWS),
        "crm_export": build_records(CRM.columns, CRM_ROWS),
        "crm_changes": build_records(
            ["changed_at", "change_type", "row_id", *CRM.columns],
            change_rows,
            "change_id",
        ),
        "match_reviews": build_records(
            ["usage_name", "crm_name", "same_company"], REVIEWS, "review_id"
        ),
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_nests_usage_and_crm_contact_columns_in_structs(spark, folder):
    df = discover_queries()["namespace_columns"](spark, folder).filter(
        "usage.contact_name like '%Lee%'"
    )
    email = "ann@acme.example"
    expected = [
        (
            (*ACME, "Ann Lee", email, "Active", "Admin"),
            ("A", "Acme Limited", "Ann", "Lee", email),
        ),
        ((*ACME, "Lee, Ann", None, "Active", "Admin"), (None,) * 5),
    ]
    assert_same_rows(df, expected)
