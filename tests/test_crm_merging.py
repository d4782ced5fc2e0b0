"""Tests for CRM deduplication and new account proposals on hand-computed cases. All data is synthetic."""

import random

import pytest

from tests.comparing import assert_same_rows
from tests.samples import create_df, create_string_df
from tieout.plans.accounts import reconcile_accounts
from tieout.plans.crm_merging import (
    CLEANED_CRM,
    MERGE_LOG,
    find_account_merges,
    deduplicate,
    find_new_companies,
)
from tieout.sources.layouts import CRM, ROLES_LAYOUT, USAGE_LAYOUT, MissingColumnsError


def export(spark, layout, rows: list[dict]):
    schema = ", ".join(
        ["row_id long", *(f"{column} string" for column in layout.columns)]
    )
    return create_df(
        spark,
        [(row_id, *map(row.get, layout.columns)) for row_id, row in enumerate(rows)],
        schema,
    )


def account(
    account_id,
    name,
    key=None,
    email=None,
    first_name=None,
    last_name=None,
    products=None,
) -> dict:
    values = (account_id, name, None, None, products, first_name, last_name, email, key)
    return dict(zip(CRM.columns, values))


def test_duplicates_require_shared_identifier_and_similar_name(spark, tmp_path):
    rows = [
        account("A", "Initech", "K", "Ann@x.example ", "Ann", "Lee", "Mail"),
        account("B", "Initech Inc", "K", "ann@x.example", "LEE,", "ann", "Drive"),
        account("B", "Globex", None, "bob@x.example", "Bob"),
        account("C", "Globex Co", None, "bob@x.example", "Robert"),
        account("D", "Hooli", "K", "unknown"),
        account("D", "Hooli", None, None),
        account("E", "Initech"),
        account("F", "---", "L"),
        account("G", "???", "L"),
        *[account(None, "Initech", "K")] * 2,
    ]
    result = deduplicate(export(spark, CRM, rows), str(tmp_path))
    assert_same_rows(result.read(MERGE_LOG), [("A", "B"), ("C", "B")])
    assert_same_rows(
        result.read(CLEANED_CRM).select(
            "row_id", "account_id", "company_name", "products", "source_rows"
        ),
        [
            *(
                (row_id, "B", "Initech", "Drive; Mail", count)
                for row_id, count in ((0, 2), (2, 1), (3, 1))
            ),
            *(
                (4, "D", "Hooli", None, 2),
                (6, "E", "Initech", None, 1),
                (7, "F", "---", None, 1),
            ),
            *(
                (8, "G", "???", None, 1),
                (9, None, "Initech", None, 1),
                (10, None, "Initech", None, 1),
            ),
        ],
    )
    assert (
        deduplicate(export(spark, CRM, rows), str(tmp_path), threshold=100)
        .read(MERGE_LOG)
        .collect()
        == []
    )


def test_widely_shared_email_merges_only_accounts_with_similar_names(spark):
    rng = random.Random(0)
    names = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=20)) for _ in range(1000)]
    company_names = [*names, *(f"{name} co" for name in names), *["Chain Store"] * 1000]
    crm = export(
        spark,
        CRM,
        [
            account(str(i), name, email="info@x.example")
            for i, name in enumerate(company_names)
        ],
    )
    expected = [
        *((i + 1000, i) for i in range(1000)),
        *((i, 2000) for i in range(2001, 3000)),
    ]
    assert_same_rows(
        find_account_merges(crm), [tuple(map(str, pair)) for pair in expected]
    )


def test_rejects_invalid_inputs_before_writing_output(spark, tmp_path):
    with pytest.raises(MissingColumnsError):
        deduplicate(export(spark, CRM, []).drop("brand_id"), str(tmp_path))
    with pytest.raises(ValueError, match="threshold"):
        deduplicate(export(spark, CRM, []), str(tmp_path), 101)
    assert not list(tmp_path.iterdir())


def test_groups_transitively_linked_unmatched_accounts_into_one_company(spark):
    usage_rows = [
        *(
            account(None, "Vandelay", "K3"),
            account(None, "Vandelay Co", "K2"),
            account("X", None, "K2"),
        ),
        *(
            account("X", "Kramerica", "K4"),
            account(None, "Vandelay Co", "K2"),
            account("X", "Kramerica", "K4"),
        ),
        *(account(None, "Hooli", "K5"), account(None, "Shares a Key", "K5")),
        *(
            account(None, None, "K6"),
            account(None, "---", "K7"),
            account(None, "???", "K8"),
        ),
        account(None, "Not Eligible", "K9"),
    ]
    usage = export(spark, USAGE_LAYOUT, usage_rows)
    roles = create_string_df(
        spark,
        [(f"K{key}", role) for key in range(9) for role in ("Admin", "Owner")],
        ROLES_LAYOUT.columns,
    )
    accounts = reconcile_accounts(
        usage, roles, export(spark, CRM, [account("H", "Hooli")])
    )
    assert_same_rows(
        find_new_companies(accounts, usage),
        [
            ("K2", "Vandelay Co", ["K2", "K3", "K4"], 6),
            *(
                (key, name, [key], 1)
                for key, name in (("K6", None), ("K7", "---"), ("K8", "???"))
            ),
        ],
    )
