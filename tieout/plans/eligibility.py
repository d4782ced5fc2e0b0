"""Select the usage eligible for reconciliation: licenses with at least one role other than regular user."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.skew import lookup_join
from tieout.scratch import stage_if_large
from tieout.sources.layouts import ROLES_LAYOUT, USAGE_LAYOUT

# The portal role that does not make a license eligible. It is compared exactly.
REGULAR_USER = "Regular User"


def is_eligible_role() -> Column:
    """Return whether ``user_role`` is non-null and not the regular user role."""
    return F.isnotnull("user_role") & (F.col("user_role") != REGULAR_USER)


def kept_roles(roles: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the distinct eligible ``(license_key, user_role)`` pairs, followed by the ``within`` columns."""
    return ROLES_LAYOUT.conform(roles, *within).filter(is_eligible_role()).distinct()


def eligible_usage(
    usage: DataFrame,
    roles: DataFrame,
    columns: Sequence[str] = tuple(USAGE_LAYOUT.columns),
    *,
    nulls_match: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct ``columns`` of eligible usage, once for each eligible ``user_role`` of the license.

    Both sides are deduplicated before the join, so a license with many rows on each side fans out only by its
    few roles. With ``nulls_match``, the join is null-safe: usage without a license matches roles without one.
    The ``within`` columns are additional join keys and come last in the output.
    """
    distinct_usage = (
        USAGE_LAYOUT.conform(usage, *within)
        .select(*dict.fromkeys([*columns, "license_key", *within]))
        .distinct()
    )
    joined = lookup_join(
        stage_if_large(distinct_usage, "usage"),
        stage_if_large(kept_roles(roles, within), "roles"),
        ["license_key", *within],
        nulls_match=nulls_match,
    ).select(*columns, "user_role", *within)
    return joined if "license_key" in columns else joined.distinct()


def audit_exclusions(usage: DataFrame, roles: DataFrame) -> DataFrame:
    """Report why each usage row is included or excluded, and how many eligible roles its license has.

    ``outcome`` is the first that applies of ``repeat`` (duplicate of an earlier row), ``no_key``, ``unknown_key``
    (not in the portal), ``no_kept_role`` and ``eligible``.
    """
    rows = USAGE_LAYOUT.conform(usage, "row_id")
    role_counts = (
        ROLES_LAYOUT.conform(roles)
        .distinct()
        .groupBy("license_key")
        .agg(F.count_if(is_eligible_role()).alias("roles"))
    )
    first_rows = (
        rows.groupBy(*USAGE_LAYOUT.columns)
        .agg(F.min("row_id").alias("row_id"))
        .selectExpr("row_id", "true as is_first")
    )
    outcome = (
        F.when(F.isnull("is_first"), "repeat")
        .when(F.isnull("license_key"), "no_key")
        .when(F.isnull("roles"), "unknown_key")
        .when(F.col("roles") == 0, "no_kept_role")
        .otherwise("eligible")
    )
    return (
        lookup_join(
            rows.select("row_id", "license_key"), role_counts, "license_key", "left"
        )
        .join(first_rows, "row_id", "left")
        .select(
            "row_id",
            outcome.alias("outcome"),
            F.zeroifnull("roles").alias("kept_roles"),
        )
    )
