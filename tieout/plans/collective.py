"""Collective entity resolution for companies and their contacts.

Seed matches come from keys for companies and from e-mail addresses for people. Two rules then alternate until
convergence: within a company's account, a name or an address alone identifies a person; and an unmatched company is
assigned the account that most of its identified people belong to. Matches are only added, so the loop terminates.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.concurrency import run_concurrently
from tieout.functions.similarity import similarity
from tieout.functions.text import blank_to_null, fingerprint, normalize_name
from tieout.operators.cascade import NO_RULE, RULE_COLUMN, MatchRule, cascade_join
from tieout.operators.ranking import top_k_per_group
from tieout.operators.shaping import prefix_columns
from tieout.operators.sifting import prefilter_by_keys
from tieout.operators.skew import lookup_join
from tieout.plans.eligibility import kept_roles
from tieout.plans.people import crm_full_name, with_person_keys
from tieout.scratch import restage, stage, stage_if_large
from tieout.sizing import repartition_if_small
from tieout.sources.layouts import CRM, USAGE_LAYOUT

# Minimum company name similarity for a match based on a single vote. Not applied if either name is missing.
LONE_VOTE_SCORE = 50

_COMPANY = ["account_id", "company_name", "license_key"]
_CONTACT = ["contact_name", "contact_email"]
_OUTCOME = ["crm_account_id", "crm_row_id", "evidence", "step"]


def resolve_collectively(
    usage: DataFrame, roles: DataFrame, crm: DataFrame
) -> DataFrame:
    """Return one row per eligible company (``entity`` is ``account``) and one per company contact (``contact``).

    Resolved rows include the ``crm_account_id``, the ``crm_row_id`` for contacts, the ``evidence`` and the
    ``step`` that found the match. Step 0 marks seed matches, which do not depend on the other entity type.
    """
    mentions, crm_people = run_concurrently(
        usage.sparkSession,
        lambda: _contact_mentions(usage, roles),
        lambda: _stage_crm_people(crm),
    )
    companies = stage(mentions.select("company", *_COMPANY).distinct(), "companies")
    new_accounts = stage(_match_accounts_by_key(companies, crm_people), "accounts")
    accounts = new_accounts
    people = _match_people_by_email(mentions, crm_people)
    for step in count(1):
        new_people = _match_people_within_accounts(
            mentions, new_accounts, crm_people
        ).withColumn("step", F.lit(step))
        earliest_matches = top_k_per_group(
            people.unionByName(new_people),
            ["person", "crm_account_id"],
            ["step", F.desc("evidence")],
            1,
        )
        people = restage(people, earliest_matches.drop("rank"), "people")
        vote_matches = _match_accounts_by_vote(
            companies.join(accounts, "company", "anti"), mentions, people, crm_people
        )
        new_accounts = stage(vote_matches.withColumn("step", F.lit(step)), "accounts")
        if new_accounts.isEmpty():
            return _build_resolution_report(companies, mentions, accounts, people)
        accounts = accounts.unionByName(new_accounts)


def _contact_mentions(usage: DataFrame, roles: DataFrame) -> DataFrame:
    """Stage the distinct eligible contacts. Those with an e-mail address have the same ``person`` id across companies."""
    contacts = stage_if_large(
        USAGE_LAYOUT.conform(usage).select(*_COMPANY, *_CONTACT).distinct(), "usage"
    )
    eligible = repartition_if_small(
        lookup_join(contacts, kept_roles(roles), "license_key", "semi")
    )
    keyed = with_person_keys(eligible).withColumn(
        "company", fingerprint(F.array(*_COMPANY))
    )
    person_id = fingerprint(
        F.array(F.coalesce("address", F.hex("company")), "name_key")
    )
    return stage(keyed.withColumn("person", person_id), "mentions")


def _stage_crm_people(crm: DataFrame) -> DataFrame:
    contacts = repartition_if_small(
        CRM.conform(crm, "row_id").filter("account_id is not null")
    )
    keyed = with_person_keys(contacts.withColumn("contact_name", crm_full_name()))
    normalized_name = blank_to_null(normalize_name("company_name")).alias("crm_form")
    columns = ["row_id", "account_id", "license_key", "address", "name_key"]
    return stage(
        keyed.select(
            F.col("account_id").alias("crm_account_id"), normalized_name, *columns
        ),
        "crm-people",
    )


def _unambiguous_accounts(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the ``key`` values that map to exactly one account, with any ``aggregates``. Ambiguous ones are not evidence."""
    id_bounds = F.min("crm_account_id").alias("crm_account_id"), F.max(
        "crm_account_id"
    ).alias("last")
    return (
        df.groupBy(key)
        .agg(*id_bounds, *aggregates)
        .filter("crm_account_id = last")
        .drop("last")
    )


def _first_crm_row_ids(known: DataFrame, *keys: str) -> DataFrame:
    return known.groupBy("crm_account_id", *keys).agg(
        F.min("row_id").alias("crm_row_id")
    )


def _seed_matches(matched: DataFrame, *columns: str) -> DataFrame:
    return matched.filter(F.col(RULE_COLUMN) != NO_RULE).selectExpr(
        *columns, f"{RULE_COLUMN} as evidence", "0 as step"
    )


def _match_accounts_by_key(companies: DataFrame, known: DataFrame) -> DataFrame:
    rules = [
        MatchRule(key, _unambiguous_accounts(known, key), key)
        for key in ("account_id", "license_key")
    ]
    return _seed_matches(cascade_join(companies, rules), "company", "crm_account_id")


def _match_people_by_email(mentions: DataFrame, known: DataFrame) -> DataFrame:
    """Match people by e-mail address and name, then by address alone.

    Large inputs are staged because each is read twice: once to detect hot keys and once for the join.
    """
    address_lookup = _unambiguous_accounts(
        known, "address", F.min("row_id").alias("crm_row_id")
    )
    address_name_lookup = _first_crm_row_ids(known, "address", "name_key")
    rules = [
        MatchRule(
            "address_and_name",
            stage_if_large(address_name_lookup, "namesakes"),
            ["address", "name_key"],
        ),
        MatchRule(
            "address", stage_if_large(address_lookup, "own-addresses"), "address"
        ),
    ]
    people_with_email = (
        mentions.filter("address is not null")
        .select("person", "address", "name_key")
        .distinct()
    )
    matched = cascade_join(stage_if_large(people_with_email, "persons"), rules)
    return _seed_matches(matched, "person", "crm_account_id", "crm_row_id")


def _match_people_within_accounts(
    mentions: DataFrame, accounts: DataFrame, known: DataFrame
) -> DataFrame:
    mentions = prefilter_by_keys(
        mentions.select("company", "person", "name_key", "address"), accounts, "company"
    )
    account_mentions = lookup_join(
        mentions, accounts.select("company", "crm_account_id"), "company"
    )
    account_mentions, known = stage_if_large(
        account_mentions.drop("company"), "placed"
    ), prefilter_by_keys(known, accounts, "crm_account_id")
    name_matches, address_matches = (
        lookup_join(
            account_mentions, _first_crm_row_ids(known, key), ["crm_account_id", key]
        ).select(
            "person", "crm_account_id", "crm_row_id", F.lit(evidence).alias("evidence")
        )
        for key, evidence in (
            ("name_key", "name_in_account"),
            ("address", "address_in_account"),
        )
    )
    return name_matches.union(address_matches)


def _match_accounts_by_vote(
    companies: DataFrame, mentions: DataFrame, people: DataFrame, known: DataFrame
) -> DataFrame:
    """Match companies by majority vote. Each person or company name that maps to exactly one account is one vote."""
    companies = companies.select(
        "company", blank_to_null(normalize_name("company_name")).alias("form")
    )
    companies = stage(companies, "open-companies")
    company_people = prefilter_by_keys(
        mentions.select("company", "person"), companies, "company"
    ).distinct()
    company_people = stage_if_large(
        lookup_join(company_people, companies, "company"), "staff"
    )
    person_votes = lookup_join(
        company_people,
        _unambiguous_accounts(
            prefilter_by_keys(people, company_people, "person"), "person"
        ),
        "person",
    )
    crm_candidates = prefilter_by_keys(known, companies, {"crm_form": "form"})
    name_votes = lookup_join(
        companies,
        _unambiguous_accounts(crm_candidates, "crm_form"),
        {"form": "crm_form"},
    )
    majority_winners = (
        person_votes.unionByName(name_votes, allowMissingColumns=True)
        .groupBy("company", "form", "crm_account_id")
        .agg(F.count("*").alias("votes"), F.count("person").alias("people"))
        .groupBy("company", "form")
        .agg(
            F.max(F.struct("votes", "people", "crm_account_id")).alias("winner"),
            F.sum("votes").alias("cast_votes"),
        )
        .filter("2 * winner.votes > cast_votes")
        .select("company", "form", "winner.*")
    )
    account_names = known.groupBy("crm_account_id").agg(
        F.min_by("crm_form", "row_id").alias("crm_form")
    )
    return (
        lookup_join(
            stage_if_large(majority_winners, "majorities"),
            account_names,
            "crm_account_id",
        )
        .withColumn("score", similarity("form", "crm_form", once=True))
        .filter(f"votes > 1 or coalesce(score >= {LONE_VOTE_SCORE}, true)")
        .selectExpr(
            "company",
            "crm_account_id",
            "if(people > 0, 'contacts', 'name') as evidence",
        )
    )


def _build_resolution_report(
    companies: DataFrame, mentions: DataFrame, accounts: DataFrame, people: DataFrame
) -> DataFrame:
    """Build the output rows. A contact uses its match in its company's account, or else its only matching account."""
    mentions = mentions.drop("address", "name_key")
    account_mentions = lookup_join(
        mentions,
        accounts.selectExpr("company", "crm_account_id as home"),
        "company",
        "left",
    )
    # There is one row per person and account, so for a person with a single account min() returns that row's values.
    single_account_people = _unambiguous_accounts(
        people, "person", *(F.min(name).alias(name) for name in _OUTCOME[1:])
    )
    rules = [
        MatchRule("home", people, {"person": "person", "home": "crm_account_id"}),
        MatchRule(
            "elsewhere", stage_if_large(single_account_people, "sole-people"), "person"
        ),
    ]
    account_mentions = stage_if_large(account_mentions.drop("company"), "placed")
    contact_rows = cascade_join(account_mentions, rules).withColumn(
        "entity", F.lit("contact")
    )
    account_rows = companies.join(accounts, "company", "left").withColumn(
        "entity", F.lit("account")
    )
    return (
        account_rows.unionByName(contact_rows, allowMissingColumns=True)
        .select("entity", *_COMPANY, *_CONTACT, *_OUTCOME)
        .toDF("entity", *prefix_columns("usage", [*_COMPANY, *_CONTACT]), *_OUTCOME)
    )
