"""Reconcile accounts and contacts between product usage, a license portal and a CRM, on Spark."""

import sys

from pyspark import cloudpickle

from tieout.functions.similarity import name_similarity, similarity
from tieout.operators.fuzzy_join import fuzzy_join
from tieout.operators.name_index import NameIndex
from tieout.plans.accounts import reconcile_accounts
from tieout.plans.contacts import reconcile_contacts
from tieout.plans.reconciliation import reconcile, reconcile_workbooks
from tieout.sources.results import Result
from tieout.sources.workbooks import workbook_files

__all__ = [
    "NameIndex",
    "Result",
    "fuzzy_join",
    "name_similarity",
    "reconcile",
    "reconcile_accounts",
    "reconcile_contacts",
    "reconcile_workbooks",
    "similarity",
    "workbook_files",
]

# Pickle the few Python helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
