"""Reconciliation jobs and related reports, implemented as DataFrame transformations."""
