"""Job name -> reference SQL, for the comparisons in test_reference_sql.py.

A model's reference SQL is the constant ``<JOB NAME IN CAPITALS>_SQL`` in the module that
holds its Spark code.
"""

import importlib

from ledgerline import jobs

MODULES = ["ledgerline.sources.staging", "ledgerline.sources.maintenance", "ledgerline.sources.copy",
           "ledgerline.streaming.feeds", "ledgerline.plans.conform", "ledgerline.plans.marts",
           "ledgerline.plans.facts", "ledgerline.plans.dimensions", "ledgerline.plans.checks",
           "ledgerline.plans.metrics", "ledgerline.plans.reports",
           "ledgerline.plans.analyses", "ledgerline.plans.supply", "ledgerline.plans.worklists",
           "ledgerline.plans.capital", "ledgerline.plans.ledger", "ledgerline.plans.lots", "ledgerline.plans.claims"]

ALIASES = {"stage_raw_tables": "ORDER_LINES_SQL"}


def _collect():
    found = {}
    mods = []
    for name in MODULES:
        try:
            mods.append(importlib.import_module(name))
        except ModuleNotFoundError:
            continue
    for job in jobs.JOBS:
        const = ALIASES.get(job, job.upper() + "_SQL")
        for m in mods:
            if hasattr(m, const):
                found[job] = getattr(m, const)
                break
    return found


SQL = _collect()
