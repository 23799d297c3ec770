"""Catalog of the named jobs, for the command line."""

from __future__ import annotations

from starmetrics.plans import (care_patterns, continuity, dashboard, facilities, forecasting, loads, outcome_summary, outcomes,
                               quality, readmission_risk, refresh, restatements, streaming_loads, value_checks)

_MODULES = (care_patterns, continuity, dashboard, facilities, forecasting, loads, outcome_summary, outcomes, quality,
            readmission_risk, refresh, restatements, streaming_loads, value_checks)

# Job name -> function(spark, tables_dir, **params) returning a DataFrame.
JOBS = {
    name: getattr(module, name)
    for module in _MODULES
    for name in getattr(module, "__all__", [n for n in dir(module) if not n.startswith("_")])
    if callable(getattr(module, name, None))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(getattr(module, name), "__code__", None) is not None
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "tables_dir")
}
