"""Physical plans of the reports: Python only in Arrow-batched form, and scans that read only the
columns they need."""

import importlib
import inspect
import pkgutil

import pytest

import gearbox.plans

# jobs that write files or run streams are left out: planning them already runs them
SKIP_MODULES = {"streams", "etl", "feed"}


def _jobs():
    out = []
    for m in pkgutil.iter_modules(gearbox.plans.__path__):
        if m.name in SKIP_MODULES or m.name in ("sql", "common"):
            continue
        mod = importlib.import_module(f"gearbox.plans.{m.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                out.append((m.name, name, fn))
    return out


@pytest.mark.parametrize("module,name,fn", [j for j in _jobs() if j[0] != "models"], ids=lambda v: v if isinstance(v, str) else "")
def test_no_row_at_a_time_python(spark, sf0001, module, name, fn):
    from pyspark.sql import DataFrame

    out = fn(spark, sf0001)
    frames = list(out.values()) if isinstance(out, dict) else list(out) if isinstance(out, tuple) else [out]
    for df in (f for f in frames if isinstance(f, DataFrame)):
        assert "BatchEvalPython" not in df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    from gearbox.plans import warranty

    plan = warranty.pareto_failed_parts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "complaint_txt" not in plan and "claim_amt" not in plan
