"""Physical plans: no Cartesian products, Python only where documents are parsed, pushdown to the scan."""

from __future__ import annotations

import inspect
import os

import pytest

from ledgerflow.plans import acquire, analyse, clean, convert, vectors

WRITES = {"scan_account_csv", "write_fact_csv", "write_fact_parquet", "write_filings", "write_taxonomy_list"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
PARSES = {"convert"}


def jobs():
    for mod in (analyse, clean, convert, acquire, vectors):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "root"] and name not in WRITES:
                yield mod.__name__.rsplit(".", 1)[1], name, fn


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,fn", list(jobs()), ids=lambda x: x if isinstance(x, str) else "")
def test_plan_shape(spark, data_dir, module, name, fn):
    plan = plan_text(fn(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
    if module not in PARSES and name not in ("detect_taxonomy",):
        assert not any(node in plan for node in PYTHON_NODES), name


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = plan_text(analyse.lookup_facts(spark, root))
    assert "PushedFilters: [IsNotNull(name), IsNotNull(entity_identifier), EqualTo(name,fsa:Revenue)" in plan
    pivot = analyse.pivot_accounts(spark, root)._jdf.queryExecution().executedPlan().toString()
    schema = pivot.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "entity_identifier" in schema and "value" in schema
    for unused in ("dimensions", "overflow", "dec:", "prec", "lang", "context_ref", "start", "end_instant"):
        assert unused not in schema


def test_parse_sees_only_the_columns_it_needs(spark, data_dir):
    plan = plan_text(convert.extract_facts(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<doc_id:bigint,path:string,content:binary>" in plan
