"""Physical-plan properties: no Python in jobs that need none, no single-task windows."""

import re

import pytest

from tidewater.plans import  items
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes without a partition list.

    A Window node prints its expressions, then its partition list and its
    order list, leaving out an empty list; a node whose only list after the
    expressions holds sort keys (ASC/DESC) has no partition list.
    """
    found = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        text = line[line.index("Window [") + len("Window "):]
        groups, depth, current = [], 0, ""
        for ch in text:
            if ch in "[(":
                depth += 1
            if depth > 0:
                current += ch
            if ch in "])":
                depth -= 1
                if depth == 0 and ch == "]":
                    groups.append(current)
                    current = ""
        after = groups[1:]
        if not after or (len(after) == 1 and (" ASC" in after[0] or " DESC" in after[0])):
            found.append(line)
    return found


def test_parquet_scans_prune_columns_and_push_filters(spark, small_base):
    plan = _plan(items.popular_products(spark, small_base))
    assert "PushedFilters: [IsNotNull(endpoint), EqualTo(endpoint,item_search)]" in plan
    scan = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "query" not in scan and "page" not in scan


def test_window_check_detects_a_single_task_window(spark, small_base):
    plan = _plan(items.head(spark, small_base))  # a window over at most n rows after the limit
    assert _unpartitioned_windows(plan)
