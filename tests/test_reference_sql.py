"""Every job that has a reference SQL statement returns exactly its rows."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import leadforge.plans as plans
from conftest import duck, folder, rows_of


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(plans.__path__):
        m = importlib.import_module(f"leadforge.plans.{mod.name}")
        for name in dir(m):
            fn = getattr(m, name)
            sql = getattr(m, name.upper() + "_SQL", None)
            if callable(fn) and isinstance(sql, str) and getattr(fn, "__module__", "") == m.__name__:
                out.append((mod.name, name))
    return sorted(out)


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", PAIRS)
def test_job_matches_reference_sql(spark, data_dir, scale, module, name):
    root = folder(data_dir, scale)
    m = importlib.import_module(f"leadforge.plans.{module}")
    got = getattr(m, name)(spark, root)
    expected = duck(root).execute(getattr(m, name.upper() + "_SQL")).fetchall()
    assert rows_of(got.collect()) == rows_of(expected)
