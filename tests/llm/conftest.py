"""Lets Spark's Python workers import the library from this checkout."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(autouse=True)
def importable_by_workers(spark) -> None:
    paths = [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")]
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
