"""Shared fixtures: one local Spark session, the table folders, and an SQL comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from answerscope.session import build_session
from answerscope.sources.tables import SCHEMAS, table_path

DATA_DIR = os.environ["TEST_DATA_DIR"]

# Python workers must import the library and the test modules whose classes they unpickle.
_HERE = os.path.dirname(os.path.abspath(__file__))
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(_HERE), _HERE] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="answerscope-tests-")
    session = build_session(
        "answerscope-tests", master="local[4]", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return sf_dir("odd") if os.path.isdir(sf_dir("odd")) else os.path.join(DATA_DIR, "odd")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    """Compare a Spark result with an expected pandas frame as multisets (or lists)."""
    columns = spark_df.columns
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected, columns)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


def most_rows(spark_df, operator: str, metric: str) -> int:
    """The highest ``metric`` of any ``operator`` of the plan while ``spark_df`` was computed."""
    spark_df.collect()
    plans, most = [spark_df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStageExec"):
            plans.append(plan.plan())
        if operator in name:
            most = max(most, plan.metrics().apply(metric).value())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return most
