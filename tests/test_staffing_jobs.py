"""Staffing jobs against an independent pandas computation of demand on the odd tables."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from tests.conftest import data_root
from visitflow.operators import staffing as operators
from visitflow.operators.staffing import min_cost_cover
from visitflow.plans import staffing

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$")
HOURS = range(6, 20)


def _tables():
    folder = os.path.join(data_root(), "odd")
    return folder, pd.read_parquet(os.path.join(folder, "visit_export.parquet"))


def _day(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or pd.isna(v):
        return None
    text = str(int(v))
    if not re.fullmatch(r"\d{8}", text):
        return None
    try:
        return pd.Timestamp(year=int(text[:4]), month=int(text[4:6]), day=int(text[6:])).date()
    except ValueError:
        return None


def _hour(v):
    if not isinstance(v, str) or not ISO.match(v):
        return 0
    try:
        return pd.Timestamp(v[:26].replace("T", " ")).hour
    except ValueError:
        return 0


def _demand(raw, by_weekday=False):
    df = pd.DataFrame({"branch": raw["Sucursal"], "day": raw["TEPFechaEspera"].map(_day), "hour": raw["TEPHoraInicio"].map(_hour)})
    branches = sorted(df["branch"].dropna().unique())
    usable = df.dropna(subset=["branch", "day"])
    usable = usable[usable["hour"].between(6, 19)].copy()
    usable["weekday"] = usable["day"].map(lambda d: pd.Timestamp(d).day_name())
    keys = ["branch", "weekday"] if by_weekday else ["branch"]
    counts = usable.groupby(keys + ["day", "hour"]).size().rename("n").reset_index()
    means = counts.groupby(keys + ["hour"])["n"].mean()
    return branches, means, df


CATALOG = [(s - 6, 8, "full_time") for s in range(6, 13)] + [(s - 6, 4, "part_time") for s in range(6, 17)]


def _objective(demand_by_hour, capacity=10, cost_full=150.0, cost_part=90.0, basis="shift"):
    required = [max(1, math.ceil(demand_by_hour.get(h, 0.0) / capacity)) for h in HOURS]
    arcs = [(f, n, (cost_full if k == "full_time" else cost_part) * (n if basis == "hour" else 1)) for f, n, k in CATALOG]
    return min_cost_cover(required, arcs)[1]


def test_plan_objectives(spark):
    folder, raw = _tables()
    branches, means, _ = _demand(raw)
    plan = staffing.staffing_plan(spark, folder).toPandas()
    got = plan.groupby("branch")["objective"].first().to_dict()
    assert sorted(got) == branches
    for b in branches:
        per_hour = means.loc[b].to_dict() if b in means.index.get_level_values(0) else {}
        assert got[b] == pytest.approx(_objective(per_hour))
    # Every plan covers the requirement.
    assert (plan.groupby("branch").size() == 18).all()


def test_both_cost_bases(spark):
    folder, raw = _tables()
    branches, means, _ = _demand(raw)
    got = {(r.branch, r.cost_basis): r.objective for r in staffing.optimize_shifts(spark, folder).collect()}
    for b in branches[:20]:
        per_hour = means.loc[b].to_dict() if b in means.index.get_level_values(0) else {}
        assert got[(b, "shift")] == pytest.approx(_objective(per_hour))
        assert got[(b, "hour")] == pytest.approx(_objective(per_hour, basis="hour"))


def test_weekday_plan(spark):
    folder, raw = _tables()
    _, means, _ = _demand(raw, by_weekday=True)
    got = staffing.weekday_staffing_plan(spark, folder).toPandas().groupby(["branch", "weekday"])["objective"].first()
    for (b, w), obj in list(got.items())[:40]:
        per_hour = means.loc[(b, w)].to_dict() if (b, w) in means.index.droplevel(2) else {}
        assert obj == pytest.approx(_objective(per_hour))


def test_request_scenarios(spark):
    folder, raw = _tables()
    _, means, _ = _demand(raw)
    rows = staffing.staffing_request_scenarios(spark, folder).toPandas()
    assert len(rows) > 0
    for r in rows.sample(n=min(60, len(rows)), random_state=1).itertuples():
        per_hour = means.loc[r.branch].to_dict() if r.branch in means.index.get_level_values(0) else {}
        assert r.min_cost == pytest.approx(_objective(per_hour, r.capacity, r.cost_full, r.cost_part))


def test_any_number_of_capacities_and_shifts_equals_the_direct_solution(spark):
    hours = range(6, 20)
    demand = {"A": [float(7 * h % 90) for h in hours], "B": [0.0] * 13 + [2500.5], "C": [0.0] * 14}
    grid = spark.createDataFrame([(b, h, d) for b, ds in demand.items() for h, d in zip(hours, ds)], "branch string, hour int, demand double")
    # Many shifts share the same hours; only 18 shapes differ.
    shapes = [("full_time", s, 8) for s in range(6, 13)] + [("part_time", s, 4) for s in range(6, 17)]
    catalog = spark.createDataFrame([(f"S{n:05}", *shapes[n % 18]) for n in range(10_800)], "shift_id string, kind string, start_hour int, length_hours int")
    forms = [(c, "150", str(60 + c % 50), str(c)) for c in [*range(1, 3000, 7), 2_000_000_000]]
    requests = spark.createDataFrame(forms, "request_id long, t_cost_full string, t_cost_part string, t_capacity string")
    found = {(r.request_id, r.branch): r.min_cost for r in staffing.scenario_costs(requests, grid, catalog).collect()}
    assert len(found) == 3 * len(forms)
    for capacity in (1, 8, 50, 99, 1002, 2997, 2_000_000_000):
        if (capacity, "A") in found:
            for branch, needs in demand.items():
                required = [max(1, math.ceil(d / capacity)) for d in needs]
                arcs = [(s - 6, n, 150.0 if k == "full_time" else 60.0 + capacity % 50) for k, s, n in shapes]
                assert found[capacity, branch] == pytest.approx(operators.min_cost_cover(required, arcs)[1])
    plan = operators.optimize_shifts(operators.required_staff(grid), catalog).collect()
    assert len(plan) == 3 * 10_800
    for branch in demand:
        own = [r for r in plan if r.branch == branch]
        assert sum(r.headcount * (150 if r.kind == "full_time" else 90) for r in own) == own[0].objective
