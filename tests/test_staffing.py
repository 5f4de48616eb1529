"""Exact shift planning: worked cases, exhaustive search and the cost frontier."""

from __future__ import annotations

import itertools
import random

import pytest

from visitflow.operators import staffing

FULL = [(s, 8, "full_time") for s in range(7)]
PART = [(s, 4, "part_time") for s in range(11)]
SHIFTS = FULL + PART


def _costs(cost_full, cost_part, basis="shift"):
    return [(s, n, (cost_full if k == "full_time" else cost_part) * (n if basis == "hour" else 1)) for s, n, k in SHIFTS]


@pytest.mark.parametrize(
    "required,basis,objective",
    [
        ([1] * 14, "shift", 300),
        ([3] * 14, "shift", 900),
        ([2] * 4 + [1] * 10, "shift", 390),
        ([1] * 6 + [4] + [1] * 7, "shift", 480),
        ([1] * 14, "hour", 1440),
    ],
)
def test_worked_objectives(required, basis, objective):
    counts, obj = staffing.min_cost_cover(required, _costs(150, 90, basis))
    assert obj == objective
    cover = [0] * 14
    for (s, n, _), c in zip(SHIFTS, counts):
        for h in range(s, s + n):
            cover[h] += c
    assert all(c >= r for c, r in zip(cover, required))


def _brute(required, shifts, limit):
    hours = len(required)
    best = None
    for counts in itertools.product(range(limit + 1), repeat=len(shifts)):
        cover = [0] * hours
        for (s, n, _), c in zip(shifts, counts):
            for h in range(s, s + n):
                cover[h] += c
        if all(c >= r for c, r in zip(cover, required)):
            cost = sum(c * k for (_, _, k), c in zip(shifts, counts))
            best = cost if best is None else min(best, cost)
    return best


def test_matches_exhaustive_search():
    rng = random.Random(7)
    for _ in range(40):
        hours = 6
        shifts = [(s, 3, rng.randint(1, 9)) for s in range(4)] + [(s, 2, rng.randint(1, 6)) for s in range(5)]
        required = [rng.randint(0, 2) for _ in range(hours)]
        _, obj = staffing.min_cost_cover(required, shifts)
        assert obj == _brute(required, shifts, 2)


def test_frontier_answers_every_cost():
    rng = random.Random(3)
    for _ in range(60):
        required = [rng.randint(1, 4) for _ in range(14)]
        corners = staffing.cost_frontier(required, SHIFTS)
        cf, cp = rng.uniform(0, 300), rng.uniform(0, 300)
        _, direct = staffing.min_cost_cover(required, _costs(cf, cp))
        assert min(cf * f + cp * p for f, p in corners) == pytest.approx(direct)


def test_rejects_bad_parameters():
    with pytest.raises(ValueError):
        staffing.check_parameters(150, 90, 0)
    with pytest.raises(ValueError):
        staffing.check_parameters(-1, 90, 10)


def test_plan_job(spark):
    required = spark.createDataFrame(
        [("A", h, 1) for h in range(6, 20)] + [("B", h, 3) for h in range(6, 20)], "branch string, hour int, required int"
    )
    catalog = spark.createDataFrame(
        [(f"FT_{s}", "full_time", s, 8) for s in range(6, 13)] + [(f"PT_{s}", "part_time", s, 4) for s in range(6, 17)],
        "shift_id string, kind string, start_hour int, length_hours int",
    )
    plan = staffing.optimize_shifts(required, catalog).collect()
    objectives = {r.branch: r.objective for r in plan}
    assert objectives == {"A": 300.0, "B": 900.0}
    assert len(plan) == 36
    hourly = staffing.optimize_shifts(required, catalog, cost_basis="hour").collect()
    assert {r.branch: r.objective for r in hourly}["A"] == 1440.0
    coverage = staffing.shift_coverage(required.select("branch", "hour").filter("branch = 'A'"), catalog)
    assert coverage.count() == 7 * 8 + 11 * 4


def test_request_parsing(spark):
    from visitflow.plans.staffing import parse_requests

    # Made-up form submissions.
    forms = [
        (1, None, None, None),
        (2, " 160 ", "1e2", "+12"),
        (3, "150,5", "90", "10"),
        (4, "abc", "90", "10"),
        (5, "150", "-1", "10"),
        (6, "150", "90", "0"),
        (7, "150", "90", "10.5"),
        (8, "", "90", "10"),
        (9, "0", "0.5", "3"),
        (10, "1e400", "90", "10"),
    ]
    df = spark.createDataFrame(forms, "request_id bigint, t_cost_full string, t_cost_part string, t_capacity string")
    got = {r.request_id: (r.cost_full, r.cost_part, r.capacity) for r in parse_requests(df).collect()}
    assert got == {1: (150.0, 90.0, 10), 2: (160.0, 100.0, 12), 9: (0.0, 0.5, 3)}
