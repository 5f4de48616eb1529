"""Staff planning: the cheapest whole shift headcounts covering each branch's needs.

For one branch the problem is

    minimize    sum_s cost[s] * x[s]          x[s] whole, >= 0
    subject to  sum_{s covers h} x[s] >= required[h]     for every opening hour h

Each shift covers consecutive hours, so the constraint matrix has the consecutive-ones
property: subtracting each hour's row from the next turns the problem into a minimum-cost
flow on the hour boundaries (Veinott and Wagner, "Optimal capacity scheduling",
Operations Research, 1962). Shifts are arcs from their first hour to the hour after
their last, free backward arcs carry overstaffing, and node h supplies
``required[h] - required[h-1]``. Flow solutions are integral, so a successive
shortest-path run gives the exact whole-number optimum.

Every branch is independent: the plan is one ``groupBy(branch).applyInPandas`` over
at most 24 hour rows per branch, so work spreads over the cluster by branch and no
branch's visits ever reach Python.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.demand import CLOSE_HOUR, OPEN_HOUR

DEFAULT_COST_FULL = 150.0
DEFAULT_COST_PART = 90.0
DEFAULT_CAPACITY = 10
FULL_TIME = "full_time"
PART_TIME = "part_time"

_INF = float("inf")


def check_parameters(cost_full: float, cost_part: float, capacity: int | None = None) -> None:
    """Reject a capacity <= 0 and negative costs."""
    if capacity is not None and capacity <= 0:
        raise ValueError(f"capacity must be positive, got {capacity}")
    if cost_full < 0 or cost_part < 0:
        raise ValueError(f"costs must not be negative, got {cost_full} and {cost_part}")


def min_cost_cover(required: Sequence[int], shifts: Sequence[tuple[int, int, float]]):
    """Exact cheapest cover of ``required`` staff per consecutive hour.

    ``shifts`` are ``(first_index, length, cost)`` with costs >= 0; a shift covers hour
    indexes first .. first + length - 1. Returns ``(headcounts, objective)``, or ``None``
    when some required hour is covered by no shift. Ties resolve the same way every time.

    Successive shortest paths from a super source (feeding every node with supply) to a
    super sink, each found by Dijkstra on reduced costs; node potentials keep reduced
    costs non-negative after every augmentation.
    """
    hours = len(required)
    source, sink = hours + 1, hours + 2
    nodes = hours + 3
    head: list[int] = []
    cost: list[float] = []
    cap: list[float] = []
    out: list[list[int]] = [[] for _ in range(nodes)]

    def add_arc(u: int, v: int, c: float, capacity: float = _INF) -> int:
        idx = len(head)
        head.extend([v, u])
        cost.extend([c, -c])
        cap.extend([capacity, 0.0])
        out[u].append(idx)
        out[v].append(idx + 1)
        return idx

    shift_arcs = []
    for first, length, c in shifts:
        if first < 0 or length <= 0 or first + length > hours:
            raise ValueError(f"shift ({first}, {length}) does not fit {hours} hours")
        if c < 0:
            raise ValueError("shift costs must not be negative")
        shift_arcs.append(add_arc(first, first + length, float(c)))
    for h in range(hours):
        add_arc(h + 1, h, 0.0)

    supply = [0] * (hours + 1)
    prev = 0
    for h in range(hours):
        r = max(0, int(required[h]))
        supply[h] += r - prev
        prev = r
    supply[hours] -= prev
    total = 0
    for u, b in enumerate(supply):
        if b > 0:
            add_arc(source, u, 0.0, float(b))
            total += b
        elif b < 0:
            add_arc(u, sink, 0.0, float(-b))

    potential = [0.0] * nodes
    sent = 0
    while sent < total:
        dist = [_INF] * nodes
        via = [-1] * nodes
        dist[source] = 0.0
        heap = [(0.0, source)]
        while heap:
            d, u = heapq.heappop(heap)
            if d > dist[u]:
                continue
            for a in out[u]:
                if cap[a] > 0:
                    v = head[a]
                    nd = d + max(0.0, cost[a] + potential[u] - potential[v])
                    if nd < dist[v] - 1e-12:
                        dist[v] = nd
                        via[v] = a
                        heapq.heappush(heap, (nd, v))
        if dist[sink] == _INF:
            return None
        for v in range(nodes):
            if dist[v] < _INF:
                potential[v] += dist[v]
        amount = _INF
        v = sink
        while v != source:
            a = via[v]
            amount = min(amount, cap[a])
            v = head[a ^ 1]
        v = sink
        while v != source:
            a = via[v]
            cap[a] -= amount
            cap[a ^ 1] += amount
            v = head[a ^ 1]
        sent += amount

    counts = [int(round(cap[a + 1])) for a in shift_arcs]
    objective = float(sum(n * float(c) for n, (_, _, c) in zip(counts, shifts)))
    return counts, objective


def cost_frontier(required: Sequence[int], shifts: Sequence[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Corner points ``(full_time_count, part_time_count)`` of all covers of ``required``.

    For any costs >= 0, the least total ``cost_full * F + cost_part * P`` is reached at
    one of these points, so they answer every cost scenario of a branch at once. Found by
    the dichotomic search for the lower-left convex hull, each step an exact integer-weight
    cover. ``shifts`` are ``(first_index, length, kind)``.
    """
    big = sum(int(r) for r in required) + 1

    def solve(w_full: int, w_part: int):
        res = min_cost_cover(required, [(f, n, w_full if k == FULL_TIME else w_part) for f, n, k in shifts])
        if res is None:
            return None
        counts, _ = res
        full = sum(c for c, (_, _, k) in zip(counts, shifts) if k == FULL_TIME)
        part = sum(c for c, (_, _, k) in zip(counts, shifts) if k != FULL_TIME)
        return full, part

    a = solve(big, 1)  # fewest full-time, then fewest part-time
    b = solve(1, big)  # fewest part-time, then fewest full-time
    if a is None:
        return []
    points = {a, b}
    stack = [(a, b)] if a != b else []
    while stack:
        p, q = stack.pop()
        w_full, w_part = p[1] - q[1], q[0] - p[0]
        if w_full <= 0 or w_part <= 0:
            continue
        c = solve(w_full, w_part)
        if c is not None and w_full * c[0] + w_part * c[1] < w_full * p[0] + w_part * p[1]:
            points.add(c)
            stack += [(p, c), (c, q)]
    return sorted(points)


def usable_shifts(catalog: DataFrame, first: int = OPEN_HOUR, last: int = CLOSE_HOUR) -> DataFrame:
    """Catalogue shifts lying wholly inside the opening hours, with the hours they cover."""
    end = F.col("start_hour") + F.col("length_hours") - 1
    return catalog.filter((F.col("start_hour") >= first) & (end <= last) & (F.col("length_hours") > 0)).select(
        "shift_id", "kind", F.col("start_hour").cast("int"), F.col("length_hours").cast("int"),
        F.sequence(F.col("start_hour").cast("int"), end.cast("int")).alias("hours"),
    )


def shift_shapes(catalog: DataFrame, first: int = OPEN_HOUR, last: int = CLOSE_HOUR) -> list[tuple[str, int, int]]:
    """The distinct ``(kind, start_hour, length_hours)`` of usable shifts.

    Shifts of one shape are interchangeable, and there are few shapes however long the
    catalogue is: at most one for each kind, start and length within the opening hours.
    """
    shapes = usable_shifts(catalog, first, last).select("kind", "start_hour", "length_hours").distinct()
    return sorted((r.kind, r.start_hour, r.length_hours) for r in shapes.collect())


def shift_coverage(branch_hours: DataFrame, catalog: DataFrame, first: int = OPEN_HOUR, last: int = CLOSE_HOUR) -> DataFrame:
    """``(branch, hour, shift_id, kind)`` for every branch-hour and every shift covering it.

    An equi-join on ``hour`` against the exploded catalogue.
    """
    covered = usable_shifts(catalog, first, last).select("shift_id", "kind", F.explode("hours").alias("hour"))
    return branch_hours.select("branch", "hour").join(covered, "hour").select(
        "branch", F.col("hour").cast("int"), "shift_id", "kind"
    )


def required_staff(demand: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Staff needed per branch-hour: ``max(1, ceil(demand / capacity))``."""
    if capacity is None or capacity <= 0:
        raise ValueError(f"capacity must be positive, got {capacity}")
    return demand.withColumn(
        "required", F.greatest(F.lit(1), F.ceil(F.col("demand") / F.lit(float(capacity)))).cast("int")
    )


def optimize_shifts(
    required: DataFrame,
    catalog: DataFrame,
    cost_full: float = DEFAULT_COST_FULL,
    cost_part: float = DEFAULT_COST_PART,
    cost_basis: str = "shift",
    first: int = OPEN_HOUR,
    last: int = CLOSE_HOUR,
    keys: Sequence[str] = ("branch",),
) -> DataFrame:
    """Per branch, an optimal plan: ``branch, shift_id, kind, headcount, objective``.

    ``required`` has ``branch, hour, required`` for the hours first..last. ``keys`` are
    the (string) columns that identify one plan, ``branch`` by default. With
    ``cost_basis="shift"`` each shift is charged its kind's rate once; with ``"hour"`` the
    rate is charged per hour of the shift. Zero headcounts are returned too. Of several shifts
    with the same hours and kind, the first by name gets the staff.
    """
    check_parameters(cost_full, cost_part)
    if cost_basis not in ("shift", "hour"):
        raise ValueError(f"cost_basis must be 'shift' or 'hour', got {cost_basis!r}")
    shapes = shift_shapes(catalog, first, last)
    n_hours = last - first + 1

    def rate(kind: str, length: int) -> float:
        base = cost_full if kind == FULL_TIME else cost_part
        return base * length if cost_basis == "hour" else base

    arcs = [(start - first, length, rate(kind, length)) for kind, start, length in shapes]

    def plan(pdf: pd.DataFrame) -> pd.DataFrame:
        need = [0] * n_hours
        for h, r in zip(pdf["hour"], pdf["required"]):
            if first <= h <= last and r is not None and r == r:
                need[int(h) - first] = int(r)
        res = min_cost_cover(need, arcs)
        counts, objective = res if res is not None else ([None] * len(arcs), None)
        out = {k: [pdf[k].iloc[0]] * len(shapes) for k in keys}
        return pd.DataFrame(
            {
                **out,
                "kind": [s[0] for s in shapes],
                "start_hour": [s[1] for s in shapes],
                "length_hours": [s[2] for s in shapes],
                "headcount": pd.array(counts, dtype="Int64"),
                "objective": pd.array([objective] * len(shapes), dtype="Float64"),
            }
        )

    key_schema = ", ".join(f"{k} string" for k in keys)
    schema = f"{key_schema}, kind string, start_hour int, length_hours int, headcount bigint, objective double"
    plans = required.select(*keys, "hour", "required").groupBy(*keys).applyInPandas(plan, schema)
    shape = ["kind", "start_hour", "length_hours"]
    order = Window.partitionBy(*shape).orderBy("shift_id")
    shifts = usable_shifts(catalog, first, last).select("shift_id", *shape, F.row_number().over(order).alias("turn"))
    staff = F.when((F.col("turn") == 1) | F.col("headcount").isNull(), F.col("headcount")).otherwise(0)
    return plans.join(shifts, shape).select(*keys, "shift_id", "kind", staff.cast("bigint").alias("headcount"), "objective")


def requirement_frontiers(
    requirements: DataFrame,
    catalog: DataFrame,
    first: int = OPEN_HOUR,
    last: int = CLOSE_HOUR,
) -> DataFrame:
    """The cost frontier (see :func:`cost_frontier`) of every distinct requirement.

    ``requirements`` has ``required``, the staff needed in each hour first..last as an array.
    Adds ``frontier array<struct<full:bigint, part:bigint>>``; each requirement is solved once.
    """
    arcs = [(start - first, length, kind) for kind, start, length in shift_shapes(catalog, first, last)]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"full": int(f), "part": int(p)} for f, p in cost_frontier(list(map(int, r)), arcs)] for r in batch["required"]]
            yield pd.DataFrame({"required": batch["required"], "frontier": found})

    schema = "required array<int>, frontier array<struct<full:bigint,part:bigint>>"
    return requirements.select("required").distinct().mapInPandas(solve, schema)


def hourly_roster(plan: DataFrame, coverage: DataFrame, required: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Per branch-hour: full- and part-time staff on duty under ``plan`` and their capacity.

    ``coverage`` is :func:`shift_coverage`; ``required`` has ``branch, hour, demand,
    required``.
    """
    on_duty = coverage.join(plan.select("branch", "shift_id", "headcount"), ["branch", "shift_id"])
    staff = on_duty.groupBy("branch", "hour").agg(
        F.sum(F.when(F.col("kind") == FULL_TIME, F.col("headcount")).otherwise(0)).cast("long").alias("full_time_staff"),
        F.sum(F.when(F.col("kind") != FULL_TIME, F.col("headcount")).otherwise(0)).cast("long").alias("part_time_staff"),
    )
    out = required.select("branch", "hour", "demand", "required").join(staff, ["branch", "hour"], "left")
    ft = F.coalesce(F.col("full_time_staff"), F.lit(0)).cast("long")
    pt = F.coalesce(F.col("part_time_staff"), F.lit(0)).cast("long")
    return out.select(
        "branch", "hour", "demand", "required",
        ft.alias("full_time_staff"), pt.alias("part_time_staff"),
        ((ft + pt) * F.lit(int(capacity))).cast("long").alias("staff_capacity"),
    )


def hourly_cost(roster: DataFrame, cost_full: float = DEFAULT_COST_FULL, cost_part: float = DEFAULT_COST_PART) -> DataFrame:
    """Per branch-hour: each person on duty charged the hourly rate of their kind."""
    check_parameters(cost_full, cost_part)
    ft = F.col("full_time_staff") * F.lit(float(cost_full))
    pt = F.col("part_time_staff") * F.lit(float(cost_part))
    return roster.select(
        "branch", "hour",
        ft.cast("double").alias("full_time_cost"),
        pt.cast("double").alias("part_time_cost"),
        (ft + pt).cast("double").alias("total_cost"),
    )
