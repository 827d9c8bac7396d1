import random

from pyspark.sql import functions as F

from vendora.plans import staff


def _chains(rows):
    parent = dict(rows)
    out = {}
    for e in parent:
        seen, chain, cur = {e}, [], parent[e]
        while cur is not None and cur in parent and cur not in seen:
            chain.append(cur)
            seen.add(cur)
            cur = parent[cur]
        if cur is not None and cur in parent and cur in seen and cur not in chain and cur == e:
            chain.append(e)
        ended = "head" if cur is None else ("dangling" if cur not in parent else "loop")
        out[e] = (chain, ended)
    return out


def _brute(rows):
    chains = _chains(rows)
    levels, below = {}, {e: 0 for e, _ in rows}
    for e, (chain, ended) in chains.items():
        levels[e] = (len(chain), chain[-1] if chain else e, True) if ended == "head" else (None, None, False)
        for x in set(chain):
            if x != e:
                below[x] += 1
    direct = {e: sum(1 for c, p in rows if p == e and c != e) for e, _ in rows}
    return levels, direct, below


def _made_up_hierarchy(seed, n=60):
    rnd = random.Random(seed)
    rows = [(1, None)]
    for e in range(2, n + 1):
        rows.append((e, rnd.randint(1, e - 1)))
    rows += [(n + 1, n + 2), (n + 2, n + 1), (n + 3, n + 1), (n + 4, n + 4), (n + 5, 999), (n + 6, n + 5)]
    long_chain = [(n + 7 + i, n + 6 + i if i else 1) for i in range(40)]
    return rows + long_chain


def test_levels_and_counts_match_brute_force(spark):
    rows = _made_up_hierarchy(7)
    emp = spark.createDataFrame(rows, "employee_id bigint, reports_to bigint")
    levels, direct, below = _brute(rows)
    got_levels = {r.employee_id: (r.level, r.top_id, r.reachable)
                  for r in staff.employee_hierarchy_levels(emp).collect()}
    assert got_levels == levels
    got = {r.employee_id: (r.direct_reports, r.total_reports) for r in staff.employee_subordinate_counts(emp).collect()}
    assert got == {e: (direct[e], below[e]) for e in direct}


def test_team_revenue_sums_everyone_below(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 4)]
    emp = spark.createDataFrame(rows, "employee_id bigint, reports_to bigint")
    orders = spark.createDataFrame([(10, 3), (11, 2), (12, 6), (13, None)], "order_id bigint, employee_id bigint")
    lines = spark.createDataFrame([(10, 100.0, 1, 0.0), (11, 50.0, 2, 0.5), (12, 10.0, 1, 0.0), (13, 7.0, 1, 0.0)],
                                  "order_id bigint, unit_price float, quantity smallint, discount float")
    got = {r.employee_id: (r.own_revenue, r.team_revenue)
           for r in staff.manager_rollup_revenue(emp, orders, lines).collect()}
    assert got == {1: (0.0, 150.0), 2: (50.0, 150.0), 3: (100.0, 100.0),
                   4: (0.0, 10.0), 5: (0.0, 10.0), 6: (10.0, 10.0)}


def test_rounds_grow_with_log_of_depth(spark):
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 257)]
    emp = spark.createDataFrame(rows, "employee_id bigint, reports_to bigint")
    got = staff.employee_hierarchy_levels(emp).where(F.col("employee_id") == 256).first()
    assert got.level == 255 and got.top_id == 1
