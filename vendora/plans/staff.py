"""Reports over the sales staff hierarchy (employees.reports_to) and the orders they handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vendora.operators.hierarchy import chain_levels, chain_paths, descendant_totals, direct_counts
from vendora.plans.orders import employee_order_net


def employee_hierarchy_levels(employees: DataFrame) -> DataFrame:
    """Each employee's depth below the head reached, or NULLs and reachable=false for a
    chain that names an unknown manager or loops."""
    return chain_levels(employees.select("employee_id", "reports_to"), "employee_id", "reports_to")


def employee_hierarchy_paths(employees: DataFrame) -> DataFrame:
    """Each reachable employee's managers in order, their own first and the head last."""
    return chain_paths(employees, "employee_id", "reports_to").withColumnRenamed("path", "manager_path")


def employee_subordinate_counts(employees: DataFrame) -> DataFrame:
    """Direct reports and everyone below each employee (members of a loop count for each other)."""
    links = employees.select("employee_id", "reports_to")
    below = descendant_totals(links, "employee_id", "reports_to", {"total_reports": F.lit(1)})
    return (direct_counts(links, "employee_id", "reports_to").join(below, "employee_id")
            .select("employee_id", F.col("direct").alias("direct_reports"),
                    F.col("total_reports").cast("bigint").alias("total_reports")))


def manager_rollup_revenue(employees: DataFrame, shop_orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Net order value of each employee's own orders, and of their own plus everyone's below them."""
    own = employee_order_net(shop_orders, order_details).select("employee_id", "net_revenue")
    staff = (employees.select("employee_id", "reports_to").join(own, "employee_id", "left")
             .select("employee_id", "reports_to", F.coalesce("net_revenue", F.lit(0.0)).alias("own_revenue")))
    below = descendant_totals(staff, "employee_id", "reports_to", {"below_revenue": "own_revenue"})
    return (staff.join(below, "employee_id")
            .select("employee_id", "own_revenue",
                    (F.col("own_revenue") + F.col("below_revenue")).alias("team_revenue")))
