"""Staff hierarchy: direct managers, pay under each manager and reporting chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.relational import ancestors, with_parent
from tableworks.sources.files import read_table


def with_manager(staff: DataFrame) -> DataFrame:
    """Each staff member with their direct manager's id and name."""
    return with_parent(staff, "emp_id", "manager_id", "emp_name", "manager_name").select(
        "emp_id", "emp_name", "manager_id", "manager_name"
    )


def avg_salary_under_manager(staff: DataFrame) -> DataFrame:
    """Mean non-null salary of each manager's direct reports, with the manager's name.

    Aggregated per manager first (map-side combine), then joined to the manager row.
    """
    per_manager = (
        staff.filter(F.col("manager_id").isNotNull())
        .groupBy("manager_id")
        .agg(F.avg("salary").alias("avg_salary"))
    )
    managers = staff.select(F.col("emp_id").alias("manager_id"), F.col("emp_name").alias("manager_name"))
    return per_manager.join(managers, "manager_id").select("manager_id", "manager_name", "avg_salary")


def reporting_chain(spark: SparkSession, staff: DataFrame) -> DataFrame:
    """Every (emp_id, ancestor_id) reached through manager links, with the smallest depth."""
    pairs = ancestors(spark, staff, "emp_id", "manager_id")
    return pairs.select(
        F.col("node").alias("emp_id"),
        F.col("ancestor").alias("ancestor_id"),
        F.col("depth").cast("int").alias("depth"),
    )


def with_manager_report(spark: SparkSession, root: str) -> DataFrame:
    return with_manager(read_table(spark, root, "staff"))


def avg_salary_report(spark: SparkSession, root: str) -> DataFrame:
    return avg_salary_under_manager(read_table(spark, root, "staff"))


def reporting_chain_report(spark: SparkSession, root: str) -> DataFrame:
    return reporting_chain(spark, read_table(spark, root, "staff"))


WITH_MANAGER_SQL = """
SELECT e.emp_id, e.emp_name, m.emp_id AS manager_id, m.emp_name AS manager_name
FROM staff e JOIN staff m ON e.manager_id = m.emp_id"""

AVG_SALARY_UNDER_MANAGER_SQL = """
SELECT m.emp_id AS manager_id, m.emp_name AS manager_name, avg(e.salary) AS avg_salary
FROM staff e JOIN staff m ON e.manager_id = m.emp_id
GROUP BY m.emp_id, m.emp_name"""

REPORTING_CHAIN_SQL = """
WITH RECURSIVE links AS (
  SELECT e.emp_id AS node, e.manager_id AS parent
  FROM staff e WHERE e.manager_id IN (SELECT emp_id FROM staff)),
walk(node, ancestor, depth) AS (
  SELECT node, parent, 1 FROM links
  UNION
  SELECT w.node, l.parent, w.depth + 1
  FROM walk w JOIN links l ON w.ancestor = l.node
  WHERE w.depth < (SELECT count(*) FROM staff))
SELECT node AS emp_id, ancestor AS ancestor_id, CAST(min(depth) AS INTEGER) AS depth
FROM walk GROUP BY node, ancestor"""
