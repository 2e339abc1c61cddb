"""Relational operators: the employee/department join, its checks, and means per key.

Employees ``(emp_id, name, dno, address)`` and departments ``(name, dno)``
are joined on ``dno``.  Departments are a small dimension table, so the
join broadcasts them whenever Catalyst's size estimate allows; otherwise
the employee side is salted on hot department numbers (one department can
hold a large share of all staff).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import skew_safe_join


def inner_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               select: list[Column]) -> DataFrame:
    """Many-to-many inner equi-join followed by a projection; null keys never match."""
    return skew_safe_join(left, right, [left_key], [right_key]).select(*select)


def employee_department_pairs(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """``(dno, ename, dname)`` for every employee row and department row with equal dno."""
    emp = employees.select(F.col("dno").alias("dno"), F.col("name").alias("ename"))
    dept = departments.select(F.col("dno").alias("__dno"), F.col("name").alias("dname"))
    return inner_join(emp, dept, "dno", "__dno", [F.col("dno"), F.col("ename"), F.col("dname")])


def department_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct employees per listed department; 0 for departments nobody belongs to."""
    counts = (employees.where(F.col("dno").isNotNull()).select("dno", "emp_id").distinct()
              .groupBy("dno").agg(F.count(F.lit(1)).alias("headcount")))
    depts = departments.select("dno").distinct()
    return (depts.join(counts, "dno", "left")
            .select("dno", F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount")))


def employees_without_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct employees whose dno is null or matches no department."""
    emp = employees.select("emp_id", "dno").distinct()
    depts = departments.select("dno").distinct()
    missing = emp.join(depts, "dno", "left_anti")
    return missing.select("emp_id", "dno")


def duplicate_department_numbers(departments: DataFrame) -> DataFrame:
    """Department numbers on two or more rows, with row count and distinct exact names."""
    return (departments.groupBy("dno")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("name").alias("names"))
            .where(F.col("row_count") > 1))


def group_mean(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Sum of non-null values over their count, per key (NaN propagates)."""
    return df.groupBy(key).agg(F.avg(value).alias("mean"))
