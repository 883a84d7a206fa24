"""Staff and department queries: joins, the staff report and table maintenance."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import relational as rel
from cardwise.operators import tables
from cardwise.plans.tables import load
from cardwise.session import scratch_database

EMPLOYEE_COLS = ["employee_id", "first_name", "last_name"]


def _staff(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "employees"), load(spark, data_dir, "departments")


def department_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees who manage a department, with the department's name."""
    e, d = _staff(spark, data_dir)
    return rel.join_inner(e, d, "employee_id", "manager_id").select(
        *[e[c] for c in EMPLOYEE_COLS], d["department_name"])


DEPARTMENT_MANAGERS_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, d.department_name
FROM employees e JOIN departments d ON e.employee_id = d.manager_id
"""


def employees_left_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee, with the department they manage if any."""
    e, d = _staff(spark, data_dir)
    return rel.join_left(e, d, "employee_id", "manager_id").select(
        *[e[c] for c in EMPLOYEE_COLS], d["department_name"])


EMPLOYEES_LEFT_DEPARTMENTS_SQL = DEPARTMENT_MANAGERS_SQL.replace("JOIN", "LEFT JOIN")


def departments_right_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department, with its manager if the manager exists."""
    e, d = _staff(spark, data_dir)
    return rel.join_right(e, d, "employee_id", "manager_id").select(
        *[e[c] for c in EMPLOYEE_COLS], d["department_name"])


DEPARTMENTS_RIGHT_EMPLOYEES_SQL = DEPARTMENT_MANAGERS_SQL.replace("JOIN", "RIGHT JOIN")


def employees_departments_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the full outer join of employees and managed departments."""
    e, d = _staff(spark, data_dir)
    return rel.join_full(e, d, "employee_id", "manager_id",
                         [*[e[c] for c in EMPLOYEE_COLS], d["department_name"]], distinct=True)


EMPLOYEES_DEPARTMENTS_FULL_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, d.department_name
FROM employees e LEFT JOIN departments d ON e.employee_id = d.manager_id
UNION
SELECT e.employee_id, e.first_name, e.last_name, d.department_name
FROM employees e RIGHT JOIN departments d ON e.employee_id = d.manager_id
"""


def employee_department_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee paired with every department.

    The department list is a small fixed table, so it is broadcast and the
    product is formed where the employees are, with no shuffle.
    """
    e, d = _staff(spark, data_dir)
    return rel.join_cross(e.select("employee_id", "first_name"),
                          F.broadcast(d.select("department_name")))


EMPLOYEE_DEPARTMENT_CROSS_SQL = """
SELECT e.employee_id, e.first_name, d.department_name FROM employees e CROSS JOIN departments d
"""


def department_peer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered pairs of distinct employees in the same department."""
    e = load(spark, data_dir, "employees")
    pairs = rel.peer_pairs(e, "department", "employee_id", carry=["first_name"], salt=4)
    return pairs.select(F.col("employee_id1").alias("employee1"),
                        F.col("first_name1").alias("employee1_name"),
                        F.col("employee_id2").alias("employee2"),
                        F.col("first_name2").alias("employee2_name"))


DEPARTMENT_PEER_PAIRS_SQL = """
SELECT a.employee_id AS employee1, a.first_name AS employee1_name,
       b.employee_id AS employee2, b.first_name AS employee2_name
FROM employees a JOIN employees b
  ON a.department = b.department AND a.employee_id <> b.employee_id
"""


def employee_department_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managing employee, their department, and the manager's name looked up again."""
    e, d = _staff(spark, data_dir)
    m = e.select(F.col("employee_id").alias("_mid"),
                 F.col("first_name").alias("manager_first_name"),
                 F.col("last_name").alias("manager_last_name"))
    chained = rel.join_chain(e, (d, e["employee_id"] == d["manager_id"], "inner"),
                             (m, d["manager_id"] == m["_mid"], "inner"))
    return chained.select(*[e[c] for c in EMPLOYEE_COLS], d["department_name"],
                          "manager_first_name", "manager_last_name")


EMPLOYEE_DEPARTMENT_MANAGER_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, d.department_name,
       m.first_name AS manager_first_name, m.last_name AS manager_last_name
FROM employees e JOIN departments d ON e.employee_id = d.manager_id
JOIN employees m ON d.manager_id = m.employee_id
"""


def employee_staff_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The IT staff ranked by salary, with the head count and department count.

    IT is the largest department, so the rank is computed by value ranges in
    parallel rather than in one ordered task; the two table-wide counts are
    scalar subqueries.
    """
    e = load(spark, data_dir, "employees")
    head_count = e.agg(F.count(F.lit(1))).scalar()
    departments = e.agg(F.count_distinct("department")).scalar()
    it = e.filter(F.col("department") == "IT").select(
        "employee_id", "first_name", "last_name", "salary")
    ranked = rel.rank_by(it, "salary", descending=True, out="salary_rank")
    return ranked.select("employee_id", "first_name", "last_name", "salary", "salary_rank",
                         head_count.alias("head_count"), departments.alias("departments"))


EMPLOYEE_STAFF_QUERIES_SQL = """
SELECT employee_id, first_name, last_name, salary,
       rank() OVER (ORDER BY salary DESC NULLS LAST) AS salary_rank,
       (SELECT count(*) FROM employees) AS head_count,
       (SELECT count(DISTINCT department) FROM employees) AS departments
FROM employees WHERE department = 'IT'
"""


def _stored_staff(spark: SparkSession, data_dir: str, purpose: str, **kwargs) -> str:
    e = load(spark, data_dir, "employees")
    name = f"{scratch_database(spark, purpose)}.employees"
    tables.create_table(spark, name, e.schema, fmt="orc", **kwargs)
    tables.insert_rows(e, name)
    return name


def employee_table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff script's updates and deletes applied in order."""
    name = _stored_staff(spark, data_dir, "staff", key=["employee_id"])
    salary = F.col("salary")
    tables.update_where(spark, name, {"salary": F.round(salary * F.lit(1.10), 2)},
                        F.col("department") == "IT")
    tables.update_where(spark, name, {"salary": F.lit(75000.00)}, F.col("employee_id") == 3)
    tables.delete_where(spark, name, F.col("employee_id") == 5)
    tables.delete_where(spark, name, salary < F.lit(40000.00))
    return spark.table(name)


EMPLOYEE_TABLE_MAINTENANCE_SQL = """
WITH s1 AS (SELECT employee_id, first_name, last_name, department,
                   CASE WHEN department = 'IT' THEN CAST(round(salary * 1.10, 2) AS DECIMAL(10,2))
                        ELSE salary END AS salary, email FROM employees),
s2 AS (SELECT employee_id, first_name, last_name, department,
              CASE WHEN employee_id = 3 THEN CAST(75000.00 AS DECIMAL(10,2)) ELSE salary END AS salary,
              email FROM s1)
SELECT * FROM s2 WHERE employee_id <> 5 AND NOT coalesce(salary < 40000.00, false)
"""


def _require_refusals(spark: SparkSession, name: str) -> None:
    """Fail unless the table refuses an update and a delete."""
    for statement in (lambda: tables.update_where(spark, name, {"salary": F.lit(0)}, F.lit(True)),
                      lambda: tables.delete_where(spark, name, F.lit(True))):
        try:
            statement()
        except tables.TableRefusedError:
            continue
        raise RuntimeError(f"{name} accepted a statement it must refuse")


def insert_only_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """An insert-only staff table: two inserts land; update and delete are refused."""
    e = load(spark, data_dir, "employees")
    name = f"{scratch_database(spark, 'insert_only')}.employees"
    tables.insert_only_table(spark, name, e.schema)
    tables.insert_rows(e.filter(F.col("department") == "IT"), name)
    tables.insert_rows(e.filter(F.col("department") == "HR"), name)
    _require_refusals(spark, name)
    return spark.table(name)


INSERT_ONLY_TABLE_SQL = """
SELECT * FROM employees WHERE department = 'IT'
UNION ALL
SELECT * FROM employees WHERE department = 'HR'
"""


def temporary_staff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows staged in a table of this session only: first IT, then all others; it takes inserts alone."""
    e = load(spark, data_dir, "employees")
    name = tables.temporary_table(spark, f"staged_staff_{uuid.uuid4().hex[:10]}", e.schema)
    in_it = F.col("department").eqNullSafe("IT")
    tables.insert_into_temporary(spark, name, e.filter(in_it))
    tables.insert_into_temporary(spark, name, e.filter(~in_it))
    _require_refusals(spark, name)
    return spark.table(name)


TEMPORARY_STAFF_TABLE_SQL = "SELECT * FROM employees"


def add_table_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored staff table after adding a ``bonus`` column."""
    name = _stored_staff(spark, data_dir, "staff_bonus")
    tables.add_table_column(spark, name, "bonus", "decimal(10,2)")
    return spark.table(name)


ADD_TABLE_COLUMN_SQL = "SELECT *, CAST(NULL AS DECIMAL(10,2)) AS bonus FROM employees"


def rename_table_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored staff table after renaming ``salary`` to ``base_salary``."""
    name = _stored_staff(spark, data_dir, "staff_rename")
    tables.rename_table_column(spark, name, "salary", "base_salary")
    return spark.table(name)


RENAME_TABLE_COLUMN_SQL = """
SELECT employee_id, first_name, last_name, department, salary AS base_salary, email
FROM employees
"""
