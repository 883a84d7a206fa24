"""Organization directory queries: filters, derived columns, cleaning, sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import cleaning as clean
from cardwise.operators import relational as rel
from cardwise.plans.tables import load


def _orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "organizations")


def organizations_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations whose country is exactly 'China'."""
    return clean.filter_rows(_orgs(spark, data_dir), F.col("country") == "China")


ORGANIZATIONS_IN_COUNTRY_SQL = "SELECT * FROM organizations WHERE country = 'China'"


def founded_plus_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Founding year plus ten as a derived column."""
    out = clean.derive_column(_orgs(spark, data_dir), "founded_plus_10", F.col("founded") + 10)
    return out.select("row_index", "founded", "founded_plus_10")


FOUNDED_PLUS_TEN_SQL = "SELECT row_index, founded, founded + 10 AS founded_plus_10 FROM organizations"


def rename_country_to_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """``country`` renamed ``nation`` in place; a derived column dropped if present."""
    renamed = clean.rename_columns(_orgs(spark, data_dir), {"country": "nation"})
    return clean.drop_columns(renamed, "founded_plus_10")


RENAME_COUNTRY_TO_NATION_SQL = """
SELECT row_index, organization_id, name, website, country AS nation, description, founded,
       industry, number_of_employees FROM organizations
"""


def average_employees_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean employee count per country (NULL country is a group)."""
    avg = rel.group_average(_orgs(spark, data_dir), "country", "number_of_employees",
                            out="avg_employees")
    return avg.withColumnRenamed("rows", "organizations")


AVERAGE_EMPLOYEES_BY_COUNTRY_SQL = """
SELECT country, avg(number_of_employees) AS avg_employees, count(*) AS organizations
FROM organizations GROUP BY country
"""


def organizations_by_founded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations in founding-year order, newest first, with their position."""
    orgs = _orgs(spark, data_dir).select("row_index", "name", "founded")
    ranked = rel.ordered_position(orgs, "founded", "row_index", key_descending=True)
    return ranked.select("position", "row_index", "name", "founded")


ORGANIZATIONS_BY_FOUNDED_SQL = """
SELECT row_number() OVER (ORDER BY founded DESC NULLS LAST, row_index) AS position,
       row_index, name, founded FROM organizations
"""


def fill_unknown_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing industry replaced by 'Unknown'."""
    filled = clean.fill_constant(_orgs(spark, data_dir), {"industry": "Unknown"})
    return filled.select("row_index", "industry")


FILL_UNKNOWN_INDUSTRY_SQL = "SELECT row_index, coalesce(industry, 'Unknown') AS industry FROM organizations"


def founded_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Founding year as text."""
    return clean.cast_column(_orgs(spark, data_dir), "founded", "string").select("row_index", "founded")


FOUNDED_AS_TEXT_SQL = "SELECT row_index, CAST(founded AS VARCHAR) AS founded FROM organizations"


def employees_scaled_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee count divided by the largest count."""
    scaled = clean.scale_by_max(_orgs(spark, data_dir), "number_of_employees", "employees_scaled")
    return scaled.select("row_index", "number_of_employees", "employees_scaled")


EMPLOYEES_SCALED_BY_MAX_SQL = """
SELECT row_index, number_of_employees,
       CASE WHEN m <> 0 THEN number_of_employees / m END AS employees_scaled
FROM organizations, (SELECT CAST(max(number_of_employees) AS DOUBLE) AS m FROM organizations)
"""


def founded_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """'old' for organizations founded before 2000, otherwise 'new'."""
    labelled = clean.categorize(_orgs(spark, data_dir), "founded_category",
                                [(F.col("founded") < 2000, "old")], "new")
    return labelled.select("row_index", "founded", "founded_category")


FOUNDED_CATEGORY_SQL = """
SELECT row_index, founded, CASE WHEN founded < 2000 THEN 'old' ELSE 'new' END AS founded_category
FROM organizations
"""
