"""Governance of the tables: a contact-number mask applied at read time, read
access by group, and table comments.

Open-source Spark has no column masks, grants or group directory, so:

* the mask is a catalog view that hides contact numbers unless the reading user
  belongs to the privileged group of a membership table (user, group_name). It
  uses catalog objects and built-in functions only, so it holds in every later
  session; whoever can read the stored files still sees clear values;
* grants are a policy table (group_name, table_name) that the caller supplies,
  resolved against the membership table for an access layer or an audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.mask import MASK_PREFIX

PRIVILEGED_GROUP = "pii_data_reader"
PII_TABLE = "pii_customer"


def effective_access(groups: DataFrame, grants: DataFrame, group: str = PRIVILEGED_GROUP) -> DataFrame:
    """One row per user and table that a group of theirs may read.

    ``via_groups`` lists those groups. ``contact_clear`` tells, for the
    personal-data table, whether the user is in the privileged ``group`` and so
    sees contact numbers unmasked. Names compare as exact text.
    """
    clear = F.max(F.col("group_name") == group).over(Window.partitionBy("user"))
    members = groups.select("user", "group_name").distinct().withColumn("_clear", clear)
    return (
        members.join(grants.select("group_name", "table_name").distinct(), "group_name")
        .groupBy("user", "table_name")
        .agg(F.sort_array(F.collect_set("group_name")).alias("via_groups"), F.first("_clear").alias("_clear"))
        .select("user", "table_name", "via_groups", F.when(F.col("table_name") == PII_TABLE, F.col("_clear")).alias("contact_clear"))
    )


def create_masked_view(
    spark: SparkSession,
    table: str,
    view: str,
    groups_table: str,
    group: str = PRIVILEGED_GROUP,
    column: str = "contact_number",
    keep: int = 4,
) -> None:
    """A catalog view of ``table`` whose ``column`` shows only its last ``keep``
    characters unless the reading user (``current_user()``) is in ``group``."""
    member = f"EXISTS (SELECT 1 FROM {groups_table} g WHERE g.`user` = current_user() AND g.group_name = '{group}')"
    masked = f"CASE WHEN {member} THEN `{column}` ELSE concat('{MASK_PREFIX}', right(`{column}`, {keep})) END AS `{column}`"
    columns = [masked if c == column else f"`{c}`" for c in spark.table(table).columns]
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(columns)} FROM {table}")


def apply_governance(
    spark: SparkSession,
    groups_table: str,
    grants: DataFrame,
    pii_table: str = f"silver.{PII_TABLE}",
    masked_view: str = f"silver.{PII_TABLE}_masked",
    comments: dict[str, str] | None = None,
    group: str = PRIVILEGED_GROUP,
) -> DataFrame:
    """Apply governance once the silver tables exist: mask contact numbers in a
    view of the personal-data table, set table comments, and return who may
    read what under the ``grants`` policy. All names are catalog names."""
    create_masked_view(spark, pii_table, masked_view, groups_table, group)
    for table, text in (comments or {}).items():
        spark.sql(f"COMMENT ON TABLE {table} IS '" + text.replace("'", "\\'") + "'")
    return effective_access(spark.table(groups_table), grants, group)
