"""Role-scoped datasets and the change-request policy.

Grants are data: ``POLICY`` lists what each role may change, and
``READ_GRANTS`` what each role may read.  Anything not listed is denied.
These shape what a role receives; storage permissions on the exported
folders are what enforce them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from viewledger.functions.time import age_years
from viewledger.session import configure
from viewledger.sources.folders import folder_names

ROLES = ["APP", "AUDITOR", "ANALYST"]

# Changes a role may request: (role, table, operation, columns it may set).
# ``None`` for columns means any column.  Deletes and schema changes are
# granted to nobody.
POLICY = [
    ("APP", "subscribers", "UPDATE", ["full_name", "email", "state", "payment_method", "status"]),
    ("APP", "profiles", "UPDATE", None),
    ("APP", "sessions", "UPDATE", None),
    ("APP", "transactions", "REVERSE", None),
]

_POLICY_SCHEMA = StructType([
    StructField("role", StringType()), StructField("target_table", StringType()),
    StructField("op", StringType()), StructField("allowed_columns", ArrayType(StringType())),
])

# Datasets each role may read.
READ_GRANTS = {
    "APP": ["subscribers", "profiles", "sessions", "studios", "titles", "movies", "series",
            "episodes", "transactions"],
    "AUDITOR": ["watch_ledger", "access_logs"],
    "ANALYST": ["profile_engagement"],
}

# Datasets that single jobs and streams publish, in a folder of the role that may read them.
LIVE_GRANTS = {"ANALYST": ["engagement_by_region", "deidentified_profiles"]}


def policy_table(spark: SparkSession) -> DataFrame:
    """The change policy as a (fixed, four-row) table."""
    return spark.createDataFrame(POLICY, _POLICY_SCHEMA)


def authorize(changes: DataFrame, policy: DataFrame) -> DataFrame:
    """Adds ``decision``: ``allowed`` only when the policy permits the request.

    The role must match exactly; every changed column must be permitted
    where the policy names columns; columns and new values must pair up.
    """
    p = F.broadcast(policy).alias("p")
    c = changes.alias("c")
    joined = c.join(p, (F.col("c.role") == F.col("p.role"))
                    & (F.col("c.target_table") == F.col("p.target_table"))
                    & (F.col("c.op") == F.col("p.op")), "left")
    granted = F.col("p.role").isNotNull() & (
        F.col("p.allowed_columns").isNull()
        | (F.size(F.array_except(F.col("c.columns"), F.col("p.allowed_columns"))) == 0))
    paired = F.coalesce(F.size(F.col("c.columns")) == F.size(F.col("c.new_values")),
                        F.lit(False))
    return joined.select("c.*", F.when(granted & paired, F.lit("allowed"))
                         .otherwise(F.lit("denied")).alias("decision"))


def allowed_changes(changes: DataFrame, policy: DataFrame, table: str, op: str) -> DataFrame:
    return (authorize(changes.where((F.col("target_table") == table) & (F.col("op") == op)),
                      policy)
            .where(F.col("decision") == "allowed").drop("decision"))


def deidentified_profiles(profiles: DataFrame, subscribers: DataFrame,
                          as_of: dt.date) -> DataFrame:
    """Profile id, age, state and kids flag; no name, contact, tax id or birth date.

    The profile id stays, so the result is pseudonymous, not anonymous.
    """
    subs = subscribers.select("subscriber_id", "state")
    return profiles.join(subs, "subscriber_id").select(
        "profile_id",
        age_years("birth_date", F.lit(as_of)).alias("age"),
        "state",
        "is_kids",
    )


def publish_for_roles(datasets: dict[str, DataFrame], folder: str) -> None:
    """Write each role's datasets to a folder of its own, ``<folder>/<role>/<dataset>``."""
    for role, names in READ_GRANTS.items():
        for name in names:
            datasets[name].write.mode("errorifexists").parquet(os.path.join(folder, role, name))


def check_grant(role: str, name: str) -> None:
    """``PermissionError`` unless ``role`` may read the dataset ``name``."""
    if name not in [*READ_GRANTS.get(role, []), *LIVE_GRANTS.get(role, [])]:
        raise PermissionError(f"{role} may not read {name}")


def publish_to(role: str, name: str, rows: DataFrame, folder: str) -> DataFrame:
    """Write one dataset to the folder of a role that may read it, and read it back."""
    check_grant(role, name)
    rows.write.mode("errorifexists").parquet(os.path.join(folder, role, name))
    return read_as(rows.sparkSession, folder, role, name)


def read_as(spark: SparkSession, folder: str, role: str, name: str) -> DataFrame:
    """A published dataset; ``PermissionError`` unless ``role`` may read it."""
    check_grant(role, name)
    return spark.read.parquet(os.path.join(folder, role, name))


def role_session(spark: SparkSession, folder: str, role: str) -> SparkSession:
    """A session that knows what is published for ``role`` as views, by name, and no other table.

    Analysts query it with ``session.sql(text, args)``.
    """
    session = configure(spark.newSession())
    for name in folder_names(spark, os.path.join(folder, role)):
        read_as(session, folder, role, name).createOrReplaceTempView(name)
    return session
