"""User audits: farm access through accounts, shared organizations and the management hierarchy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions import json as J
from granary.functions.text import null_if_empty
from granary.operators import graphs, records
from granary.operators.keyed import keep_last
from granary.operators.lookup import lookup
from granary.plans import snapshots
from granary.scratch import materialize, measure
from granary.sources.stores import ObjectStore

# Prefix node ids by type, because users and organizations share one graph and their Eids can collide.
_USER, _ORGANIZATION = "u", "o"


def summarize_farm_access(store: ObjectStore) -> DataFrame:
    """Count the accounts and farms each user can access, based on the latest FULL snapshots.

    Farm counts are pre-aggregated per account to avoid a many-to-many join between users and farms.
    """
    users, farms = (
        records.records(store.read_chosen(snapshots.newest_fulls, [prefix]))
        for prefix in ("user/", "farm/")
    )
    farm_versions = farms.select(
        _extract_key("record", "Id").alias("id"),
        _extract_key("record", "AccountId").alias("account"),
        "object_key",
        "pos",
    )
    farm_counts = (
        keep_last(
            farm_versions.filter(F.isnotnull("id")), ["id"], ["object_key", "pos"]
        )
        .groupBy("account")
        .agg(F.count("*").alias("n_farms"))
    )
    user_accounts = (
        _extract_memberships(users)
        .select(
            "user_eid",
            F.explode_outer(J.elements("organization", "Accounts")).alias("account"),
        )
        .select("user_eid", _extract_key("account", "AccountNumber").alias("account"))
        .distinct()
    )
    return (
        lookup(user_accounts, measure(farm_counts), "account")
        .groupBy("user_eid")
        .agg(
            F.count("account").alias("n_accounts"),
            F.zeroifnull(F.sum("n_farms")).alias("n_farms"),
        )
    )


def group_users_by_organization(store: ObjectStore) -> DataFrame:
    """Group users into connected components by shared organizations, using the minimum user Eid as `group_id`."""
    edges = _extract_user_edges(store, "Eid")
    user_node = F.concat(F.lit(_USER), "user_eid")
    memberships = edges.filter(F.isnotnull("other"))
    components = graphs.connected_components(
        memberships.select(user_node, F.concat(F.lit(_ORGANIZATION), "other")).toDF(
            "a", "b"
        )
    )
    is_user = F.col("node").startswith(_USER)
    groups = components.groupBy("component").agg(
        F.min(F.when(is_user, F.substr("node", F.lit(len(_USER) + 1)))).alias(
            "group_id"
        ),
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_organizations"),
    )
    users = edges.select("user_eid", user_node.alias("node")).distinct()
    return users.join(
        lookup(components.filter(is_user), measure(groups), "component"), "node", "left"
    ).select(
        "user_eid",
        F.coalesce("group_id", "user_eid").alias("group_id"),
        F.coalesce("n_users", F.lit(1)).alias("n_users"),
        F.zeroifnull("n_organizations").alias("n_organizations"),
    )


def find_top_managers(store: ObjectStore) -> DataFrame:
    """Find each user's nearest top-level manager (one with no manager) and the distance to that manager.

    Both are null if the reporting chain ends in a cycle.
    """
    edges = _extract_user_edges(store, "ManagingUserEid")
    reports_to = edges.filter(F.col("other") != F.col("user_eid")).toDF(
        "source", "target"
    )
    is_top_level = F.isnull("node")
    return (
        edges.select("user_eid")
        .distinct()
        .join(
            graphs.find_nearest_sinks(reports_to),
            F.col("user_eid") == F.col("node"),
            "left",
        )
        .select(
            "user_eid",
            F.when(is_top_level, F.col("user_eid"))
            .otherwise(F.col("sink"))
            .alias("top_eid"),
            F.when(is_top_level, 0)
            .otherwise(F.col("steps"))
            .cast("int")
            .alias("depth"),
        )
    )


def _extract_key(column: str, field_name: str) -> Column:
    return null_if_empty(J.text(column, field_name))


def _extract_memberships(users: DataFrame) -> DataFrame:
    """Explode users into (`user_eid`, `organization`) rows, with a null `organization` for users that have none."""
    valid_users = J.with_column_computed_once(
        users, "user_eid", _extract_key("record", "Eid")
    ).filter(F.isnotnull("user_eid"))
    return valid_users.select(
        "user_eid",
        F.explode_outer(J.elements("record", "Organizations")).alias("organization"),
    )


def _extract_user_edges(store: ObjectStore, field_name: str) -> DataFrame:
    """Return the distinct (`user_eid`, `other`) edges across all user files.

    `other` is the value of `field_name` in one of the user's organizations.
    """
    memberships = _extract_memberships(
        records.records(store.read_json_files(["user/"]))
    )
    return materialize(
        memberships.select(
            "user_eid", _extract_key("organization", field_name).alias("other")
        ).distinct()
    )
