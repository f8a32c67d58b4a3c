"""Flatten nested user records into relational rows: users contain organizations, which contain accounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.entities import ACCOUNT_MEMBERS, ORGANIZATION_MEMBERS, USER
from granary.functions import json as J
from granary.operators.records import project


def unnest(
    df: DataFrame,
    parent: str,
    member: str,
    child: str,
    parent_columns: Sequence[Column] = (),
) -> DataFrame:
    """Explode the objects in the `member` array of `parent` into `<child>` and `<child>_pos`, dropping `parent`.

    `parent_columns` are projected before the explode to avoid copying the whole parent into every child row.
    """
    other_columns = [name for name in df.columns if name != parent]
    projected = df.select(
        *other_columns, *parent_columns, J.elements(parent, member).alias("_children")
    )
    children = projected.select(
        "*", F.posexplode_outer("_children").alias(f"{child}_pos", child)
    )
    return children.drop("_children").filter(J.is_object(child))


def unnest_organizations(
    users: DataFrame, user_keys: Sequence[Column] = ()
) -> DataFrame:
    return unnest(users, "record", "Organizations", "organization", user_keys)


def unnest_accounts(
    memberships: DataFrame, organization_members: Sequence[str]
) -> DataFrame:
    organization_keys = project(
        "organization", organization_members, prefix="organization_"
    )
    return unnest(memberships, "organization", "Accounts", "account", organization_keys)


def accounts_with_parent_keys(users: DataFrame) -> DataFrame:
    """Return one row per account occurrence, with its position and its organization and user keys."""
    memberships = unnest_organizations(
        users, project("record", ["Eid"], prefix="user_")
    )
    return unnest_accounts(
        memberships, ["Eid", "ManagingUserEid", "Relationship"]
    ).select(
        "object_key",
        "pos",
        "organization_pos",
        "account_pos",
        *project("account", ["AccountNumber", "Eid"]),
        "organization_eid",
        "organization_managingusereid",
        "organization_relationship",
        "user_eid",
    )


def users_with_child_keys(users: DataFrame) -> DataFrame:
    """Return one user row per organization membership, with that organization's keys."""
    user_fields = ["Eid", "DefaultAccountNumber", "DefaultBranchId"]
    return unnest_organizations(users, project("record", user_fields)).select(
        "object_key",
        "pos",
        "organization_pos",
        *[name.lower() for name in user_fields],
        *project("organization", ["Eid", "Relationship"], prefix="organization_"),
    )


def normalize(users: DataFrame) -> dict[str, DataFrame]:
    """Return deduplicated user, organization and account tables, with the last source file of each row."""
    phones = J.get_path("record", "PhoneNumbers")
    phones_as_json = F.when(~F.is_variant_null(phones), J.render(phones)).alias(
        "phonenumbers"
    )
    memberships = unnest_organizations(
        users, project("record", ["Eid"], prefix="user_")
    )
    return {
        "user": _deduplicate_with_source_file(
            users, *project("record", USER.members), phones_as_json
        ),
        "organization": _deduplicate_with_source_file(
            memberships, *project("organization", ORGANIZATION_MEMBERS), "user_eid"
        ),
        "account": _deduplicate_with_source_file(
            unnest_accounts(memberships, ["Eid"]),
            *project("account", ACCOUNT_MEMBERS),
            "organization_eid",
        ),
    }


def _deduplicate_with_source_file(df: DataFrame, *columns: Column | str) -> DataFrame:
    projected = df.select(*columns, "object_key")
    return projected.groupBy(*projected.columns[:-1]).agg(
        F.max("object_key").alias("source_file")
    )
