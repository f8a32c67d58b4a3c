"""Entity definitions for the internal store: JSON fields in table column order, and masking rules."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from granary.operators.masking import MaskRule


@dataclass(frozen=True)
class Entity:
    """A record type, stored under the top-level folder of the same name."""

    folder: str
    id_member: str
    members: tuple[str, ...]
    mask: MaskRule
    by_country: bool

    def source_prefixes(self, countries: Sequence[str]) -> list[str]:
        """Return the key prefixes that contain this entity's snapshot directories."""
        staging_prefix = f"{self.folder}/PROD/staging/"
        return (
            [f"{staging_prefix}{country}/" for country in countries]
            if self.by_country
            else [staging_prefix]
        )


FARM = Entity(
    folder="farm",
    id_member="Id",
    members=(
        "InternalId",
        "Id",
        "Name",
        "AccountName",
        "AccountId",
        "AccountActive",
        "Acres",
        "State",
        "County",
        "Active",
        "CreatedTimestamp",
        "ModifiedTimestamp",
        "country",
    ),
    mask=MaskRule("AccountId", ("Name", "AccountName", "State", "County")),
    by_country=True,
)

FIELD = Entity(
    folder="field",
    id_member="Id",
    members=(
        "InternalId",
        "Id",
        "Name",
        "AccountId",
        "AccountActive",
        "AccountName",
        "Locale",
        "Acres",
        "State",
        "County",
        "Municipality",
        "Active",
        "FarmName",
        "FarmId",
        "Section",
        "Township",
        "Range",
        "Quarter",
        "CreatedTimestamp",
        "ModifiedTimestamp",
        "country",
    ),
    mask=MaskRule(
        "AccountId",
        (
            "Name",
            "AccountName",
            "Locale",
            "FarmName",
            "State",
            "County",
            "Municipality",
            "Township",
        ),
    ),
    by_country=True,
)

USER = Entity(
    folder="user",
    id_member="Eid",
    members=(
        "FirstName",
        "LastName",
        "Email",
        "PhoneNumber",
        "Eid",
        "DefaultAccountNumber",
        "DefaultAccountSetByUser",
        "DefaultBranchId",
        "DefaultBranchSetByUser",
        "DefaultZipPostalCode",
        "DefaultZipPostalCodeSetByUser",
        "DefaultCropConsultant",
    ),
    mask=MaskRule(
        "DefaultAccountNumber",
        ("FirstName", "LastName", "Email", "PhoneNumber", "DefaultZipPostalCode"),
    ),
    by_country=False,
)

ORGANIZATION_MEMBERS = ("Name", "Eid", "ManagingUserEid", "Relationship")
ACCOUNT_MEMBERS = (
    "AccountNumber",
    "Eid",
    "Name",
    "ActiveStatus",
    "DebtStatus",
    "CreditStatus",
    "LocationCode",
    "ZipPostalCode",
    "CustomerType",
)

ENTITIES = {entity.folder: entity for entity in (FARM, FIELD, USER)}

# The default rules leave a user's nested phones, organizations and accounts unmasked; the nested rules mask them.
DEFAULT_MASKS = {folder: entity.mask for folder, entity in ENTITIES.items()}
NESTED_USER_MASK = MaskRule(
    USER.mask.id_member,
    (
        *USER.mask.paths,
        "PhoneNumbers[].Number",
        "Organizations[].Name",
        "Organizations[].Accounts[].Name",
        "Organizations[].Accounts[].ZipPostalCode",
    ),
)
NESTED_MASKS = {**DEFAULT_MASKS, USER.folder: NESTED_USER_MASK}
# Rules for deduplicated organization and account tables. Many users may share one, so each is masked by its own ID.
SHARED_OBJECT_MASKS = {
    **DEFAULT_MASKS,
    USER.folder: replace(
        NESTED_USER_MASK,
        own_ids={"Organizations[]": "Eid", "Accounts[]": "AccountNumber"},
    ),
}
