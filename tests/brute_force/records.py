import re
from collections import Counter, defaultdict

from tests.brute_force import common as c
from tests.brute_force import record_files as r

_FARM_COLUMNS = (
    "InternalId Id Name AccountName AccountId AccountActive Acres State County Active CreatedTimestamp "
    "ModifiedTimestamp country"
)
_FIELD_COLUMNS = (
    "InternalId Id Name AccountId AccountActive AccountName Locale Acres State County Municipality Active FarmName "
    "FarmId Section Township Range Quarter CreatedTimestamp ModifiedTimestamp country"
)
_USER_COLUMNS = (
    "FirstName LastName Email PhoneNumber Eid DefaultAccountNumber DefaultAccountSetByUser DefaultBranchId "
    "DefaultBranchSetByUser DefaultZipPostalCode DefaultZipPostalCodeSetByUser DefaultCropConsultant"
)
_ACCOUNT_COLUMNS = "AccountNumber Eid Name ActiveStatus DebtStatus CreditStatus LocationCode ZipPostalCode CustomerType"


def _read_users(tables):
    return r.records(r.files(tables, "user/", "json"))


def _explode_memberships(users):
    for file, pos, user in users:
        for organization_pos, organization in c.enumerate_objects(
            user.get("Organizations")
        ):
            yield (file.key, pos, organization_pos), user, organization


def _explode_accounts(users):
    for location, user, organization in _explode_memberships(users):
        for account_pos, account in c.enumerate_objects(organization.get("Accounts")):
            yield (*location, account_pos), user, organization, account


def _read_loaded_users(tables):
    return r.records(r.get_loaded_files(tables, "user/PROD/staging/"))


def _deduplicate_rows(keyed_rows):
    sources = c.group_by(keyed_rows, lambda pair: pair[1])
    return [
        (*row, c.RUN_TIME, max(key for key, _ in pairs))
        for row, pairs in sources.items()
    ]


def snapshot_load_farm(tables):
    records = r.records(r.get_loaded_files(tables, "farm/PROD/staging/USA/"))
    return [
        (*r.get_text_values(record, _FARM_COLUMNS), c.RUN_TIME, file.key)
        for file, _, record in records
    ]


def snapshot_load_field(tables):
    records = r.records(r.get_loaded_files(tables, "field/PROD/staging/USA/"))
    return [
        (*r.get_text_values(record, _FIELD_COLUMNS), c.RUN_TIME, file.key)
        for file, _, record in records
    ]


def snapshot_load_masked(tables):
    for file, _, record in r.records(
        r.get_loaded_files(tables, "field/PROD/staging/USA/")
    ):
        if masked := r.mask_record("field", record):
            yield *r.get_text_values(
                masked, _FIELD_COLUMNS
            ), c.RUN_TIME, f"obfuscated_data/{file.key}"


def snapshot_load_user(tables):
    def render_phones(user):
        return (
            None if user.get("PhoneNumbers") is None else c.render(user["PhoneNumbers"])
        )

    return _deduplicate_rows(
        (file.key, (*r.get_text_values(user, _USER_COLUMNS), render_phones(user)))
        for file, _, user in _read_loaded_users(tables)
    )


def snapshot_load_organization(tables):
    return _deduplicate_rows(
        (
            location[0],
            (
                *r.get_text_values(
                    organization, "Name Eid ManagingUserEid Relationship"
                ),
                c.text(user, "Eid"),
            ),
        )
        for location, user, organization in _explode_memberships(
            _read_loaded_users(tables)
        )
    )


def snapshot_load_account(tables):
    return _deduplicate_rows(
        (
            location[0],
            (
                *r.get_text_values(account, _ACCOUNT_COLUMNS),
                c.text(organization, "Eid"),
            ),
        )
        for location, _, organization, account in _explode_accounts(
            _read_loaded_users(tables)
        )
    )


def snapshot_load_masked_account(tables):
    rows = []
    for location, user, organization, account in _explode_accounts(
        _read_loaded_users(tables)
    ):
        if c.string(user, "DefaultAccountNumber") is not None:
            account_number = c.text(account, "AccountNumber")
            masked = account | {
                name: f"{name}_for_id_{account_number}"
                for name in ("Name", "ZipPostalCode")
            }
            rows.append(
                (
                    f"obfuscated_data/{location[0]}",
                    (
                        *r.get_text_values(masked, _ACCOUNT_COLUMNS),
                        c.text(organization, "Eid"),
                    ),
                )
            )
    return _deduplicate_rows(rows)


def snapshot_load_all_countries(tables):
    for table in ("farm", "field"):
        for country in ("USA", "CAN"):
            loaded_files = r.get_loaded_files(
                tables, f"{table}/PROD/staging/{country}/"
            )
            n_files = sum(bool(file.records) for file in loaded_files)
            yield table, country, len(r.records(loaded_files)), n_files, len(
                r.get_latest_records(loaded_files)
            )


def snapshot_load_run_report(tables):
    sources = (
        "farm/PROD/staging/USA/",
        "field/PROD/staging/USA/",
        "user/PROD/staging/",
    )
    for directory, files in r.group_by_directory(r.files(tables, sources)).items():
        selected = r.chosen(files)
        invalid_keys = [file.key for file in selected if not file.is_array]
        n_records = len(r.records(selected))
        status = (
            "no_full"
            if not selected
            else "bad_file" if invalid_keys else "ok" if n_records else "empty"
        )
        counts = (
            (n_records, sum(len(file.value) for file in selected) - n_records)
            if status == "ok"
            else (0, 0)
        )
        n_listed = sum(file.key.endswith("json") for file in files)
        yield directory, files[0].folder, status, n_listed, len(selected), min(
            invalid_keys, default=None
        ), *counts


def field_current_state(tables):
    loaded_files = r.sort_chronologically(r.get_loaded_files(tables, "field/"))
    n_versions = Counter(
        c.text(record, "Id") for _, _, record in r.records(loaded_files)
    )
    for field_id, (file, record) in r.get_latest_records(loaded_files).items():
        yield field_id, *r.get_text_values(
            record, "Name FarmId AccountId Acres Active ModifiedTimestamp"
        ), file.key, n_versions[field_id]


def snapshot_selection(tables):
    for directory, files in r.group_by_directory(r.files(tables)).items():
        for order, file in enumerate(r.chosen(files)):
            yield file.key, directory, file.kind, file.day, file.size, order


def snapshot_selection_text_order(tables):
    for directory, files in r.group_by_directory(
        r.files(tables, suffix="json")
    ).items():
        names = [file.name for file in files]
        if not (
            full_snapshots := [
                name for name in names if "FULL_" in name and "FULL_SAP" not in name
            ]
        ):
            continue
        date_tag, selected = re.split("[_.]", full_snapshots[-1].split("_", 1)[1])[0], [
            (full_snapshots[-1], "FULL")
        ]
        for kind in ("DELTA", "UPDATE"):
            candidates = [name for name in names if f"{kind}_" in name]
            if date_matches := [name for name in candidates if date_tag in name]:
                selected += [
                    (name, kind) for name in candidates if name >= date_matches[0]
                ]
        for order, (name, kind) in enumerate(selected):
            yield directory, order, directory + name, kind


def snapshot_selection_differences(tables):
    selected_by_date = {(row[1], row[0]) for row in snapshot_selection(tables)}
    selected_by_name = {
        (row[0], row[2]) for row in snapshot_selection_text_order(tables)
    }
    mismatches = [
        file
        for file in selected_by_date ^ selected_by_name
        if file[0].startswith(r.ENTITY_FOLDERS)
    ]
    return [
        (*file, "missed" if file in selected_by_date else "superfluous")
        for file in mismatches
    ]


def _get_latest_states(files):
    return {
        record_id: dict(c.to_hashable(record)[1])
        for record_id, (_, record) in r.get_latest_records(files).items()
    }


def snapshot_diff(tables):
    for directory, files in r.group_by_directory(
        r.files(tables, r.ENTITY_FOLDERS)
    ).items():
        snapshots = r.get_full_snapshots(files)[-2:]
        if len(snapshots) == 2 and all(file.is_array for file in snapshots):
            old, new = _get_latest_states(snapshots[:1]), _get_latest_states(
                snapshots[1:]
            )
            for record_id in {*old, *new}:
                if record_id not in old or record_id not in new:
                    yield directory, record_id, (
                        "added" if record_id in new else "removed"
                    ), None
                elif old[record_id] != new[record_id]:
                    changed_columns = {
                        name
                        for name, _ in old[record_id].items() ^ new[record_id].items()
                    }
                    yield directory, record_id, "changed", ",".join(
                        sorted(changed_columns)
                    )


def delta_replay_check(tables):
    for directory, files in r.group_by_directory(
        r.files(tables, r.ENTITY_FOLDERS)
    ).items():
        if len(snapshots := r.get_full_snapshots(files)[-2:]) == 2:
            replayed = _get_latest_states(
                r.sort_chronologically(
                    file
                    for file in files
                    if file.day and snapshots[0].day <= file.day < snapshots[1].day
                )
            )
            expected = _get_latest_states(snapshots[1:])
            matches = [
                replayed[record_id] == expected[record_id]
                for record_id in replayed
                if record_id in expected
            ]
            mismatch_counts = (
                matches.count(False),
                len(replayed) - len(matches),
                len(expected) - len(matches),
            )
            yield directory, matches.count(True), *mismatch_counts, not any(
                mismatch_counts
            )


def farm_field_acreage_check(tables):
    farms, fields = (
        r.get_latest_records(r.get_latest_full_snapshots(tables, prefix))
        for prefix in ("farm/", "field/")
    )
    fields_by_farm = c.group_by(
        [record for _, record in fields.values()],
        lambda record: c.text(record, "FarmId"),
    )
    for farm_id in {*farms, *fields_by_farm} - {None}:
        farm_acres = (
            c.quantity(farms[farm_id][1].get("Acres")) if farm_id in farms else None
        )
        field_acres = [
            c.quantity(field.get("Acres")) or 0
            for field in fields_by_farm.get(farm_id, [])
        ]
        statuses = {
            "unknown_farm": farm_id not in farms,
            "no_fields": not field_acres,
            "no_acres": farm_acres is None,
            "over": sum(field_acres) - (farm_acres or 0) > 0.005,
            "ok": True,
        }
        yield farm_id, farm_acres, len(field_acres), float(sum(field_acres)), next(
            filter(statuses.get, statuses)
        )


def record_validation(tables):
    for file in r.files(tables, suffix="json"):
        if file.is_array:
            non_objects = [
                (pos, element)
                for pos, element in enumerate(file.value)
                if not isinstance(element, dict)
            ]
            yield from (
                (file.key, pos, c.kind(element), c.text(element))
                for pos, element in non_objects
            )
        else:
            reason = (
                "unreadable"
                if file.content is None
                else "malformed" if file.value is c.INVALID_JSON else "not_array"
            )
            yield file.key, -1, reason, None


def canonical_distinct_records(tables):
    records = r.records(r.files(tables, suffix="json"))
    for copies in c.group_by(
        records, lambda entry: (entry[0].folder, c.to_hashable(entry[2]))
    ).values():
        file, pos, record = copies[0]
        yield file.folder, file.key, pos, len(copies), len(
            {entry[0].key for entry in copies}
        ), c.render(record)


def inferred_insert_columns(tables):
    for file in r.files(tables, suffix="json"):
        if key_sets := [set(record) for _, record in file.records]:
            columns = ",".join(
                [*sorted(map(c.lower_ascii, key_sets[0])), "source_file"]
            )
            n_missing = sum(bool(key_sets[0] - keys) for keys in key_sets)
            n_extra = sum(bool(keys - key_sets[0]) for keys in key_sets)
            yield file.key, columns, len(key_sets), n_missing, n_extra


def resolve_mixed_types(tables):
    def split_by_type(value):
        is_double = isinstance(value, c.Number) and c.integer(value) is None
        return (
            c.integer(value),
            float(value.written) if is_double else None,
            c.string(value),
        )

    for file, pos, record in r.records(r.files(tables, "field/", "json")):
        yield file.key, pos, *[
            part
            for name in ("Id", "Acres", "Section")
            for part in split_by_type(record.get(name))
        ]


def user_scalar_projection(tables):
    for file, pos, user in _read_users(tables):
        projected = {
            name: value
            for name, value in user.items()
            if name == "PhoneNumbers" or not isinstance(value, (dict, list))
        }
        yield file.key, pos, ",".join(sorted(projected)), ",".join(
            sorted(set(user) - set(projected))
        ), c.render(projected)


def parent_keys_to_accounts(tables):
    for location, user, organization, account in _explode_accounts(_read_users(tables)):
        parent_keys = *r.get_text_values(
            organization, "Eid ManagingUserEid Relationship"
        ), c.text(user, "Eid")
        yield *location, *r.get_text_values(account, "AccountNumber Eid"), *parent_keys


def child_keys_to_users(tables):
    for location, user, organization in _explode_memberships(_read_users(tables)):
        user_keys = r.get_text_values(user, "Eid DefaultAccountNumber DefaultBranchId")
        yield *location, *user_keys, *r.get_text_values(
            organization, "Eid Relationship"
        )


def mask_nested_users(tables):
    for file, pos, user in _read_users(tables):
        if (mask_id := c.string(user, "DefaultAccountNumber")) is None:
            continue
        paths = r.MASKS["user"][1].split()
        paths += [
            f"PhoneNumbers[{index}].Number"
            for index, _ in c.enumerate_objects(user.get("PhoneNumbers"))
        ]
        paths += [
            f"Organizations[{location[2]}].Name"
            for location, *_ in _explode_memberships([(file, pos, user)])
        ]
        for location, *_ in _explode_accounts([(file, pos, user)]):
            paths += [
                f"Organizations[{location[2]}].Accounts[{location[3]}].{name}"
                for name in ("Name", "ZipPostalCode")
            ]
        yield from (
            (file.key, pos, path, f"{path.split('.')[-1]}_for_id_{mask_id}")
            for path in paths
        )


def mask_token_collisions(tables):
    records = r.records(r.files(tables, r.ENTITY_FOLDERS, "json"))
    groups = c.group_by(
        records,
        lambda entry: (
            entry[0].folder,
            c.string(entry[2], r.MASKS[entry[0].folder][0]),
        ),
    )
    for (folder, mask_id), members in groups.items():
        entity_ids = {r.record_id(file, record) for file, _, record in members} - {None}
        if mask_id is not None and len(entity_ids) > 1:
            yield folder, mask_id, len(entity_ids), len(members)


def _collect_values_by_user(users, pairs):
    """Map each user with an Eid to their distinct non-empty values from the (user, value) pairs."""
    values_by_user = {c.text(user, "Eid"): set() for _, _, user in users}
    for user, value in pairs:
        values_by_user[c.text(user, "Eid")].add(value)
    return {eid: values - {None, ""} for eid, values in values_by_user.items() if eid}


def user_farm_access(tables):
    farms = r.get_latest_records(r.get_latest_full_snapshots(tables, "farm/"))
    n_farms = Counter(
        c.text(record, "AccountId") for farm_id, (_, record) in farms.items() if farm_id
    )
    users = r.records(r.get_latest_full_snapshots(tables, "user/"))
    pairs = [
        (user, c.text(account, "AccountNumber"))
        for _, user, _, account in _explode_accounts(users)
    ]
    return [
        (eid, len(account_numbers), sum(n_farms[number] for number in account_numbers))
        for eid, account_numbers in _collect_values_by_user(users, pairs).items()
    ]


def _collect_organization_values_by_user(tables, field_name):
    users = _read_users(tables)
    return _collect_values_by_user(
        users,
        [
            (user, c.text(organization, field_name))
            for _, user, organization in _explode_memberships(users)
        ],
    )


def user_organization_groups(tables):
    organizations_by_user = _collect_organization_values_by_user(tables, "Eid")
    users_by_organization = defaultdict(set)
    for eid, organizations in organizations_by_user.items():
        for organization in organizations:
            users_by_organization[organization].add(eid)
    unvisited = set(organizations_by_user)
    while unvisited:
        users, organizations, reachable = set(), set(), {min(unvisited)}
        while reachable != users:
            users = reachable
            organizations = set().union(*[organizations_by_user[eid] for eid in users])
            reachable = users.union(
                *[users_by_organization[organization] for organization in organizations]
            )
        unvisited -= users
        component = min(users), len(users), len(organizations)
        yield from ((eid, *component) for eid in users)


def managing_user_chain(tables):
    managers = {
        eid: manager_eids - {eid}
        for eid, manager_eids in _collect_organization_values_by_user(
            tables, "ManagingUserEid"
        ).items()
    }
    for eid in managers:
        frontier, visited, depth = {eid}, set(), 0
        while frontier and all(managers.get(node) for node in frontier):
            visited |= frontier
            frontier, depth = (
                set().union(*[managers[node] for node in frontier]) - visited,
                depth + 1,
            )
        roots = [node for node in frontier if not managers.get(node)]
        yield (eid, min(roots), depth) if roots else (eid, None, None)
