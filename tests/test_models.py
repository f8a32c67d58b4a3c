"""Evaluate the models on held-out data. All farm records are synthetic."""

import json
import random
from bisect import bisect_left, bisect_right
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from granary.audits.masters import match_farms
from granary.models.linkage import link_farms, find_similar_names
from granary.models.rejection import train_and_score
from granary.queries.documents import rejection_risk_model
from granary.queries.extracts import farm_linkage_model
from tests.brute_force.common import AUDITED_FOLDERS, Tables
from tests.support import assert_same_rows, generated_data_path, collect_rows


def _area_under_curve(rejected_risks, accepted_risks):
    accepted_risks = sorted(accepted_risks)
    ranks = [
        bisect_left(accepted_risks, risk) + bisect_right(accepted_risks, risk)
        for risk in rejected_risks
    ]
    return sum(ranks) / (2 * len(rejected_risks) * len(accepted_risks))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_rejection_model_meets_auc_threshold_on_test_split(spark, scale):
    stored = Tables(generated_data_path(scale)).stored
    held_out = (
        rejection_risk_model(spark, generated_data_path(scale))
        .filter("split = 'test'")
        .collect()
    )
    risks = [
        [
            row.risk
            for row in held_out
            if stored[row.folder, row.id].is_rejected is label
        ]
        for label in (True, False)
    ]
    assert _area_under_curve(*risks) >= 0.75


def test_similar_names_are_within_two_edits(spark):
    similar = [
        "north creek farm",
        "north crek farm",
        "north creak farm",
        "nroth creek farm",
        "the north creek farm",
        "north farm",
        "the north crek farm",
        "nrth crek farm",
        "northxcreek farm",
    ]
    dissimilar = [
        "south creek farm",
        "nrth crek frm",
        "north",
        " ".join(["north creek farm"] * 300),
    ]
    names_df, candidates_df = (
        spark.createDataFrame([(name,) for name in names], "name string")
        for names in (similar[:1], similar + dissimilar)
    )
    assert_same_rows(
        collect_rows(find_similar_names(names_df, candidates_df)),
        [(similar[0], name) for name in similar],
    )


def test_linkage_finds_true_pairs_that_exact_matching_misses(spark):
    rng = random.Random(4)

    def generate_farm():
        word = "".join(
            rng.choice(["ba", "lo", "mi", "ren", "tu", "vik", "so", "del"])
            for _ in range(4)
        )
        name = (
            "Home Farm"
            if rng.random() < 0.15
            else f"{word} {rng.choice(['Creek', 'Hill', 'Bend'])} Farm"
        )
        return name, f"state {rng.randrange(20)}", f"county {rng.randrange(50)}"

    def add_typo(name):
        pos = rng.randrange(len(name))
        letter = rng.choice(["", *ascii_lowercase])
        return name[:pos] + letter + name[pos + 1 :]

    def make_noisy_copy(name, state, county):
        variants = [name, name.upper(), f"{name} LLC", f"The {name}", add_typo(name)]
        variant = rng.choice(
            [*variants, f"The {add_typo(name)}", add_typo(add_typo(name))]
        )
        return variant, *rng.choice(
            [(state, county)] * 4 + [(None, county), (state, " ")]
        )

    vendor_farms = {str(i): generate_farm() for i in range(600)}
    shared_ids = list(vendor_farms)[:400]
    master_rows = [
        (farm_id, *make_noisy_copy(*vendor_farms[farm_id])) for farm_id in shared_ids
    ] + [(f"other {i}", *generate_farm()) for i in range(800)]
    documents = [
        (
            "farm",
            farm_id,
            json.dumps(
                {"farm": dict(zip(("name", "state", "county"), vendor_farms[farm_id]))}
            ),
        )
        for farm_id in vendor_farms
    ]
    stored_df = spark.createDataFrame(
        documents, "folder string, id string, json string"
    )
    master_df = spark.createDataFrame(
        master_rows * 2, "farmid string, farmname string, state string, county string"
    )

    links = collect_rows(
        link_farms(stored_df, master_df)
        .filter("outcome = 'linked'")
        .select("id", "farmid")
    )
    true_positives = sum(vendor_id == master_id for vendor_id, master_id in links)
    assert true_positives / len(links) >= 0.97
    assert true_positives / len(shared_ids) >= 0.9
    assert (
        true_positives
        > 2 * match_farms(stored_df, master_df).filter("id = farmid").count()
    )


def test_linkage_agrees_with_manual_reviews(spark):
    data_dir = generated_data_path("sf0.1")
    links = dict(
        collect_rows(farm_linkage_model(spark, data_dir).select("id", F.trim("farmid")))
    )
    reviews = [row for row in Tables(data_dir).rows("farm_reviews") if row.id in links]
    confirmed_ids = {
        row.id for row in reviews if row.farmid and row.farmid.strip() == links[row.id]
    }
    assert len(confirmed_ids) >= 0.97 * len(
        {row.id for row in reviews if links[row.id]}
    )
    assert len(confirmed_ids) >= 0.75 * len({row.id for row in reviews if row.farmid})
