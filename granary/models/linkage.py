"""Record linkage between vendor and master farms, tolerant of typos, extra words and missing locations.

There are no labelled matches, so location provides weak labels: two farms with similar names are almost certainly
a match if they share a state and county, and a non-match otherwise. A logistic regression trained on these pairs
learns weights for each kind of name difference and for name frequency, since a common name is weaker evidence than
a rare one. Location fields present on both sides then add their own evidence, as in the Fellegi-Sunter model.

Names are deduplicated before comparison and farms are matched only through equi-joins, which avoids a cross product
of the farms that share a common name. Skewed join keys are spread across many tasks.
"""

from dataclasses import replace
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.audits.masters import (
    FARM_JOIN_KEY,
    select_master_farms,
    select_vendor_farms,
)
from granary.functions.text import null_if_empty
from granary.operators.keyed import keep_last
from granary.operators.lookup import join_many, lookup
from granary.scratch import MaterializedFrame, materialize, measure
from granary.tasks import run_concurrently

LOCATION_COLUMNS = ("state", "county")
# Legal forms are treated as stop words because they do not help identify a farm.
LEGAL_FORMS = ("llc", "inc", "ltd", "co", "corp", "lp", "llp")
LINK_THRESHOLD = 0.5

# Sentinels for location join keys. Normalized locations contain only letters, digits and spaces.
_UNKNOWN_TO_VENDOR, _UNKNOWN_TO_MASTER = "?", "*"
_REGULARIZATION_ROWS = 0.5
# Maximum gap between two edits, in words or characters. Keeps the signature count linear in the name's length.
_MAX_EDIT_SPAN = 12
# A typo in a short word must be the name's only edit. A long word may contain two typos.
_SHORT_WORD, _LONG_WORD = 3, 7


def link_farms(documents: DataFrame, farms: DataFrame) -> DataFrame:
    """Return the most likely master `candidate`, its `probability` and `n_candidates` for each vendor farm `id`.

    Above the threshold, `outcome` is 'linked' and `farmid` is set. Otherwise `outcome` is 'uncertain' or 'none' and
    `farmid` is null.
    """
    spark = documents.sparkSession
    vendor, master = run_concurrently(
        spark,
        partial(
            materialize,
            select_vendor_farms(documents).select("id", *_normalized_match_key()),
        ),
        partial(materialize, _build_master_profiles(farms)),
    )
    profiles = (
        vendor.filter(F.isnotnull("name"))
        .groupBy(*FARM_JOIN_KEY)
        .agg(F.count("*").alias("n_vendor"))
    )
    name_pairs = measure(
        find_similar_names(
            vendor.select("name"), master.select(F.col("other").alias("name"))
        )
    )
    candidates, vendor_counts, master_counts, location_frequencies = run_concurrently(
        spark,
        partial(materialize, _generate_candidates(name_pairs, profiles, master)),
        partial(measure, _count_farms_by_name(profiles, "name", "vendor")),
        partial(measure, _count_farms_by_name(master, "other", "master")),
        partial(measure, _compute_location_frequencies(master)),
    )
    same_name_counts = replace(
        master_counts,
        rows=master_counts.rows.select("other", "n_master").toDF("name", "n_namesakes"),
    )
    with_counts = lookup(
        lookup(
            lookup(name_pairs.rows, vendor_counts, "name"), same_name_counts, "name"
        ),
        master_counts,
        "other",
    )
    name_odds = _learn_name_odds(with_counts, candidates)
    scored = lookup(
        lookup(candidates, name_odds, "name", "other"), location_frequencies, "shared"
    )
    return _select_best_matches(vendor, scored)


def _select_best_matches(vendor: DataFrame, scored_candidates: DataFrame) -> DataFrame:
    odds = F.col("name_odds") / F.col("place_share")
    per_farm = scored_candidates.groupBy(
        _profile_key(), F.trim("candidate").alias("farm")
    ).agg(
        _shortest_id("candidate").alias("candidate"),
        F.max(odds).alias("odds"),
        F.max("n_master").alias("n_master"),
    )
    # A vendor farm matches at most one master farm, so normalize over all candidates plus the no-match case.
    best = keep_last(
        per_farm,
        ["profile"],
        ["odds", "candidate"],
        all_odds=1 + F.sum(F.col("odds") * F.col("n_master")),
        n_candidates=F.sum("n_master"),
    )
    probability = F.zeroifnull(F.round(F.col("odds") / F.col("all_odds"), 6))
    is_linked = probability > LINK_THRESHOLD
    return lookup(vendor.select("id", _profile_key()), measure(best), "profile").select(
        "id",
        F.when(is_linked, F.col("candidate")).alias("farmid"),
        F.when(is_linked, "linked")
        .when(F.isnotnull("candidate"), "uncertain")
        .otherwise("none")
        .alias("outcome"),
        "candidate",
        probability.alias("probability"),
        F.zeroifnull("n_candidates").alias("n_candidates"),
    )


def find_similar_names(names: DataFrame, other_names: DataFrame) -> DataFrame:
    """Return (`name`, `other`) pairs that differ by at most two edits, ignoring word order.

    An edit is a typo, including one involving a space, or an extra word; only a long word may contain both typos.
    Blocking uses symmetric deletion: words one typo apart become equal after deleting at most one character from
    each, and few names can share such a variant. A variant with a dropped word only matches variants with none.
    """
    left_names, right_names = run_concurrently(
        names.sparkSession,
        partial(_with_name_key, names),
        partial(_with_name_key, other_names),
    )
    left = _build_signatures(left_names.rows, whole="left", shortened="right")
    right = _build_signatures(right_names.rows, whole="right", shortened="left").toDF(
        "other_key", "other_is_loose", "signature"
    )
    is_loose = F.bool_and(F.col("is_loose") | F.col("other_is_loose")).alias("is_loose")
    key_pairs = (
        join_many(left, measure(right), "signature")
        .groupBy("key", "other_key")
        .agg(is_loose)
    )
    right_lookup = replace(
        right_names, rows=right_names.rows.toDF("other", "other_key")
    )
    name_pairs = lookup(lookup(key_pairs, left_names, "key"), right_lookup, "other_key")
    # Words that match after two deletions each can be up to four edits apart, so verify the distance.
    return name_pairs.filter(
        ~F.col("is_loose") | (F.levenshtein("name", "other", 2) >= 0)
    ).select("name", "other")


def _with_name_key(names: DataFrame) -> MaterializedFrame:
    """Deduplicate names and add a compact hash `key` to identify each name in its many signature rows."""
    return measure(
        names.select("name").dropna().distinct().withColumn("key", F.xxhash64("name"))
    )


def _build_signatures(names: DataFrame, whole: str, shortened: str) -> DataFrame:
    """Generate the blocking signatures of each name.

    A name's hash is the sum of its word hashes, so each edit can be applied as a cheap delta (`shift`).
    """
    zero = F.lit(0).cast("long")
    no_edit = F.array(_edit_struct(zero, combines=False))

    def with_second_edits(first_edits: Column, at: Column) -> Column:
        second_edits = F.filter(
            F.flatten(F.slice("changes", at + 2, _MAX_EDIT_SPAN)),
            lambda edit: edit["combines"],
        )
        return F.struct(
            first_edits.alias("firsts"),
            F.concat(no_edit, second_edits).alias("seconds"),
        )

    name_hash = F.aggregate(
        "words", zero, lambda acc, word: acc + _word_hash(word)
    ).alias("total")
    n_dropped = F.col("first.n_dropped") + F.col("second.n_dropped")
    sides = F.when(n_dropped == 0, F.lit(["both", whole])).when(
        n_dropped == 1, F.lit([shortened])
    )
    return (
        names.withColumn("words", F.split("name", " "))
        .select(
            "key",
            name_hash,
            F.concat(F.array(no_edit), F.transform("words", _word_edits)).alias(
                "changes"
            ),
        )
        .select("key", "total", F.inline(F.transform("changes", with_second_edits)))
        .withColumn("first", F.explode("firsts"))
        .withColumn(
            "second",
            F.explode(
                F.when(F.col("first.combines"), F.col("seconds")).otherwise(no_edit)
            ),
        )
        .withColumn("side", F.explode(sides))
        .withColumn(
            "signature",
            F.xxhash64("side", F.expr("total + first.shift + second.shift")),
        )
        .select("key", "first.is_loose", "signature")
    )


def _word_edits(word: Column, at: Column) -> Column:
    """Return a word's edits: deleting one or two characters, dropping it, or merging it with the next in `words`."""
    next_word = F.get("words", at + 1)

    def build_deletions(pos: Column) -> Column:
        def build_double_deletion(second_pos: Column) -> Column:
            return _edit_struct(
                _word_hash(_delete_char(variant, second_pos)) - _word_hash(word),
                combines=False,
                is_loose=True,
            )

        variant = _delete_char(word, pos)
        length = F.length(word)
        n_following = F.when(
            length >= _LONG_WORD, F.least(length - pos, F.lit(_MAX_EDIT_SPAN))
        ).otherwise(0)
        double_deletions = F.transform(
            F.slice(F.sequence(pos, pos + _MAX_EDIT_SPAN), 1, n_following),
            build_double_deletion,
        )
        return F.concat(
            double_deletions,
            F.array(
                _edit_struct(
                    _word_hash(variant) - _word_hash(word),
                    combines=length > _SHORT_WORD,
                )
            ),
        )

    def build_merge(pos: Column) -> Column:
        hash_delta = (
            _word_hash(_delete_char(merged_word, pos))
            - _word_hash(word)
            - _word_hash(next_word)
        )
        return F.when(
            next_word.isNotNull(),
            _edit_struct(hash_delta, combines=pos > F.length(merged_word)),
        )

    merged_word = F.concat_ws("", word, next_word)
    deletions = F.flatten(
        F.transform(F.sequence(F.lit(1), F.length(word)), build_deletions)
    )
    merges = F.array_compact(
        F.transform(F.sequence(F.lit(1), F.length(merged_word) + 1), build_merge)
    )
    return F.concat(
        deletions, merges, F.array(_edit_struct(-_word_hash(word), n_dropped=1))
    )


def _edit_struct(
    hash_delta: Column,
    n_dropped: int = 0,
    combines: Column | bool = True,
    is_loose: bool = False,
) -> Column:
    fields = {"n_dropped": n_dropped, "combines": combines, "is_loose": is_loose}
    return F.struct(
        hash_delta.alias("shift"),
        *[F.lit(value).alias(name) for name, value in fields.items()],
    )


def _delete_char(word: Column, pos: Column) -> Column:
    return F.overlay(word, F.lit(""), pos, 1)


def _word_hash(word: Column) -> Column:
    """Hash a word to 48 bits, leaving headroom to sum hashes without overflow."""
    return F.shiftright(F.xxhash64(word), 16)


def _normalized_match_key() -> list[Column]:
    def tokenize(column: str) -> Column:
        return F.regexp_extract_all(F.lower(column), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)

    name_tokens = F.filter(tokenize("name"), lambda word: ~word.isin(*LEGAL_FORMS))
    tokens_by_column = {
        "name": name_tokens,
        **{column: tokenize(column) for column in LOCATION_COLUMNS},
    }
    return [
        null_if_empty(F.array_join(tokens, " ")).alias(column)
        for column, tokens in tokens_by_column.items()
    ]


def _build_master_profiles(farms: DataFrame) -> DataFrame:
    """Return each distinct name (as `other`) and location in the farm master, with its farm count."""
    normalized = (
        select_master_farms(farms)
        .distinct()
        .select("farmid", *_normalized_match_key())
        .filter(F.isnotnull("name"))
    )
    return normalized.groupBy(F.col("name").alias("other"), *LOCATION_COLUMNS).agg(
        F.count_distinct(F.trim("farmid")).alias("n_master"),
        _shortest_id("farmid").alias("candidate"),
    )


def _shortest_id(id_column: str) -> Column:
    """Select the shortest id. Some exports pad a farm's id with spaces, and the unpadded form should be reported."""
    return F.min_by(id_column, F.struct(F.length(id_column), id_column))


def _profile_key() -> Column:
    """Encode name and location as a single null-safe join key."""
    return F.to_json(F.struct(*FARM_JOIN_KEY)).alias("profile")


def _generate_candidates(
    names: MaterializedFrame, vendor: DataFrame, master: DataFrame
) -> DataFrame:
    """Pair profiles with similar names whose location fields agree wherever both are non-null.

    `shared` holds the matching location fields. A short name can be contained in many longer ones, but not vice versa.
    To limit fan-out, each name pair is first joined to the locations of its longer name, and then to the other side
    on both name and location.
    """
    for column in LOCATION_COLUMNS:
        value = F.col(column)
        unknown = F.lit(_UNKNOWN_TO_VENDOR)
        vendor_keys = F.when(value.isNull(), F.array(unknown)).otherwise(
            F.array(value, F.lit(_UNKNOWN_TO_MASTER))
        )
        master_keys = F.array(F.coalesce(value, F.lit(_UNKNOWN_TO_MASTER)), unknown)
        vendor = vendor.withColumn(f"{column}_key", F.explode(vendor_keys))
        master = master.withColumn(f"{column}_key", F.explode(master_keys)).drop(column)
    location_keys = [f"{column}_key" for column in LOCATION_COLUMNS]
    shared = F.array(
        *[
            F.translate(key, _UNKNOWN_TO_VENDOR + _UNKNOWN_TO_MASTER, "")
            for key in location_keys
        ]
    )
    vendor_is_longer = F.length("name") >= F.length("other")
    vendor_longer, master_longer = (
        replace(names, rows=names.rows.filter(condition))
        for condition in (vendor_is_longer, ~vendor_is_longer)
    )
    keyed_vendor, keyed_master = run_concurrently(
        vendor.sparkSession, partial(measure, vendor), partial(measure, master)
    )
    from_vendor = join_many(
        join_many(keyed_vendor.rows, vendor_longer, "name"),
        keyed_master,
        "other",
        *location_keys,
    )
    from_master = join_many(
        join_many(keyed_master.rows, master_longer, "other"),
        keyed_vendor,
        "name",
        *location_keys,
    )
    return (
        from_vendor.unionByName(from_master)
        .withColumn("shared", shared)
        .drop(*location_keys)
    )


def _compute_location_frequencies(master: DataFrame) -> DataFrame:
    """Compute the probability that a random master farm matches each full or partial location."""
    state = F.col("state")
    county = F.col("county")
    wildcard = F.lit("")
    variants = F.array(
        *[
            F.array(state_key, county_key)
            for state_key in (state, wildcard)
            for county_key in (county, wildcard)
        ]
    )
    frequency = F.sum("n_master") / master.agg(F.sum("n_master")).scalar()
    return (
        master.withColumn("shared", F.explode(variants))
        .groupBy("shared")
        .agg(frequency.alias("place_share"))
    )


def _count_farms_by_name(profiles: DataFrame, name_column: str, side: str) -> DataFrame:
    """Count one side's farms per name, both in total and with a complete location."""
    count = F.col(f"n_{side}")
    has_location = F.isnotnull("state") & F.isnotnull("county")
    return profiles.groupBy(name_column).agg(
        F.sum(count).alias(f"n_{side}"),
        F.sum(F.when(has_location, count).otherwise(0)).alias(f"placed_{side}"),
    )


def _name_features() -> list[Column]:
    """Build features that increase with name similarity or rarity, so none needs a negative coefficient."""
    distance = F.levenshtein("name", "other")
    n_words, n_other_words = (
        F.array_size(F.split(column, " ")) for column in ("name", "other")
    )
    features = [
        distance == 0,
        -distance / F.greatest(F.length("name"), F.length("other")),
        n_words == n_other_words,
        F.length("name") == F.length("other"),
        F.substring_index("name", " ", 1) == F.substring_index("other", " ", 1),
        distance == F.abs(F.length("name") - F.length("other")),
        -F.log("n_vendor"),
        # A rare misspelling of a common name should not count as a rare name.
        -F.log(F.greatest("n_master", "n_namesakes")),
    ]
    return [feature.cast("double") for feature in features]


def _learn_name_odds(names: DataFrame, candidates: DataFrame) -> MaterializedFrame:
    """Estimate the match odds of each name pair, before location evidence is applied."""
    same_location = (
        candidates.filter(~F.array_contains("shared", ""))
        .groupBy("name", "other")
        .agg(
            F.sum(F.col("n_vendor").cast("double") * F.col("n_master")).alias("n_same")
        )
    )
    features = _name_features()
    # Farm pairs are counted per name pair rather than enumerated, and the counts become sample weights.
    pair_counts = names.join(same_location, ["name", "other"], "left").select(
        "name",
        "other",
        F.array(*features).alias("features"),
        F.zeroifnull("n_same").alias("n_same"),
        (
            F.col("placed_vendor").cast("double") * F.col("placed_master")
            - F.zeroifnull("n_same")
        ).alias("n_apart"),
    )
    pairs = measure(
        pair_counts,
        n_same=F.zeroifnull(F.sum("n_same")),
        n_apart=F.zeroifnull(F.sum("n_apart")),
    )
    odds = _fit_odds(pairs.rows, len(features), **pairs.metrics)
    return replace(
        pairs, rows=pairs.rows.select("name", "other", odds.alias("name_odds"))
    )


def _fit_odds(
    pairs: DataFrame, n_features: int, n_same: float, n_apart: float
) -> Column:
    if not (n_same and n_apart):
        return F.lit((n_same + 1) / (n_apart + 1))
    weighted_labels = F.posexplode(F.array("n_apart", "n_same")).alias(
        "label", "weight"
    )
    examples = pairs.select(
        array_to_vector("features").alias("features"), weighted_labels
    ).filter(F.col("weight") > 0)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION_ROWS / (n_same + n_apart),
        standardization=False,
        # Without this bound, a small training set could rank a misspelled name above the correct one.
        lowerBoundsOnCoefficients=Matrices.dense(1, n_features, [0.0] * n_features),
        maxIter=40,
        tol=1e-5,
    )
    model = estimator.fit(examples)
    terms = [
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    return F.exp(sum(terms, F.lit(model.intercept)))
