"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.frames import deterministic_uniform, pack_row
from granary.operators.lookup import lookup
from granary.scratch import measure

_ADDED_COLUMNS = ("target_weight", "rate", "copy", "shuffle_key")
# Maximum copies of a document per batch. Larger counts are spread across tasks.
_COPY_BATCH_SIZE = 256
# Beyond this many standard deviations, the Poisson tail probability is below the resolution of a 53-bit draw.
_MAX_STD_DEVIATIONS = 9


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each `source` to its target share and return the documents in random order.

    `weights` are normalized over the sources present, and unlisted sources are dropped. By default, a source's weight
    is its size raised to `exponent`: 1 preserves the input proportions and 0 makes them uniform. Shares are measured
    in `size`, which defaults to the text's byte length plus one. The expected output size is `epochs` times the input.

    Each document's copy count is Poisson-distributed, with its source's `rate` as the mean. The count is derived from
    a hash of `seed`, `doc_id` and `text`, so it does not depend on partitioning or retries, and duplicate rows get
    the same count. Null is treated as a separate source. The result has the input columns plus `target_weight`,
    `rate`, `copy` (zero-based) and `shuffle_key`, and is globally sorted by `shuffle_key`.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("weights and epochs must not be negative")
    size = F.zeroifnull(F.octet_length("text")) + 1 if size is None else size
    # Wrap the join key in a struct to make the join null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("name")).alias("origin")
    rates = _compute_sampling_rates(
        docs.groupBy(source_key).agg(F.sum(size).alias("size")),
        weights,
        exponent,
        epochs,
    )
    sampling_plan = measure(
        _with_poisson_cdf(rates), most=F.max(F.col("fewest") + F.size("cumulative"))
    )

    docs_with_draws = docs.select(
        pack_row(docs, _ADDED_COLUMNS),
        source_key,
        deterministic_uniform(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    copy_count = F.col("fewest") + F.size(
        F.filter("cumulative", lambda probability: probability <= F.col("draw"))
    )
    docs_with_counts = lookup(docs_with_draws, sampling_plan, "origin").select(
        "row", "draw", "target_weight", "rate", copy_count.alias("count")
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batches = docs_with_counts.withColumn(
        "first", F.explode(_exclusive_range(F.lit(0), F.col("count"), _COPY_BATCH_SIZE))
    )
    if (sampling_plan.metrics["most"] or 0) > _COPY_BATCH_SIZE:
        batches = batches.repartition(n_partitions, "draw", "first")
    copy_index = F.explode(
        _exclusive_range(
            F.col("first"), F.least(F.col("first") + _COPY_BATCH_SIZE, "count"), 1
        )
    )
    copies = (
        batches.withColumn("copy", copy_index)
        .withColumn("shuffle_key", deterministic_uniform("draw", "copy"))
        .select("row.*", *_ADDED_COLUMNS)
    )
    # The keys are uniformly distributed, so balanced range boundaries are known without sampling.
    range_partitioned = copies.repartitionById(
        n_partitions, F.floor(F.col("shuffle_key") * n_partitions).cast("int")
    )
    return range_partitioned.sortWithinPartitions("shuffle_key")


def _exclusive_range(start: Column, stop: Column, step: int) -> Column:
    return F.when(
        start < stop, F.sequence(start.cast("long"), stop - 1, F.lit(step).cast("long"))
    )


def _compute_sampling_rates(
    source_sizes: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
) -> DataFrame:
    if weights is None:
        weighted_sources = source_sizes.withColumn(
            "weight", F.pow("size", F.lit(exponent))
        )
    else:
        source_names = F.lit(list(weights)).cast("array<string>")
        weight_values = F.lit([float(weight) for weight in weights.values()]).cast(
            "array<double>"
        )
        weight_by_source = F.map_from_arrays(
            F.transform(source_names, lambda name: F.struct(name.alias("name"))),
            weight_values,
        )
        weighted_sources = source_sizes.withColumn(
            "weight", F.try_element_at(weight_by_source, F.col("origin"))
        )
    is_included = (F.col("weight") > 0) & (F.col("size") > 0)
    sources = measure(
        weighted_sources,
        size=F.sum("size"),
        weight=F.sum(F.when(is_included, F.col("weight"))),
    )
    # Round to single precision to mask floating-point differences caused by summation order.
    target_weight = (
        (F.col("weight") / (sources.metrics["weight"] or 1.0))
        .cast("float")
        .cast("double")
    )
    rate = (
        target_weight * (epochs * float(sources.metrics["size"] or 0)) / F.col("size")
    )
    return sources.rows.filter(is_included & F.lit(epochs > 0)).select(
        "origin", target_weight.alias("target_weight"), rate.alias("rate")
    )


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add `cumulative`, an array of Poisson CDF values for counts starting at `fewest`.

    Terms are computed from the ratio of consecutive terms, rate / count, because exp(-rate) underflows for large rates.
    """
    rate = F.col("rate")
    half_width = _MAX_STD_DEVIATIONS * (F.sqrt(rate) + 1)
    source_window = Window.partitionBy("origin")
    cumulative_window = source_window.orderBy("count")
    log_ratio = F.when(
        F.col("count") > F.col("fewest"), F.log(rate / F.col("count"))
    ).otherwise(0.0)
    return (
        rates.withColumn("fewest", F.greatest(F.floor(rate - half_width), F.lit(0)))
        .withColumn("count", F.explode(F.sequence("fewest", F.ceil(rate + half_width))))
        .withColumn("mass", F.exp(F.sum(log_ratio).over(cumulative_window)))
        .withColumn("mass", F.sum("mass").over(cumulative_window))
        .withColumn("share", F.col("mass") / F.max("mass").over(source_window))
        .groupBy("origin", "target_weight", "rate", "fewest")
        .agg(F.sort_array(F.collect_list("share")).alias("cumulative"))
    )
