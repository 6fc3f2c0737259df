"""Deterministic sampling that depends only on row values, not on row order, partitioning or task retries.

Exact duplicates are counted first and then sampled independently, using a hash of the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.hashing import deterministic_uniform
from meterlake.operators.combine import broadcast_if_small, join_null_safe
from meterlake.operators.numbering import expand_copies
from meterlake.operators.ordering import BUCKET_COLUMN, histogram, with_running_totals
from meterlake.sources.scratch import materialize_with_metrics

# The probability that a stratum has too few candidates is below exp(-SHORTFALL_EXPONENT).
SHORTFALL_EXPONENT = 60
CANDIDATES_PER_SLICE = 10_000
# Above this variance, binomial draws use a skewness-corrected normal approximation instead of the exact inverse CDF.
MAX_EXACT_VARIANCE = 25


def sample_with_counts(rows: DataFrame, chance: float, seed: int = 0) -> DataFrame:
    """Sample rows independently with probability ``chance``, returning the distinct sampled rows and their ``copies``.

    This takes one scan and one binomial draw per distinct row. Select only the required columns first to reduce
    the number of distinct rows.
    """
    uniforms = [deterministic_uniform(rows.columns, 2 * seed + i) for i in range(2)]
    sampled_count = _draw_binomial(F.col("copies"), chance, *uniforms)
    # Using explode stops the optimizer from evaluating the draw a second time in the filter.
    return (
        histogram(rows, rows.columns)
        .withColumn("copies", F.explode(F.array(sampled_count)))
        .filter("copies > 0")
    )


def bernoulli_sample(rows: DataFrame, chance: float, seed: int = 0) -> DataFrame:
    """Return the result of ``sample_with_counts`` expanded to one row per sampled copy."""
    return expand_copies(sample_with_counts(rows, chance, seed), "_copy").drop("_copy")


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` rows per stratum without replacement, adding n as ``stratum_rows``.

    The rows with the smallest random keys are selected. As in Meng, "Scalable Simple Random Sampling and Stratified
    Sampling" (2013), rows whose key exceeds a threshold are rejected first, and only the rest are ranked. The only
    full shuffle counts duplicate rows, which is required to sample them independently of row order.
    """
    stratum_sizes = rows.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    stratum_sizes, metrics = materialize_with_metrics(
        stratum_sizes, strata=F.count("*")
    )
    row_counts = join_null_safe(
        histogram(rows, rows.columns),
        broadcast_if_small(stratum_sizes, metrics["strata"]),
        strata,
    )

    sample_size = F.ceil(F.col("stratum_rows") / one_in)
    random_key = deterministic_uniform([*rows.columns, "_copy"], seed)
    expected_rank = random_key * F.col("stratum_rows")
    margin = SHORTFALL_EXPONENT + F.sqrt(
        SHORTFALL_EXPONENT * (SHORTFALL_EXPONENT + 2 * sample_size)
    )
    is_candidate = expected_rank < sample_size + margin
    # A unique row has only one random key, so most rows can be rejected before they are materialized or expanded.
    prefiltered = row_counts.withColumn("_copy", F.col("copies")).filter(
        (F.col("copies") > 1) | is_candidate
    )
    candidates = (
        expand_copies(prefiltered, "_copy")
        .filter(is_candidate)
        .withColumn("_draw", random_key)
    )

    sampled = with_running_totals(
        candidates.withColumns(
            {
                "_rows": F.lit(1),
                BUCKET_COLUMN: F.floor(expected_rank / CANDIDATES_PER_SLICE),
            }
        ),
        keys=[*strata, "stratum_rows"],
        order=["_draw", *rows.columns],
        weights=["_rows"],
        wanted=F.col("_rows_before") < sample_size,
    )
    return sampled.select(
        *strata, "stratum_rows", *(name for name in rows.columns if name not in strata)
    )


def _draw_binomial(trials: Column, chance: float, u1: Column, u2: Column) -> Column:
    """Generate a binomial success count from the uniform random values ``u1`` and ``u2``."""
    if chance > 0.5:
        return trials - _draw_binomial(trials, 1 - chance, u1, u2)
    mean = trials * chance
    variance = trials * chance * (1 - chance)

    def inverse_cdf_step(acc: Column, successes: Column) -> Column:
        pmf = (
            acc["term"] * (trials - successes + 1) / successes * (chance / (1 - chance))
        )
        count = F.when(acc["left"] >= 0, successes).otherwise(acc["count"])
        return F.struct(
            pmf.alias("term"), (acc["left"] - pmf).alias("left"), count.alias("count")
        )

    pmf_at_zero = F.pow(F.lit(1 - chance), trials)
    initial = F.struct(
        pmf_at_zero.alias("term"),
        (u1 - pmf_at_zero).alias("left"),
        F.lit(0).cast("bigint").alias("count"),
    )
    max_successes = F.least(trials, F.ceil(mean + 9 * F.sqrt(variance) + 12))
    exact = F.aggregate(
        F.sequence(F.lit(1).cast("bigint"), max_successes), initial, inverse_cdf_step
    )["count"]

    normal = F.sqrt(-2 * F.log1p(-u1)) * F.cos(2 * F.pi() * u2)
    approximate = F.round(
        mean + F.sqrt(variance) * normal + (1 - 2 * chance) * (normal * normal - 1) / 6
    )
    clamped = F.least(F.greatest(approximate.cast("bigint"), F.lit(0)), trials)
    return F.when(variance <= MAX_EXACT_VARIANCE, exact).otherwise(clamped)
