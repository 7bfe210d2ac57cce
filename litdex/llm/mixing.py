"""Mix sources to target weights by entropy balancing, using only DataFrame functions.

Among all document sampling rates that meet every source's token target, entropy balancing picks those
closest in relative entropy to sampling each document once (Hainmueller, "Entropy balancing for causal
effects"). The rates are ``exp(multiplier * size)``, capped at a maximum number of copies, with one Lagrange
multiplier per constraint. Newton's method finds the multipliers by minimizing the convex dual, and Pareto
order sampling rounds the rates to integer copy counts.

The multipliers are stored in a DataFrame, so the number of sources is unbounded. Sums are pre-aggregated and
each source is sorted in slices, so a large source does not become a hot key. Exact sums and hash-based sampling
make results deterministic. A null source is treated as its own source; a null or negative size counts as 0.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    exp,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    regexp_count,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from litdex.llm.sampling import uniform
from litdex.operators.joins import skew_join
from litdex.operators.ranking import with_running_total
from litdex.sources.scratch import materialize, materialize_with_metric

# The rounding step corrects any residual error in the rates, so a loose tolerance is enough.
_TOLERANCE = 1e-3
_MAX_NEWTON_STEPS = 100

_OUTPUT_COLUMNS = ("source_size", "target", "rate", "copies")


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace; null text counts as 0."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def compute_source_sizes(documents: DataFrame) -> DataFrame:
    """Aggregate ``(source, size)`` rows into ``(source, source_size)`` totals."""
    return documents.groupBy("source").agg(
        F.sum(_non_negative_size()).alias("source_size")
    )


def allocate_targets(
    sources: DataFrame, corpus_fraction: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Add a ``target`` column to a materialized DataFrame of ``(source, source_size, weight)``.

    Splits ``corpus_fraction`` of the total size by weight. Each target is capped at ``max_copies`` times its
    source's size, and the excess is redistributed among uncapped sources (water-filling). A null weight counts as 0.
    """
    weight = greatest("weight", lit(0))
    max_target = col("source_size") * max_copies
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight > max_target
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_target).otherwise(0)),
            _fixed_point_sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (corpus_fraction * total_size - capped_size) / uncapped_weight
            <= size_per_weight
        ):
            return sources.withColumn(
                "target", least(weight * size_per_weight, max_target).cast("double")
            )
        size_per_weight = (corpus_fraction * total_size - capped_size) / uncapped_weight


@dataclass(frozen=True)
class Mixture:
    """Per-source parameters that determine how many times each document is sampled.

    ``length_tilt`` is the power of the size in the exponent of a document's rate. At 1, documents are weighted
    equally in the entropy, and long ones account for most of a source's adjustment. At 0, tokens are weighted
    equally, and all documents in a source get the same rate.
    """

    sources: DataFrame
    max_copies: int
    length_tilt: float
    seed: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        targets: DataFrame,
        max_copies: int = 3,
        length_tilt: float = 1.0,
        seed: int = 0,
    ) -> "Mixture":
        """Fit rates for materialized ``(doc_id, source, size)`` rows, given one ``(source, target)`` row per source.

        A missing target defaults to 0, and an unreachable one is capped at what ``max_copies`` allows. Each
        source's sampled size is within half a document of its target. Duplicate rows are each counted, and are
        rounded together as if they were one larger document.
        """
        document_sizes = documents.select("doc_id", *_keys())
        histogram = materialize(
            document_sizes.groupBy("group", "size").agg(F.sum("size").alias("mass"))
        )
        group_targets = targets.select(struct("source").alias("group"), "target")
        totals = (
            histogram.groupBy("group")
            .agg(F.sum("mass").alias("source_size"))
            .join(group_targets, "group", "left")
        )
        clamped_target = least(
            greatest("target", lit(0.0)), col("source_size") * max_copies
        )
        mixture = cls(
            totals.withColumn("target", clamped_target), max_copies, length_tilt, seed
        )
        mixture = replace(mixture, sources=mixture._solve_dual(histogram))
        return replace(mixture, sources=mixture._choose_cutoffs(document_sizes))

    def apply(self, documents: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``rate`` and ``copies`` to rows with ``doc_id``, ``source`` and ``size``.

        A document of size 0 affects no total and gets one copy. Other documents from an unknown source get none.
        """
        packed = documents.drop(*_OUTPUT_COLUMNS).select(
            "doc_id", *_keys(), struct("*").alias("row")
        )
        with_rates = skew_join(packed, self.sources, ["group"], "left").withColumn(
            "rate", zeroifnull(self._rate())
        )
        copies = floor("rate") + when(self._priority() <= col("cutoff"), 1).otherwise(0)
        return with_rates.withColumn("copies", copies.cast("int")).select(
            "row.*", *_OUTPUT_COLUMNS
        )

    def _feature(self) -> Column:
        return F.pow("size", lit(self.length_tilt))

    def _rate(self) -> Column:
        """Return the sampling rate. Zero and maximum targets are special-cased, as their multiplier is infinite."""
        return (
            when(col("size") == 0, 1.0)
            .when(col("target") == 0, 0.0)
            .when(
                col("target") == col("source_size") * self.max_copies, self.max_copies
            )
            .when(
                isnotnull("target"),
                least(exp(col("multiplier") * self._feature()), lit(self.max_copies)),
            )
        )

    def _priority(self) -> Column:
        """Return the Pareto sampling priority for an extra copy (lowest first), or null if ``rate`` is an integer."""
        random_value = uniform(col("doc_id"), self.seed)
        fraction = col("rate") - floor("rate")
        return try_divide(random_value * (1 - fraction), (1 - random_value) * fraction)

    def _solve_dual(self, histogram: DataFrame) -> DataFrame:
        """Solve the dual problem and add each source's ``multiplier``.

        The dual's gradient is the expected token count minus the target. Sources share no documents,
        so its Hessian is diagonal. Newton steps use the log of the token count, which is nearly linear,
        and fall back to bisection when a step leaves the interval that brackets the root.
        """
        multiplier = col("multiplier")
        tokens = col("tokens")
        target = col("target")
        is_unconverged = F.abs(tokens - target) > greatest(
            _TOLERANCE * target, lit(_TOLERANCE)
        )
        low = when(tokens < target, multiplier).otherwise(col("low"))
        high = when(tokens > target, multiplier).otherwise(col("high"))
        newton_estimate = multiplier - log(try_divide(tokens, target)) * try_divide(
            tokens, "curvature"
        )
        next_multiplier = when(~is_unconverged, multiplier).when(
            (low < newton_estimate) & (newton_estimate < high), newton_estimate
        )

        # Every feature is at least 1, so the root lies between 0 and the multiplier of a uniform rate.
        initial_bound = F.abs(zeroifnull(log(try_divide(target, "source_size")))) + 1
        duals = materialize(
            self.sources.withColumns(
                {"multiplier": lit(0.0), "low": -initial_bound, "high": initial_bound}
            )
        )
        expected_tokens = col("mass") * self._rate()
        derivative = when(
            self._rate() < self.max_copies, expected_tokens * self._feature()
        )
        updates = {
            "multiplier": next_multiplier.otherwise((low + high) / 2),
            "low": low,
            "high": high,
        }
        for _ in range(_MAX_NEWTON_STEPS):
            moments = (
                skew_join(histogram, duals, ["group"])
                .groupBy(*duals.columns)
                .agg(
                    _fixed_point_sum(expected_tokens).alias("tokens"),
                    _fixed_point_sum(derivative).alias("curvature"),
                )
            )
            updated_duals, n_unconverged = materialize_with_metric(
                moments.withColumns(updates), count_if(is_unconverged)
            )
            duals = updated_duals.select(*duals.columns)
            if not n_unconverged:
                return duals.drop("low", "high")
        raise ArithmeticError(
            f"The rates of {n_unconverged} sources did not converge in {_MAX_NEWTON_STEPS} steps."
        )

    def _choose_cutoffs(self, document_sizes: DataFrame) -> DataFrame:
        """Add each source's ``cutoff``: the priority up to which extra copies move it closer to its target."""
        with_rates = skew_join(document_sizes, self.sources, ["group"]).withColumn(
            "rate", self._rate()
        )
        shortfalls = with_rates.groupBy("group").agg(
            (first("target") - F.sum(floor("rate") * col("size"))).alias("gap")
        )
        candidates = (
            with_rates.groupBy("group", self._priority().alias("priority"))
            .agg(F.sum("size").alias("size"))
            .dropna()
        )
        cutoffs = (
            skew_join(
                with_running_total(
                    candidates, ["group"], ["priority"], "size", "filled"
                ),
                shortfalls,
                ["group"],
            )
            .where(col("filled") - col("size") / 2 <= col("gap"))
            .groupBy("group")
            .agg(F.max("priority").alias("cutoff"))
        )
        return materialize(self.sources.join(cutoffs, "group", "left"))


def repeat_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    return df.select(
        struct("*").alias("row"), explode(array_repeat(lit(0), "copies"))
    ).select("row.*")


def _non_negative_size() -> Column:
    return greatest(col("size").cast("bigint"), lit(0))


def _keys() -> tuple[Column, Column]:
    """Return the source, wrapped in a struct as a null-safe join key, and the non-negative size."""
    return struct("source").alias("group"), _non_negative_size().alias("size")


def _fixed_point_sum(value: Column) -> Column:
    """Sum in fixed point so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")
