"""Mix data sources to target weights using capped water-filling allocation and seeded resampling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.bounded import collect_bounded, create_small_dataframe
from riskloom.operators.running import RunningAggregate, running_totals_by_block
from riskloom.session import checkpointed

# Sources are the named, individually weighted datasets in a mixture; their cardinality does not grow with row count.
MAX_SOURCES = 200_000

Source = str | None
Weights = Mapping[Source, float]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def allocate_budget(
    sizes: Mapping[Source, int], weights: Weights, budget: float, max_epochs: float
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size.

    The excess from a capped source is redistributed to the others by weight. Sources reach their caps in order of
    capacity-to-weight ratio, so one pass in that order is enough. Budget beyond the total capacity is unallocated.
    """
    if budget < 0 or max_epochs < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the budget, the epochs and the weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            remaining_budget * active_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        remaining_budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


@dataclass(frozen=True)
class Mixture:
    """Sampling plan: one copy of each document per full epoch, plus one if its hash is at most ``last_draw``."""

    sized: DataFrame
    sources: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return the sampling statistics for each input row.

        Columns: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (in words).
        """
        joined_df = self._beside_plan(self.sized)
        report_df = joined_df.select(
            "doc.*",
            "source_size",
            "target",
            _copy_count(F.col("doc.draw")).alias("copies"),
        )
        return report_df.drop("draw").withColumn(
            "taken", F.col("copies") * F.col("size")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Replicate each row of ``docs`` by its planned copy count, without changing columns or shuffling text."""
        copies = F.array_repeat(
            F.lit(0),
            _copy_count(_sampling_hash("doc.doc_id", "doc.text", self.seed)).cast(
                "int"
            ),
        )
        return (
            self._beside_plan(docs).select("doc.*", F.explode(copies)).select("doc.*")
        )

    def _beside_plan(self, docs: DataFrame) -> DataFrame:
        join_condition = F.col("doc.source").eqNullSafe(F.col("plan.source"))
        return docs.alias("doc").join(
            F.broadcast(self.sources).alias("plan"), join_condition
        )


def plan_mixture(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 42,
) -> Mixture:
    """Plan a mixture of ``budget_share`` times the total word count of ``docs``, allocated by ``source`` weight.

    ``weights`` is a mapping, or a function that receives the sources in code point order with null last. Every
    document is included once per full epoch of its source. The fractional epoch is filled with whole documents in a
    seeded order, so the result is within half a document of the target regardless of partitioning.

    Null is treated as a regular source. Sources with no weight or no words get no allocation. Null and empty texts
    have size 0. The sampling order hashes both id and text, so texts with null or duplicate ids are still sampled
    independently. Duplicate rows each count towards the size but are sampled as one document. Other columns are
    ignored, and empty input produces an empty mixture.
    """
    sample_hash = _sampling_hash("doc_id", "text", seed).alias("draw")
    doc_sizes_df = checkpointed(
        docs.select("doc_id", "source", word_count("text").alias("size"), sample_hash)
    )
    sizes = dict(
        collect_bounded(
            doc_sizes_df.groupBy("source").agg(F.sum("size")), MAX_SOURCES, "sources"
        )
    )
    if callable(weights):
        weights = weights(sorted(sizes, key=lambda source: (source is None, source)))
    targets = allocate_budget(
        sizes, weights, Fraction(budget_share) * sum(sizes.values()), max_epochs
    )
    epochs = {
        source: divmod(targets[source], max(size, 1)) for source, size in sizes.items()
    }
    plan_df = create_small_dataframe(
        docs.sparkSession,
        (
            (name, sizes[name], float(targets[name]), n_full, float(rem))
            for name, (n_full, rem) in epochs.items()
        ),
        "source string, source_size bigint, target double, epochs bigint, remainder double",
    )

    hash_sizes_df = doc_sizes_df.groupBy("source", "draw").agg(
        F.sum("size").alias("size")
    )
    cumulative_df = running_totals_by_block(
        hash_sizes_df,
        ["source"],
        ["draw"],
        filled=RunningAggregate(F.sum, F.col("size")),
    )
    cumulative_df = cumulative_df.withColumnRenamed("source", "drawn_from")
    within_budget = F.col("filled") - F.col("size") / 2 < F.col("remainder")
    sources_df = (
        cumulative_df.join(
            F.broadcast(plan_df), F.col("drawn_from").eqNullSafe(F.col("source"))
        )
        .groupBy(*plan_df.columns)
        .agg(F.max(F.when(within_budget, F.col("draw"))).alias("last_draw"))
    )
    return Mixture(doc_sizes_df, checkpointed(sources_df), seed)


def cycling_weights(sources: Sequence[Source]) -> Weights:
    """Assign the repeating weights 1, 2, 3 to ``sources`` in order."""
    return {source: index % 3 + 1 for index, source in enumerate(sources)}


def _sampling_hash(id_col: str, text_col: str, seed: int) -> Column:
    return F.xxhash64(F.col(id_col).cast("bigint"), text_col, F.lit(seed))


def _copy_count(sample_hash: Column) -> Column:
    return F.col("plan.epochs") + F.when(
        sample_hash <= F.col("plan.last_draw"), 1
    ).otherwise(0)
