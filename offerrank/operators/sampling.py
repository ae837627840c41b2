"""Deterministic splits, folds, samples and class weights.

All randomness comes from seeded hashes of the data, so results do not depend on row order or partitioning.
``randomSplit`` and ``sampleBy`` depend on partitioning and give only approximate sizes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerrank.functions.values import row_digest, sql_double
from offerrank.operators.joins import SizedTable
from offerrank.operators.ordering import count_duplicates, expand_duplicates
from offerrank.operators.selection import order_statistics
from offerrank.schema import FOLD, ID, LABEL, SEED, SPLIT
from offerrank.session import run_concurrently
from offerrank.sources.scratch import materialize, ensure_min_partitions

FIT = "fit"
HOLDOUT = "holdout"
HOLDOUT_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5
SAMPLE_ROWS = 20_000


def class_sizes(labelled_df: DataFrame) -> dict[int, int]:
    """Count the rows of classes 0 and 1, omitting a class that has none."""
    counts = labelled_df.selectExpr(
        f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
    ).first()
    return {label: size for label, size in enumerate(counts) if size}


def compute_class_weights(sizes: dict[int, int]) -> dict[int, float]:
    """Compute balanced class weights: every class has the same total weight, and row weights sum to the row count."""
    return {
        label: sum(sizes.values()) / (len(sizes) * size)
        for label, size in sizes.items()
    }


def balanced_weight(sizes: dict[int, int]) -> Column:
    """Return a column with each row's class weight, as given by ``compute_class_weights``."""
    weights = {
        label: sql_double(weight)
        for label, weight in compute_class_weights(sizes).items()
    }
    return F.expr(_value_by_class_sql(weights, sql_double(None)))


def allocate_holdout_counts(
    sizes: dict[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate a holdout of ``ceil(fraction * n)`` proportionally across classes, by the largest remainder method."""
    total = sum(sizes.values())
    holdout_size = math.ceil(fraction * total)
    holdout_counts = {
        label: holdout_size * size // total for label, size in sizes.items()
    }
    labels_by_remainder = sorted(
        sizes, key=lambda label: -(holdout_size * sizes[label] % total)
    )
    for label in labels_by_remainder[: holdout_size - sum(holdout_counts.values())]:
        holdout_counts[label] += 1
    return holdout_counts


def compute_split_sizes(
    sizes: dict[int, int], holdout_fraction: Fraction, num_folds: int
) -> dict[int, list[int]]:
    """Return, per class, the number of customers in the holdout followed by the number in each fold.

    Remainders are assigned round-robin, continuing across classes, so total fold sizes also differ by at most one.
    """
    split_sizes, offset = {}, 0
    for label, holdout_count in allocate_holdout_counts(
        sizes, holdout_fraction
    ).items():
        base_size, remainder = divmod(sizes[label] - holdout_count, num_folds)
        split_sizes[label] = [
            holdout_count,
            *(
                base_size + ((fold - offset) % num_folds < remainder)
                for fold in range(num_folds)
            ),
        ]
        offset += remainder
    return split_sizes


@dataclass(frozen=True)
class StratifiedSplit:
    """A stratified holdout and folds of exact sizes, defined by cut points on a seeded hash of the id.

    A customer's class is its maximum response. ``cuts`` holds, per class, the highest hash in the holdout and in every
    fold but the last. The hash is one-to-one on 64-bit ids, so no two customers tie.
    """

    customers: DataFrame
    cuts: dict[int, list[int | None]]
    seed: int

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        holdout_fraction: Fraction = HOLDOUT_FRACTION,
        num_folds: int = NUM_FOLDS,
        seed: int = SEED,
    ) -> "StratifiedSplit":
        label_aggs = [
            F.expr(f"max({LABEL}) AS {LABEL}"),
            F.expr(f"min({LABEL}) AS _lowest"),
        ]
        customers_df = materialize(labelled_df.groupBy(ID).agg(*label_aggs))
        split_sizes = compute_split_sizes(
            class_sizes(customers_df), holdout_fraction, num_folds
        )
        end_positions = {
            label: [total - 1 for total in accumulate(sizes[:-1])]
            for label, sizes in split_sizes.items()
        }
        positions = [f"{end}L" for end in chain(*end_positions.values())]
        cut_rows = (
            order_statistics(
                customers_df, _id_hash_sql(seed), positions, [LABEL]
            ).collect()
            if positions
            else []
        )
        return cls(
            customers_df,
            {
                row[LABEL]: [row.value_at.get(end) for end in end_positions[row[LABEL]]]
                for row in cut_rows
            },
            seed,
        )

    def assignment(self) -> DataFrame:
        """Return one row per id with its class, ``split`` and ``fold`` (null in the holdout)."""
        return self._assign(self.customers.select(ID, LABEL), LABEL)

    def transform(self, labelled_df: DataFrame) -> DataFrame:
        """Add the ``split`` and ``fold`` of each row's customer, without shuffling the rows.

        Each row's own response is used as its customer's class. That misassigns only ids with conflicting responses
        whose hash also falls in the narrow gap between the two classes' cut points. A lookup join corrects these few.
        """
        misassigned_df = self.customers.filter(
            f"{self._part(LABEL)} <> {self._part('_lowest')}"
        )
        class_overrides = SizedTable.of(
            misassigned_df.selectExpr(ID, f"{LABEL} AS _class")
        )
        if class_overrides.rows.isEmpty():
            return self._assign(labelled_df, LABEL)
        return self._assign(
            class_overrides.join_to(labelled_df, ID, "left"),
            f"coalesce(_class, {LABEL})",
        ).drop("_class")

    def _part(self, label: str) -> str:
        """Build SQL counting the cut points below the row's hash: 0 for the holdout, 1 for the first fold, etc."""
        bucket_exprs = {
            class_label: " + ".join(
                "1" if cut is None else f"IF({_id_hash_sql(self.seed)} > {cut}L, 1, 0)"
                for cut in cuts
            )
            for class_label, cuts in self.cuts.items()
        }
        return _value_by_class_sql(bucket_exprs, label=label)

    def _assign(self, df: DataFrame, label: str) -> DataFrame:
        return df.selectExpr("*", f"{self._part(label)} AS _part").selectExpr(
            "* EXCEPT (_part)",
            f"IF(_part = 0, '{HOLDOUT}', '{FIT}') AS {SPLIT}",
            f"IF(_part = 0, NULL, _part - 1L) AS {FOLD}",
        )


def with_split(
    labelled_df: DataFrame,
    holdout_fraction: Fraction = HOLDOUT_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add the ``split`` and ``fold`` of each row's customer, with enough partitions for iterative model fitting."""
    split, partitioned_df = run_concurrently(
        labelled_df.sparkSession,
        lambda: StratifiedSplit.fit(labelled_df, holdout_fraction, num_folds, seed),
        lambda: ensure_min_partitions(labelled_df),
    )
    return split.transform(partitioned_df)


def with_folds(
    labelled_df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add the ``fold`` of each row's customer, with no holdout."""
    return with_split(labelled_df, Fraction(0), num_folds, seed).drop(SPLIT)


def bounded_sample(
    df: DataFrame, limit: int = SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``min(limit, n)`` rows uniformly without replacement, treating duplicates as separate rows.

    Each row gets a pseudorandom key from its digest and copy number, and the rows with the lowest keys are selected.
    Only digests are shuffled.
    """
    row_count = df.count()
    if row_count <= limit:
        return df
    hashed_df = df.withColumn("_digest", row_digest(df.columns))
    digest_counts_df = count_duplicates(hashed_df.select("_digest"))
    unique_df = digest_counts_df.filter("_copies = 1").withColumnRenamed(
        "_copies", "_copy"
    )
    sample_keys_df = unique_df.unionByName(
        expand_duplicates(digest_counts_df.filter("_copies > 1"))
    ).selectExpr(
        "_digest", f"shiftrightunsigned(xxhash64({seed}, _digest, _copy), 1) AS _lot"
    )
    # Prefilter to about twice the sample size before the top-k. The probability of keeping too few is below 1e-50.
    candidates_df = sample_keys_df.filter(
        f"_lot <= {min(2**63 - 1, 2**63 * (2 * limit + 200) // row_count)}L"
    )
    selected_df = (
        candidates_df.orderBy("_lot", "_digest")
        .limit(limit)
        .groupBy("_digest")
        .agg(F.expr("count(*) AS _wins"))
    )
    sampled_df = SizedTable.of(selected_df).join_to(hashed_df, "_digest").distinct()
    return sampled_df.withColumn(
        "_copy", F.expr("explode(sequence(1L, _wins))")
    ).select(*df.columns)


def _id_hash_sql(seed: int) -> str:
    return f"xxhash64({seed}, {ID})"


def _value_by_class_sql(
    values: dict[int, object], default: object = 0, label: str = LABEL
) -> str:
    return f"IF({label} = 1, {values.get(1, default)}, {values.get(0, default)})"
