"""Target-encode high-cardinality codes with their smoothed response rate, out of fold for training rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.errors import NotFittedError
from offerrank.functions.values import sql_double, sql_text
from offerrank.operators.joins import SizedTable
from offerrank.schema import CODE_COLUMNS, FOLD, LABEL
from offerrank.sources.files import read_json, write_json
from offerrank.sources.scratch import write_parquet

SMOOTHING = 20.0
# Constant column that puts all rows in one category, whose counts give the global prior.
GLOBAL_GROUP = "everybody"
_NO_FOLD = -1


def encoded_name(column: str) -> str:
    return f"{column}_response_rate_te"


def aggregate_category_counts(
    labelled_df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count customers and responders per column and non-null category, plus ``GLOBAL_GROUP``. Supports streaming."""
    with_global_df = labelled_df.withColumn(GLOBAL_GROUP, F.lit(""))
    unpivoted_df = with_global_df.unpivot(
        [*group_cols, LABEL], [*columns, GLOBAL_GROUP], "column_name", "category"
    )
    return (
        unpivoted_df.filter("category IS NOT NULL")
        .groupBy("column_name", "category", *group_cols)
        .agg(F.expr("count(*) AS customers"), F.expr(f"sum({LABEL}) AS responders"))
    )


def build_encoding_map(
    counts_df: DataFrame, prior: float | None, smoothing: float = SMOOTHING
) -> DataFrame:
    """Add the prior and smoothed rate to ``aggregate_category_counts`` output, with ``smoothing`` as a pseudo-count."""
    return counts_df.selectExpr(
        "column_name",
        "category",
        "customers",
        "responders",
        f"{sql_double(prior)} AS prior",
        f"{_smoothed_rate_sql(prior, smoothing)} AS encoded_value",
    )


def _smoothed_rate_sql(prior: float | None, smoothing: float) -> str:
    weight = sql_double(smoothing)
    return (
        f"try_divide(responders + {weight} * {sql_double(prior)}, customers + {weight})"
    )


@dataclass(frozen=True)
class TargetEncoder:
    """Target encoder that adds ``<column>_response_rate_te`` for each of ``columns``.

    ``counts`` holds the out-of-fold counts per category and fold, with the totals over all rows under fold -1.
    Subtracting each fold from its category's totals is equivalent to refitting per fold, but takes a single pass.
    The same pass computes the prior and ``class_sizes``; ``class_sizes`` is not saved.
    """

    columns: tuple[str, ...] = CODE_COLUMNS
    smoothing: float = SMOOTHING
    prior: float | None = None
    counts: SizedTable | None = None
    class_sizes: dict[int, int] | None = None

    def fit(self, labelled_df: DataFrame) -> "TargetEncoder":
        """Fit on labelled rows. A ``fold`` column, if present, enables out-of-fold encoding of those rows."""
        counts_df = (
            self._fold_counts(labelled_df)
            if FOLD in labelled_df.columns
            else self._whole_counts(labelled_df)
        )
        counts_table = SizedTable.of(counts_df)
        is_global = F.col("column_name") == GLOBAL_GROUP
        totals = (
            counts_table.rows.filter(is_global).filter(f"{FOLD} = {_NO_FOLD}").first()
        )
        class_sizes = (
            {0: totals.customers - totals.responders, 1: totals.responders}
            if totals
            else {}
        )
        return replace(
            self,
            prior=totals.responders / totals.customers if totals else None,
            counts=counts_table.narrow(lambda df: df.filter(~is_global)),
            class_sizes={label: size for label, size in class_sizes.items() if size},
        )

    def mapping(self) -> DataFrame:
        """Return the encodings fitted on all rows, one row per column and category."""
        return build_encoding_map(
            self._fitted_counts().rows.filter(f"{FOLD} = {_NO_FOLD}"),
            self.prior,
            self.smoothing,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode rows that were not used for fitting. Null and unseen categories fall back to the prior."""
        return self._encode(df, f"{_NO_FOLD}L")

    def transform_out_of_fold(self, df: DataFrame) -> DataFrame:
        """Encode training rows using the other folds. Rows with a null ``fold`` are encoded as in ``transform``."""
        return self._encode(df, f"coalesce({FOLD}, {_NO_FOLD}L)")

    def save(self, spark: SparkSession, folder: str) -> None:
        write_parquet(
            self._fitted_counts().rows.hint("rebalance"), f"{folder}/encoding_counts"
        )
        metadata = {
            "columns": self.columns,
            "smoothing": self.smoothing,
            "prior": self.prior,
        }
        write_json(spark, f"{folder}/target_encoder.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TargetEncoder":
        metadata = read_json(spark, f"{folder}/target_encoder.json")
        counts = SizedTable.of(spark.read.parquet(f"{folder}/encoding_counts"))
        return cls(
            tuple(metadata["columns"]), metadata["smoothing"], metadata["prior"], counts
        )

    def _fitted_counts(self) -> SizedTable:
        if self.counts is None:
            raise NotFittedError("Fit the target encoder before encoding")
        return self.counts

    def _whole_counts(self, labelled_df: DataFrame) -> DataFrame:
        return aggregate_category_counts(labelled_df, self.columns).withColumn(
            FOLD, F.expr(f"{_NO_FOLD}L")
        )

    def _fold_counts(self, labelled_df: DataFrame) -> DataFrame:
        totals_df = (
            aggregate_category_counts(labelled_df, self.columns, [FOLD])
            .groupBy("column_name", "category")
            .agg(
                F.expr("sum(customers) AS customers"),
                F.expr("sum(responders) AS responders"),
                F.expr(
                    f"collect_list(struct(BIGINT({FOLD}) AS fold, customers, responders)) AS folds"
                ),
            )
        )
        empty_fold = f"struct({_NO_FOLD}L AS fold, 0L AS customers, 0L AS responders)"
        return totals_df.withColumn(
            "left_out", F.expr(f"explode(concat(folds, array({empty_fold})))")
        ).selectExpr(
            "column_name",
            "category",
            "customers - left_out.customers AS customers",
            "responders - left_out.responders AS responders",
            f"left_out.fold AS {FOLD}",
        )

    def _encode(self, df: DataFrame, fold_expr: str) -> DataFrame:
        for column in self.columns:
            join_condition = F.expr(f"{column} = _category AND {fold_expr} = _fold")
            joined_df = self._rates(column).join_to(df, join_condition, "left")
            encoded_expr = (
                f"coalesce(_rate, {sql_double(self.prior)}) AS {encoded_name(column)}"
            )
            df = joined_df.selectExpr(
                "* EXCEPT (_category, _fold, _rate)", encoded_expr
            )
        return df

    def _rates(self, column: str) -> SizedTable:
        return self._fitted_counts().narrow(
            lambda df: df.filter(f"column_name = {sql_text(column)}").selectExpr(
                "category AS _category",
                f"{FOLD} AS _fold",
                f"{_smoothed_rate_sql(self.prior, self.smoothing)} AS _rate",
            )
        )
