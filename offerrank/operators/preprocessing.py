"""Impute missing values, scale numeric features and encode categorical features.

The corresponding MLlib stages behave differently: ``Imputer`` and ``RobustScaler`` use approximate quantiles, the
scaler zeroes a column whose quartiles are equal, and ``StringIndexer`` collects every level to the driver.
"""

import math
from dataclasses import asdict, astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.errors import NotFittedError
from offerrank.functions.values import (
    typed_literal,
    is_finite_sql,
    sql_double,
    sql_text,
)
from offerrank.operators.joins import SizedTable
from offerrank.operators.ordering import rank_sized_table
from offerrank.operators.quantiles import value_counts
from offerrank.operators.selection import order_statistics
from offerrank.session import cached, create_local_dataframe
from offerrank.sources.files import read_json, write_json
from offerrank.sources.scratch import write_parquet

MAX_INLINE_LEVELS = 32


@dataclass(frozen=True)
class ScalingParams:
    """Fitted scaling parameters for one numeric feature. Quartiles are computed after median imputation."""

    feature: str
    filled_rows: int
    median: float = 0.0
    q1: float = 0.0
    q3: float = 0.0

    @property
    def divisor(self) -> float:
        """The interquartile range, or 1 if it is 0, so that sparse flags are preserved."""
        return self.q3 - self.q1 or 1.0


@dataclass(frozen=True)
class NumericScaler:
    """Scales each feature to ``(value - median) / divisor``. Missing values become 0."""

    features: tuple[str, ...]
    scalings: tuple[ScalingParams, ...] | None = None

    def fit(self, customers: DataFrame) -> "NumericScaler":
        """Compute medians and quartiles with one ``order_statistics`` call over the value counts of all features.

        Imputation only inserts copies of the median into the sorted values. The value at a position after imputation is
        therefore the median, clamped between the observed values at ``position - missing_count`` and ``position``.
        """
        with cached(value_counts(customers, self.features)) as counts:
            total_count = counts.selectExpr(
                f"coalesce(sum(customers), 0) DIV {len(self.features)}"
            ).first()[0]
            stats = order_statistics(
                counts,
                "value",
                _required_quantile_positions(total_count),
                ["column_name"],
                "customers",
            ).collect()
        params = {
            row.column_name: _compute_scaling_params(
                row.column_name, total_count, row.value_count, row.value_at
            )
            for row in stats
        }
        return replace(
            self,
            scalings=tuple(
                params.get(name, ScalingParams(name, total_count))
                for name in self.features
            ),
        )

    def transform(self, customers: DataFrame) -> DataFrame:
        return customers.withColumns(
            {
                scaling.feature: F.expr(
                    f"IF({is_finite_sql(scaling.feature)}, "
                    f"({scaling.feature} - {sql_double(scaling.median)}) / {sql_double(scaling.divisor)}, 0D)"
                )
                for scaling in self._fitted_scalings()
            }
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, one row per feature."""
        return create_local_dataframe(
            spark,
            [
                (*astuple(scaling), scaling.divisor)
                for scaling in self._fitted_scalings()
            ],
            "feature string, filled_rows bigint, median double, q1 double, q3 double, divisor double",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json(
            spark,
            f"{folder}/numeric_scaler.json",
            {"scalings": list(map(asdict, self._fitted_scalings()))},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NumericScaler":
        scalings = tuple(
            ScalingParams(**params)
            for params in read_json(spark, f"{folder}/numeric_scaler.json")["scalings"]
        )
        return cls(tuple(scaling.feature for scaling in scalings), scalings)

    def _fitted_scalings(self) -> tuple[ScalingParams, ...]:
        if self.scalings is None:
            raise NotFittedError("Fit the numeric scaler before scaling")
        return self.scalings


def _required_quantile_positions(total_count: int) -> list[str]:
    """Return SQL for the positions in a feature's sorted observed values that ``_compute_scaling_params`` needs."""
    positions = {
        round_fn(q * (total_count - 1))
        for q in (0.25, 0.75)
        for round_fn in (math.floor, math.ceil)
    }
    observed_positions = [
        f"{position}L - {offset}"
        for position in sorted(positions)
        for offset in (0, f"({total_count}L - value_count)")
    ]
    return ["(value_count - 1) DIV 2", "value_count DIV 2", *observed_positions]


def _compute_scaling_params(
    feature: str, total_count: int, observed_count: int, value_at: dict[int, float]
) -> ScalingParams:
    missing_count = total_count - observed_count
    low = value_at[(observed_count - 1) // 2]
    high = value_at[observed_count // 2]
    median = low + (high - low) / 2

    def imputed_value_at(position: int) -> float:
        return min(
            max(median, value_at.get(position - missing_count, -math.inf)),
            value_at.get(position, math.inf),
        )

    def quantile(q: float) -> float:
        position = q * (total_count - 1)
        lower = imputed_value_at(math.floor(position))
        upper = imputed_value_at(math.ceil(position))
        return lower + (upper - lower) * (position % 1)

    return ScalingParams(feature, missing_count, median, quantile(0.25), quantile(0.75))


@dataclass(frozen=True)
class CategoryIndex:
    """Ordinal codes for one feature: a literal map for its most frequent levels and a lookup table for the rest."""

    common: dict[str, int]
    gap_code: int
    rare: SizedTable | None


@dataclass(frozen=True)
class CategoryCoder:
    """Encodes each level as its index in code point order. Nulls are imputed with the mode; unseen levels become -1."""

    features: tuple[str, ...]
    levels: DataFrame | None = None
    codes: dict[str, CategoryIndex] | None = None

    def fit(self, customers: DataFrame) -> "CategoryCoder":
        unpivoted = customers.unpivot(
            [], list(self.features), "feature", "level"
        ).filter("level IS NOT NULL")
        counts = SizedTable.of(
            unpivoted.groupBy("feature", "level").agg(F.expr("count(*) AS customers"))
        )
        ranked = rank_sized_table(counts, ["level"], ["feature"], "position")
        return self._with_levels(
            ranked.selectExpr(
                "feature", "level", "customers", "position - 1 AS ordinal_code"
            )
        )

    def _with_levels(self, levels: DataFrame) -> "CategoryCoder":
        """Build a coder from fitted ``feature, level, customers, ordinal_code`` rows.

        ``levels`` can be very large if a feature contains free text.
        """
        table = SizedTable.of(levels)
        frequency_rank = "row_number() OVER (PARTITION BY feature ORDER BY customers DESC, ordinal_code) AS place"
        # Spark applies a filter on row_number before the shuffle, so each task sends only its own top levels.
        top_levels = (
            table.rows.selectExpr("*", frequency_rank)
            .filter(f"place <= {MAX_INLINE_LEVELS + 1}")
            .collect()
        )
        codes = {}
        for feature in self.features:
            feature_levels = sorted(
                (row for row in top_levels if row.feature == feature),
                key=lambda row: row.place,
            )
            codes[feature] = CategoryIndex(
                common={
                    row.level: row.ordinal_code
                    for row in feature_levels[:MAX_INLINE_LEVELS]
                },
                gap_code=feature_levels[0].ordinal_code if feature_levels else -1,
                rare=(
                    _get_feature_levels(table, feature)
                    if len(feature_levels) > MAX_INLINE_LEVELS
                    else None
                ),
            )
        return replace(self, levels=table.rows, codes=codes)

    def transform(self, customers: DataFrame) -> DataFrame:
        codes = self._fitted_codes()
        code_maps = {
            name: typed_literal(index.common, "map<string,bigint>")
            for name, index in codes.items()
        }
        encoded = customers.withColumns(
            {f"_{name}": F.try_element_at(code_maps[name], name) for name in codes}
        )
        for name, index in codes.items():
            if index.rare is not None:
                encoded = _join_rare_level_codes(encoded, name, index.rare)
        output_columns = {
            name: F.expr(
                f"DOUBLE(IF({name} IS NULL, {index.gap_code}, coalesce(_{name}, -1)))"
            )
            for name, index in codes.items()
        }
        return encoded.withColumns(output_columns).drop(*(f"_{name}" for name in codes))

    def table(self) -> DataFrame:
        """Return the fitted codes, one row per feature and level."""
        mode_code_cases = " ".join(
            f"WHEN {sql_text(name)} THEN {index.gap_code}"
            for name, index in self._fitted_codes().items()
        )
        return self.levels.withColumn(
            "fills_gaps", F.expr(f"ordinal_code = CASE feature {mode_code_cases} END")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        write_parquet(self.table().hint("rebalance"), f"{folder}/category_codes")
        write_json(spark, f"{folder}/category_coder.json", {"features": self.features})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CategoryCoder":
        features = read_json(spark, f"{folder}/category_coder.json")["features"]
        return cls(tuple(features))._with_levels(
            spark.read.parquet(f"{folder}/category_codes")
        )

    def _fitted_codes(self) -> dict[str, CategoryIndex]:
        if self.codes is None:
            raise NotFittedError("Fit the category coder before coding")
        return self.codes


def _get_feature_levels(table: SizedTable, feature: str) -> SizedTable:
    """Return the lookup table for one feature's levels.

    Its size is rechecked if needed, so that one high-cardinality feature does not prevent broadcasting the others.
    """
    feature_levels = table.narrow(
        lambda levels: levels.filter(f"feature = {sql_text(feature)}").selectExpr(
            "concat('=', level) AS _level", "ordinal_code AS _rare_code"
        )
    )
    return (
        feature_levels if feature_levels.small else SizedTable.of(feature_levels.rows)
    )


def _join_rare_level_codes(
    encoded: DataFrame, feature: str, levels: SizedTable
) -> DataFrame:
    """Look up codes for levels missing from the literal map.

    All other rows get a placeholder join key that never matches and is distributed evenly to avoid shuffle skew.
    """
    placeholder_key = "''" if levels.small else "STRING(spark_partition_id())"
    join_key = f"IF(_{feature} IS NULL AND {feature} IS NOT NULL, concat('=', {feature}), {placeholder_key}) AS _level"
    joined = levels.join_to(encoded.selectExpr("*", join_key), "_level", "left")
    return joined.selectExpr(
        f"* EXCEPT (_level, _rare_code, _{feature})",
        f"coalesce(_{feature}, _rare_code) AS _{feature}",
    )
