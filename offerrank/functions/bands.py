"""Age, premium and tenure bands."""

from dataclasses import dataclass

from pyspark.sql import Column

from offerrank.functions.values import case_when

UNKNOWN_BAND = "nan"


@dataclass(frozen=True)
class BandSpec:
    """Band definitions for one column. Upper limits are inclusive, and the last band is unbounded."""

    column: str
    limits: tuple[float, ...]
    labels: tuple[str, ...]
    known_above: float | None = None

    def label(self) -> Column:
        """Return the band label, or ``UNKNOWN_BAND`` for null, NaN and values at or below ``known_above``."""
        unknown_condition = f"{self.column} IS NULL OR isnan({self.column})"
        if self.known_above is not None:
            unknown_condition += f" OR {self.column} <= {self.known_above}"
        return case_when(
            [(unknown_condition, UNKNOWN_BAND), *self._rules()], self.labels[-1]
        )

    def report_label(self) -> Column:
        """Return the band label for business reports, which have no unknown band and put missing values in the last."""
        return case_when(self._rules(), self.labels[-1])

    def _rules(self) -> list[tuple[str, str]]:
        bounded_bands = zip(self.limits, self.labels[:-1], strict=True)
        return [(f"{self.column} <= {limit}", label) for limit, label in bounded_bands]


# Band limits and labels, keyed by derived column name.
BANDS = {
    "age_group": BandSpec(
        "age",
        (25, 35, 45, 55, 65),
        ("18-25", "26-35", "36-45", "46-55", "56-65", "66+"),
        0,
    ),
    "premium_band": BandSpec(
        "annual_premium",
        (20_000, 35_000, 50_000, 75_000),
        ("Low", "Core", "Upper Core", "High", "Premium"),
    ),
    "vintage_band": BandSpec(
        "vintage",
        (60, 120, 180, 240),
        ("0-60d", "61-120d", "121-180d", "181-240d", "241d+"),
    ),
}


def band_columns() -> dict[str, Column]:
    """Return the three band expressions as a mapping for ``withColumns``."""
    return {name: spec.label() for name, spec in BANDS.items()}
