"""Human-readable customer segments based on ordered business rules. The first matching rule applies."""

from pyspark.sql import Column

from offerrank.functions.values import case_when
from offerrank.schema import OPPORTUNITY_SEGMENT, RISK_SEGMENT

UNINSURED = "previously_insured = 0"
DAMAGED = "(vehicle_damage <=> 'Yes')"

# Conditions and segment names, in order of precedence.
RISK_RULES = (
    (f"{UNINSURED} AND {DAMAGED}", "Protection Gap with Damage History"),
    (
        f"{UNINSURED} AND vehicle_age IN ('1-2 Year', '> 2 Years')",
        "Uninsured Multi-Year Vehicle",
    ),
    (UNINSURED, "Uninsured Prospect"),
    (f"previously_insured = 1 AND NOT {DAMAGED}", "Existing Vehicle Cover Signal"),
)
OPPORTUNITY_RULES = (
    (f"{UNINSURED} AND {DAMAGED} AND age >= 30 AND age <= 60", "Priority"),
    (f"{UNINSURED} AND {DAMAGED}", "High"),
    (UNINSURED, "Nurture"),
    (DAMAGED, "Monitor"),
)


def risk_segment() -> Column:
    """Classify customers by vehicle risk exposure."""
    return case_when(RISK_RULES, "Standard Relationship")


def opportunity_segment() -> Column:
    """Classify customers by sales opportunity, using heuristics rather than a model."""
    return case_when(OPPORTUNITY_RULES, "Low")


def segment_columns() -> dict[str, Column]:
    """Return both segment expressions as a mapping for ``withColumns``."""
    return {RISK_SEGMENT: risk_segment(), OPPORTUNITY_SEGMENT: opportunity_segment()}
