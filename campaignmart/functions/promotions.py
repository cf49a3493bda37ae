"""Business rules for promotions: data allowances, mobile tiers and the broadband group."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignmart.domain import LIVE
from campaignmart.functions.text import (
    as_column,
    is_missing,
    default_if_missing,
    strip_to_number,
    strip_tokens,
)

# Allowance labels look like D-6GB or D-UNL.
LABEL_TOKENS = ("D-", "GB")
UNLIMITED = "UNL"

# Plan types. Handset and multi-SIM plans each have their own tier; SIM-only plans are tiered by allowance.
SIM_ONLY = "SIM Only"
HANDSET = "Handset"
MULTI_SIM = "Multi SIM only"

# SIM-only tiers, and the minimum allowance in GB for the medium and high tiers.
LOW = "SIMO_LOW"
MEDIUM = "SIMO_MED"
HIGH = "SIMO_HIGH"
MEDIUM_MIN_GB = 2
HIGH_MIN_GB = 10

TIERS = (LOW, MEDIUM, HIGH, HANDSET, MULTI_SIM)

# Sentinel value that upstream systems use for an unknown tier.
NO_TIER = "NONE"


def allowance_gb(label: Column | str) -> Column:
    """Parse the allowance in GB from a label, or return null if it is not numeric."""
    return strip_to_number(label, LABEL_TOKENS)


def allowance_kind(label: Column | str) -> Column:
    """Classify an allowance label as ``MISSING``, ``UNLIMITED``, ``NUMBER`` or ``INVALID``."""
    stripped = strip_tokens(label, LABEL_TOKENS)
    return (
        F.when(is_missing(stripped), "MISSING")
        .when(stripped == UNLIMITED, "UNLIMITED")
        .when(allowance_gb(label).isNotNull(), "NUMBER")
        .otherwise("INVALID")
    )


def promotion_tier(plan_type: Column | str, label: Column | str) -> Column:
    """Derive a promotion's tier from its plan type and allowance, or return null if no tier applies."""
    plan_type = as_column(plan_type)
    gigabytes = allowance_gb(label)
    sim_only_tier = (
        F.when(
            (gigabytes >= HIGH_MIN_GB)
            | (strip_tokens(label, LABEL_TOKENS) == UNLIMITED),
            HIGH,
        )
        .when(gigabytes >= MEDIUM_MIN_GB, MEDIUM)
        .when(gigabytes.isNotNull(), LOW)
    )
    return (
        F.when(plan_type == SIM_ONLY, sim_only_tier)
        .when(plan_type.contains(HANDSET), HANDSET)
        .when(plan_type == MULTI_SIM, MULTI_SIM)
    )


def is_live(status: Column | str) -> Column:
    """Return true if the service is live. The result is never null."""
    return as_column(status).eqNullSafe(LIVE)


def lacks_tier(recorded_tier: Column | str) -> Column:
    """Return true if the recorded tier is null, empty or ``NONE``. The result is never null."""
    return default_if_missing(recorded_tier, NO_TIER) == NO_TIER


def repaired_tier(
    recorded_tier: Column | str, status: Column | str, derived_tier: Column | str
) -> Column:
    """Fill a live service's missing tier with its promotion's tier, if any; otherwise keep the recorded value."""
    return F.coalesce(
        F.when(lacks_tier(recorded_tier) & is_live(status), as_column(derived_tier)),
        recorded_tier,
    )


def backfilled_group(
    recorded: Column | str, status: Column | str, current: Column | str
) -> Column:
    """Backfill a live service's missing broadband group with the current group, even if that is null.

    Unlike in mobile tier repair, ``NONE`` is not treated as missing.
    """
    return F.when(is_missing(recorded) & is_live(status), as_column(current)).otherwise(
        as_column(recorded)
    )
