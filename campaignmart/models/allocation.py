"""Build next week's contact plan by assigning one offer and one channel to each account.

Only channels have capacity constraints, so each account gets its best offer. Channel allocation is a transportation
problem with many accounts and few channels, solved through its dual. Each constrained channel has a shadow price, in
expected conversions, that is raised until demand no longer exceeds capacity. Each channel is then filled, strictly
within capacity, with the accounts that have the highest marginal gain over their next-best option.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, FEATURE_ACCOUNT, SALES_PRODUCTS
from campaignmart.errors import ConvergenceWarning
from campaignmart.functions.measures import holds
from campaignmart.models.conversion import fit_conversion
from campaignmart.models.logistic import PropensityModel
from campaignmart.operators.layout import union_all
from campaignmart.operators.ordering import bottom_k_condition, get_latest_per_key
from campaignmart.operators.skew import coalesce_scan
from campaignmart.plans.consent.extract import CALL_ORDER, has_consent, get_latest_calls
from campaignmart.sources.scratch import materialize

# Weekly capacity of each channel, as a fraction of all accounts.
CHANNEL_SHARES = {"CALL": 0.05, "APP": 0.15, "SMS": 0.25, "MAIL": 0.10, "EMAIL": 1.0}

# Channels that require the account to have opted in on its latest consent call.
CONSENT_CHANNELS = ("CALL",)

# Number of equal-width bins in the histogram of gains around a price.
BAND_BINS = 1000

# Below this many accounts, a quantile over all gains costs no more than the histogram.
MIN_BANDED_ACCOUNTS = 200_000


def capacities_from_shares(
    features: DataFrame, shares: Mapping[str, float] = CHANNEL_SHARES
) -> dict[str, int]:
    """Convert each channel's share of all accounts to an absolute capacity."""
    n_accounts = features.count()
    return {
        name: int(Decimal(str(share)) * n_accounts) for name, share in shares.items()
    }


def booked_capacities(bookings: DataFrame, week_end: date) -> dict[str, int]:
    """Return each channel's capacity for the week as the sum of its positive booked contact limits."""
    is_applicable = (F.col("week_end") == week_end) & (F.col("contact_limit") > 0)
    valid_bookings = bookings.filter(
        is_applicable & F.col("marketing_channel").isin(*CHANNEL_SHARES)
    )
    return dict.fromkeys(CHANNEL_SHARES, 0) | dict(
        valid_bookings.groupBy("marketing_channel").sum("contact_limit").collect()
    )


def plan_contacts(
    responses: DataFrame,
    features: DataFrame,
    calls: DataFrame,
    capacities: Mapping[str, int],
    consent_channels: Sequence[str] = CONSENT_CHANNELS,
) -> DataFrame:
    """Return one row per account with its product, offer, channel, consent flag and ``expected_conversion``.

    If no eligible channel has capacity left, the account gets a null channel and an expected conversion of 0.
    """
    sales = responses.filter(F.col("product_name").isin(*SALES_PRODUCTS))
    model = fit_conversion(sales, features)
    latest_calls = get_latest_calls(
        calls.select(ACCOUNT, *CALL_ORDER, "call_consent_outcome_cd"), ACCOUNT
    )
    consent = latest_calls.select(
        F.col(ACCOUNT).alias(FEATURE_ACCOUNT), has_consent().alias("has_consent")
    )
    best_offers = (
        _select_best_offers(model, sales, features)
        .join(consent, FEATURE_ACCOUNT, "left")
        .fillna({"has_consent": False})
    )

    channel = F.col("marketing_channel")
    scored = model.score(
        best_offers.withColumn("marketing_channel", F.explode(F.lit(list(capacities))))
    )
    offer_key = [FEATURE_ACCOUNT, "product_name", "offer_name"]
    channel_scores = materialize(
        scored.withColumn(
            "score",
            F.when(
                F.col("has_consent") | ~channel.isin(*consent_channels), F.col("score")
            ),
        )
        .groupBy(*offer_key, "has_consent")
        .agg(
            *(
                F.max(F.when(channel == name, F.col("score"))).alias(name)
                for name in capacities
            )
        )
    )
    return assign_channels(channel_scores, capacities).select(
        *offer_key, channel, "has_consent", "expected_conversion"
    )


def assign_channels(
    channel_scores: DataFrame,
    capacities: Mapping[str, int],
    tolerance: float = 2e-4,
    max_updates: int = 200,
) -> DataFrame:
    """Add each account's ``marketing_channel`` and ``expected_conversion``, subject to channel capacities.

    ``channel_scores`` has one row per account and one column per channel, null where the account is ineligible. It is
    only scanned, because allocating a channel reduces to a single threshold on the accounts' gains.

    Prices are updated until all change by less than ``tolerance``. If ``max_updates`` is reached first, a
    :class:`ConvergenceWarning` is issued; the plan still respects the capacities but may be suboptimal.
    """
    n_accounts = channel_scores.count()
    constrained = {
        name: capacity for name, capacity in capacities.items() if capacity < n_accounts
    }
    shares = {name: capacity / n_accounts for name, capacity in constrained.items()}
    prices = _find_clearing_prices(
        channel_scores, n_accounts, list(capacities), shares, tolerance, max_updates
    )

    channel = F.col("marketing_channel")
    plan = channel_scores.withColumn("marketing_channel", F.lit(None).cast("string"))
    for name in sorted(constrained, key=prices.get, reverse=True):
        gain = _marginal_gain(name, prices)
        is_candidate = channel.isNull() & holds(gain > 0)
        within_capacity = bottom_k_condition(
            plan.filter(is_candidate),
            F.struct(-gain, FEATURE_ACCOUNT),
            constrained[name],
        )
        plan = plan.withColumn(
            "marketing_channel",
            F.coalesce(channel, F.when((gain > 0) & within_capacity, name)),
        )
        del prices[name]

    best_unconstrained = F.array_max(F.array(F.lit(0.0), *prices))
    final_channel = F.coalesce(
        channel, *(F.when(F.col(name) == best_unconstrained, name) for name in prices)
    )
    expected_conversion = F.coalesce(
        *(F.when(channel == name, F.col(name)) for name in capacities), F.lit(0.0)
    )
    return plan.withColumn("marketing_channel", final_channel).withColumn(
        "expected_conversion", expected_conversion
    )


def _select_best_offers(
    model: PropensityModel, sales: DataFrame, features: DataFrame
) -> DataFrame:
    """Return each account's features with its highest-scoring product and offer.

    An offer has the same effect on every account's log-odds, so each product has a single best offer and only the nine
    sales products need to be scored per account.
    """
    catalogue = (
        sales.select("product_name", "offer_name")
        .filter(F.col("offer_name") != "")
        .distinct()
    )
    baseline_scores = model.score(
        union_all([catalogue, _with_null_channel(features).limit(0)])
    )
    best_per_product = get_latest_per_key(
        baseline_scores, ["product_name"], ["score", "offer_name"]
    )
    offers = [
        list(offer)
        for offer in best_per_product.select("product_name", "offer_name").collect()
    ]

    candidates = features.withColumn(
        "offer", F.explode_outer(F.lit(offers).cast("array<array<string>>"))
    )
    candidates = candidates.withColumns(
        {"product_name": F.col("offer")[0], "offer_name": F.col("offer")[1]}
    )
    scored = model.score(_with_null_channel(candidates)).drop(
        "offer", "marketing_channel"
    )
    return get_latest_per_key(
        scored, [FEATURE_ACCOUNT], ["score", "product_name"]
    ).drop("score")


def _with_null_channel(df: DataFrame) -> DataFrame:
    return df.withColumn("marketing_channel", F.lit(None).cast("string"))


def _marginal_gain(channel: str, prices: Mapping[str, float]) -> Column:
    """Return the channel's score minus the best price-adjusted alternative, where no contact counts as 0."""
    alternatives = ", ".join(
        f"`{name}` - {price!r}D" for name, price in prices.items() if name != channel
    )
    return F.expr(f"`{channel}` - greatest(0D, {alternatives or 'NULL'})")


def _find_clearing_prices(
    channel_scores: DataFrame,
    n_accounts: int,
    channels: Sequence[str],
    shares: Mapping[str, float],
    tolerance: float,
    max_updates: int,
) -> dict[str, float]:
    """Find prices at which demand for each channel in ``shares`` is roughly at or below its share of the accounts.

    Gains change by no more than the prices do, so each price change is bounded by the other prices' changes in the
    previous update. After the first update, a histogram over that narrow band can replace a quantile over all gains.
    """
    prices = dict.fromkeys(channels, 0.0)
    if not shares:
        return prices
    channel_scores = coalesce_scan(channel_scores)
    bands = {}
    ranks = {
        name: n_accounts - math.ceil((1 - share) * n_accounts)
        for name, share in shares.items()
    }
    for _ in range(max_updates):
        gains = channel_scores.select(
            *(
                F.greatest(_marginal_gain(name, prices), F.lit(0.0)).alias(name)
                for name in shares
            )
        )
        new_prices = _marginal_gains_within(gains, ranks, bands) if bands else {}
        if unresolved_shares := {
            name: share for name, share in shares.items() if name not in new_prices
        }:
            new_prices |= _marginal_gains(gains, unresolved_shares)
        deltas = [new_prices[name] - prices[name] for name in shares]
        prices |= new_prices
        if all(abs(delta) < tolerance for delta in deltas):
            return prices
        low_offset, high_offset = (
            min(0, *deltas) - tolerance,
            max(0, *deltas) + tolerance,
        )
        if n_accounts >= MIN_BANDED_ACCOUNTS and low_offset < high_offset:
            bands = {
                name: (prices[name] + low_offset, prices[name] + high_offset)
                for name in shares
            }
    warnings.warn(
        f"The channel prices did not converge in {max_updates} updates",
        ConvergenceWarning,
        stacklevel=3,
    )
    return prices


def _marginal_gains(gains: DataFrame, shares: Mapping[str, float]) -> dict[str, float]:
    """Return the approximate ``1 - share`` quantile of each channel's gains."""
    quantiles = (
        F.percentile_approx(name, 1 - share).alias(name)
        for name, share in shares.items()
    )
    return gains.agg(*quantiles).first().asDict()


def _marginal_gains_within(
    gains: DataFrame, ranks: Mapping[str, int], bands: Mapping[str, tuple[float, float]]
) -> dict[str, float]:
    """Estimate each channel's gain at the given rank (zero-based, descending) from a histogram over its band.

    A channel is omitted if that gain falls outside its band.
    """
    stack_args = ", ".join(
        f"{index}, `{name}`, (`{name}` - {low!r}D) * {BAND_BINS / (high - low)!r}D"
        for index, (name, (low, high)) in enumerate(bands.items())
    )
    histogram = (
        gains.selectExpr(f"stack({len(bands)}, {stack_args}) AS (channel, gain, place)")
        .filter("gain > 0 AND place >= 0")
        .groupBy("channel", F.expr(f"int(least(place, {BAND_BINS}))"))
        .agg(F.count("*"), F.min("gain"), F.max("gain"))
    )
    channels, ranks, thresholds = list(bands), dict(ranks), {}
    for index, bin_index, count, min_gain, max_gain in sorted(
        histogram.collect(), reverse=True
    ):
        name = channels[index]
        if 0 <= ranks[name] < count and bin_index < BAND_BINS:
            thresholds[name] = max_gain if 2 * ranks[name] < count else min_gain
        ranks[name] -= count
    return thresholds | {
        name: 0.0 for name, (low, _) in bands.items() if low <= 0 <= ranks[name]
    }
