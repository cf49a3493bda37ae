"""Model inputs derived from account features and contact attributes.

Numeric features are clipped to a plausible range so that outliers, such as a reseller's bill, cannot distort a model.
They are centred on a typical value, which is also the implicit imputation for missing values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignmart.functions.text import as_column

# A contract with at most this many months left is up for renewal.
RENEWAL_MONTHS = 2

# Bin width for the bucketed versions of log-scaled spend and usage.
BAND_WIDTH = 0.5


def finite_or_null(col_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinity with null."""
    value = F.col(col_name).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def cross_categories(*values: Column | str) -> Column:
    """Build a categorical feature cross of the given columns, treating null as its own category."""
    return F.concat_ws(
        "|",
        *(F.coalesce(as_column(value).cast("string"), F.lit("?")) for value in values),
    )


def loyalty_inputs() -> dict[str, Column]:
    """Return the loyalty features: tenure, contract, complaints and broadband status."""
    months_left = _clip("contract_months_left", 0, 36)
    return {
        "tenure": F.ln(_clip("tenure_months", 1, 600) / 45),
        "contract_left": (months_left - 9) / 12,
        "up_for_renewal": months_left <= RENEWAL_MONTHS,
        "complaints": _clip("complaints_90d", 0, 5),
        "broadband": cross_categories("bb_product_status"),
    }


def usage_inputs() -> dict[str, Column]:
    """Return the log-scaled spend and data usage features."""
    return {
        "spend": F.ln(_clip("monthly_spend", 5, 150) / 30),
        "usage": F.ln(_clip("data_usage_gb", 0.1, 300) / 7) / 2,
    }


def product_inputs() -> dict[str, Column]:
    """Return the product affinity features, including ``product_name`` crossed with segment, spend and usage."""
    usage = usage_inputs()
    binned = {
        f"product_{name}": cross_categories("product_name", F.floor(value / BAND_WIDTH))
        for name, value in usage.items()
    }
    return {
        "product": cross_categories("product_name"),
        "product_segment": cross_categories("product_name", "segment"),
        "product_mobile": cross_categories("product_name", "mob_gsm_service_status"),
        **binned,
        **usage,
        **loyalty_inputs(),
    }


def contact_inputs() -> dict[str, Column]:
    """Return the product affinity features plus the contact's channel and offer."""
    return {
        "channel": cross_categories("marketing_channel"),
        "offer": cross_categories("offer_name"),
        **product_inputs(),
    }


def _clip(col_name: str, low: float, high: float) -> Column:
    return F.when(
        finite_or_null(col_name).isNotNull(),
        F.least(F.greatest(F.col(col_name).cast("double"), F.lit(low)), F.lit(high)),
    )
