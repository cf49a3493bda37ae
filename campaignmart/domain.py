"""Domain constants shared across jobs: products, key columns and codes."""

# Products processed by the weekly jobs. Sales products can be offered to a customer;
# the others identify retention and base campaigns.
SALES_PRODUCTS = (
    "Mobile",
    "TV",
    "Family Sim",
    "Sport",
    "Broadband",
    "Fibre",
    "Handsets",
    "SIMO",
    "G Fast",
)
LISTED_PRODUCTS = (
    *SALES_PRODUCTS,
    "BB_CHURN",
    "SIM_CHURN",
    "HANDSET_CHURN",
    "LIVE_BAC",
)

# Billing account key column in the fact tables and the feature tables, respectively.
ACCOUNT = "billing_account_key"
FEATURE_ACCOUNT = "bill_accnt_key"

# Composite keys for a campaign wave and a contact. Restatements of a contact share the same merge key.
WAVE_KEY = ("product_name", "campaign_id", "wave_id")
MERGE_KEY = ("product_name", "campaign_id", "treatment_id", "wave_id", ACCOUNT)

# General-purpose attribute columns on a response.
ATTRIBUTE_SLOTS = tuple(f"x_attr_{slot}" for slot in range(1, 26))

# Feature columns describing an account's broadband and mobile services.
SERVICE_COLUMNS = (
    "bb_product_status",
    "bb_promotion_group_curr",
    "mob_gsm_service_status",
    "mob_promotion_key",
)

# Service status codes, and the call outcome code recorded when a contact gives consent.
LIVE = "L"
CEASED = "C"
CONSENT_GIVEN = "OC080"

# Values of a response's conversion column when the outcome is known.
CONVERTED = "Y"
NOT_CONVERTED = "N"

DEFAULT_PRODUCT = "SIMO"
DEFAULT_SEED = 42
