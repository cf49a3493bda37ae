"""Schemas for the warehouse tables and the partner feed.

The two feature tables have no declared schema. Their columns change over time, and the jobs adapt accordingly.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from campaignmart.domain import ATTRIBUTE_SLOTS

TEXT = StringType()
KEY = LongType()
DAY = DateType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RESPONSES = _build_schema(
    response_id=KEY,
    billing_account_key=KEY,
    product_name=TEXT,
    campaign_id=TEXT,
    treatment_id=KEY,
    wave_id=TEXT,
    execution_launch_dt=TIME,
    marketing_channel=TEXT,
    conversion=TEXT,
    received_dt=TIME,
    campaign_name=TEXT,
    treatment_name=TEXT,
    offer_name=TEXT,
    offer_description=TEXT,
    **dict.fromkeys(ATTRIBUTE_SLOTS, TEXT),
)

WEEKLY_SNAPSHOTS = _build_schema(
    snapshot_date=DAY,
    source_table=TEXT,
    billing_account_key=KEY,
    product_name=TEXT,
    campaign_id=TEXT,
    treatment_id=KEY,
    wave_id=TEXT,
    execution_launch_dt=TIME,
    marketing_channel=TEXT,
    conversion=TEXT,
    x_attr_5=TEXT,
    x_attr_13=TEXT,
    bb_product_status=TEXT,
    bb_promotion_group_curr=TEXT,
    mob_gsm_service_status=TEXT,
    mob_promotion_key=KEY,
    monthly_spend=DecimalType(10, 2),
    data_usage_gb=DoubleType(),
)

CONSENT_RESPONSES = _build_schema(
    call_id=KEY,
    contact_key=KEY,
    address_key=KEY,
    telephone_no=TEXT,
    call_consent_validate_flg=TEXT,
    call_consent_outcome_cd=TEXT,
    billing_account_key=KEY,
    call_dt=TIME,
)

# Feed file columns, using the partner's column order and spelling.
FEED_FILE = _build_schema(
    partner_urn=TEXT,
    partner_akey=TEXT,
    partner_ikey=TEXT,
    urn=TEXT,
    title=TEXT,
    first_name=TEXT,
    surname=TEXT,
    activity=TEXT,
    address_field_1=TEXT,
    address_field_2=TEXT,
    address_field_3=TEXT,
    address_field_4=TEXT,
    address_field_5=TEXT,
    postcode=TEXT,
    supplier_name=TEXT,
    suplier_code=TEXT,
    contact_key=KEY,
    address_key=KEY,
    telephone_number=TEXT,
    email_flag=TEXT,
    email_address=TEXT,
    competitor_1=TEXT,
    competitor_2=TEXT,
    competitor_3=TEXT,
    expiry_date=TEXT,
    licenced_usage=TEXT,
    number_of_uses=TEXT,
    spare_1=TEXT,
    spare_2=TEXT,
    spare_3=TEXT,
    spare_date_1=TEXT,
)
FEED = StructType([*FEED_FILE, *_build_schema(update_date=TIME, created_date=TIME)])
FEED_HISTORY = StructType([*FEED, *_build_schema(load_date=DAY)])

# The sample schema that downstream consumers expect: attribute slots come first, in reverse order.
SAMPLE = _build_schema(
    **dict.fromkeys(reversed(ATTRIBUTE_SLOTS), TEXT),
    offer_name=TEXT,
    offer_description=TEXT,
    treatment_name=TEXT,
    treatment_id=KEY,
    execution_launch_dt=TIME,
    marketing_channel=TEXT,
    wave_id=TEXT,
    campaign_name=TEXT,
    campaign_id=TEXT,
    billing_account_key=KEY,
    product_name=TEXT,
    rule_key=KEY,
    create_date=TIME,
    update_date=TIME,
    response_id=KEY,
)

# A run's sampling decision for each row of each stratum, plus the only attribute that later merges may change.
DRAW_LOG = _build_schema(
    cursor_date=DAY,
    product_name=TEXT,
    rule_key=KEY,
    response_id=KEY,
    billing_account_key=KEY,
    x_attr_5=TEXT,
    quota=LongType(),
    barred=BooleanType(),
    drawn=BooleanType(),
)

DECLARED_SCHEMAS = {
    "responses": RESPONSES,
    "weekly_snapshots": WEEKLY_SNAPSHOTS,
    "consent_responses": CONSENT_RESPONSES,
    "feed_history": FEED_HISTORY,
    "exclusions": _build_schema(billing_account_key=KEY),
    "delivered_lines": _build_schema(
        line_id=KEY, file_name=TEXT, line_no=LongType(), line=TEXT
    ),
    "channel_capacities": _build_schema(
        booking_id=KEY,
        week_end=DAY,
        marketing_channel=TEXT,
        contact_limit=IntegerType(),
        cost_per_contact=DecimalType(10, 2),
    ),
    "promotions": _build_schema(
        edw_product_key=KEY,
        promotion_product_line=TEXT,
        promotion_group_lvl1=TEXT,
        promotion_group_lvl4=TEXT,
    ),
    "sampling_rules": _build_schema(
        rule_key=KEY,
        product_name=TEXT,
        rate=DecimalType(9, 4),
        marketing_channel=TEXT,
        conversion=TEXT,
        x_attr_1=TEXT,
    ),
    "snapshot_registry": _build_schema(weekly_tab_name=TEXT, created_dt=TIME),
    "calendar_days": _build_schema(calendar_date=DAY, week_start_date=DAY),
    "run_cursor": _build_schema(last_execution_date=DAY),
}
