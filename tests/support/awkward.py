"""Generate a small warehouse of edge-case data that still satisfies the table constraints.

All data is synthetic, and the malformed strings and telephone numbers are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from campaignmart.sources.schemas import FEED_FILE
from tests.support.tables import CURSOR, call, make_history_row, make_response

HOT_ACCOUNT = 7
_MAX_LONG = 2**63 - 1
_ACCOUNTS = [*range(1, 60), 0, -5, _MAX_LONG, _MAX_LONG - 1]
_TEXTS = [
    *(
        None,
        "",
        " ",
        "  padded  ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        '"quoted"',
        "back\\slash",
        "end\\",
        '\\"',
        "#hash",
    ),
    *(
        "line\nbreak",
        "line\r\nbreak",
        "lone\rreturn",
        "\n",
        "tab\t",
        "néant",
        "é",
        "\U0001f4de",
        "～",
    ),
    *("NULL", "null", "\\N", "0012", "﻿mark", "nul\x00byte"),
]
_PRODUCTS = ["SIMO"] * 12 + ["TV", "Family Sim", "Fibre", "G Fast"] * 2
_PRODUCTS += ["simo", " TV ", "family SIM", "SıMO", "\tTV", "Landline", "", None]
_STATUSES = ["L"] * 6 + ["C", "S", "l", "L ", "", None]
_LABELS = [
    *(
        "D-0.5GB",
        "D-1.999999GB",
        "D-2GB",
        "D-9.99GB",
        "D-10GB",
        "D-UNL",
        "D-UNLGB",
        " UNL",
        "D- 5 GB",
        "20GB",
    ),
    *(
        "D-500MB",
        "D-2,5GB",
        "D-GB",
        "",
        None,
        "d-4gb",
        "D-5GB\n",
        "GD-B7",
        "1.1234567",
        "1234567890123",
        "-3",
        "1e2",
    ),
    *("5.", ".5", " ", "٥", "999999999999.999999"),
]
_CONTRACT_ENDS = [
    *(
        "05-MAR-19",
        " 29-feb-20 ",
        "29-FEB-19",
        "31-Apr-21",
        "7-MAY-19",
        "01-JAN-00",
        "31-DEC-99",
        "00-JAN-19",
    ),
    *("05-XXX-19", "05-MAR-19\n", "05-MAR-2019", "05-ſEP-19", "", " ", None),
]
_PHONES = [f"{number:011}" for number in range(1, 150)] + [
    "000 0000 0007",
    "0" * 11,
    "00000000001\n",
    "123",
] * 3
_TIERS = [None, None, "", "NONE", "none", "UNKNOWN", "SIMO_LOW", "SIMO_HIGH", "Handset"]
_SUNDAYS = [
    date(2018, 12, 23) + timedelta(weeks=week) for week in (0, 1, 2, 4, 5, 6, 7, 9)
]

_ONE_MICROSECOND = timedelta(microseconds=1)
_WEEK_BOUNDARIES = [
    datetime(2019, 1, 14),
    datetime(2019, 1, 28),
    datetime(2019, 2, 4),
    datetime(2019, 2, 11),
]
_WEEK_BOUNDARIES += [
    datetime(2019, 1, 31),
    datetime(2019, 2, 4, 6),
    datetime(2019, 2, 11, 6),
]
# The last of these local times does not exist in zones that start daylight saving time on that day.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2000, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2019, 3, 10, 2, 30),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table except the calendar, keyed by table name."""
    rng = random.Random(seed)
    accounts = [
        account
        for account in _ACCOUNTS
        if account == HOT_ACCOUNT or rng.random() < 0.85
    ]
    load_dates = [
        date(2018, 12, 3),
        date(2019, 2, 4),
        date(2019, 2, 11),
        date(2019, 2, 18),
        date(2019, 2, 25),
    ]
    hot_key_response = make_response(
        0, billing_account_key=HOT_ACCOUNT, marketing_channel="CALL"
    )
    hot_key_call = call(0, billing_account_key=HOT_ACCOUNT)
    tables = {
        "responses": _with_duplicates(
            rng, [_random_response(rng, n) for n in range(1, 1200)]
        )
        + [hot_key_response] * 600,
        "account_features": [_random_features(rng, account) for account in accounts],
        "feature_archive": [
            row for account in _ACCOUNTS for row in _random_archive_rows(rng, account)
        ],
        "weekly_snapshots": _with_duplicates(
            rng, [_random_snapshot_row(rng) for _ in range(900)]
        ),
        "consent_responses": _with_duplicates(
            rng, [_random_call(rng, n) for n in range(1, 300)]
        )
        + [hot_key_call] * 150,
        "feed_history": _with_duplicates(
            rng, [_random_history_row(rng, rng.choice(load_dates)) for _ in range(300)]
        ),
        "exclusions": [
            {"billing_account_key": account}
            for account in [None, 3, 3, 3, *range(20, 30), _MAX_LONG]
        ],
        "promotions": _random_promotions(rng),
        "sampling_rules": _rules(),
        "snapshot_registry": _build_registry(),
        "run_cursor": [
            {"last_execution_date": day}
            for day in (date(2019, 1, 6), CURSOR, date(2019, 1, 20))
        ],
    }
    tables["feed_history"] += [
        _random_history_row(rng, load_dates[-1], row)
        for row in tables["consent_responses"][:150]
    ]
    tables["responses"] += [
        _random_retention_contact(rng, n) for n in range(2000, 2150)
    ]
    tables["feature_archive"] += [
        row
        for account in range(100, 130)
        for row in _random_lookalike_archive_rows(rng, account)
    ]
    tables["delivered_lines"] = _random_delivered_lines(
        rng, tables["feed_history"], load_dates
    )
    tables["channel_capacities"] = [_random_booking(rng, n) for n in range(60)]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_account(rng):
    return rng.choice(
        [HOT_ACCOUNT, rng.choice(_ACCOUNTS), rng.choice(_ACCOUNTS + [None] * 12)]
    )


def _time(rng):
    regular_ts = datetime(2019, 1, 7) + timedelta(hours=12 * rng.randrange(98))
    boundary_ts = (
        rng.choice(_WEEK_BOUNDARIES) + rng.choice([-1, 0, 0, 1]) * _ONE_MICROSECOND
    )
    return rng.choices(
        [regular_ts, boundary_ts, rng.choice(_EDGE_CASE_TIMESTAMPS), None],
        [60, 32, 3, 5],
    )[0]


def _random_response(rng, response_id):
    return {
        "response_id": response_id,
        "billing_account_key": _random_account(rng),
        "product_name": rng.choice(_PRODUCTS),
        "campaign_id": rng.choice(["C1"] * 8 + ["C2", "C2", "c1", "", None]),
        "treatment_id": rng.choice([1] * 8 + [2, 2, None]),
        "wave_id": rng.choice(
            ["W1"] * 12 + ["W2", "W10", "W,3", "～", "\U0001f4de", "", None]
        ),
        "execution_launch_dt": _time(rng),
        "marketing_channel": rng.choice(
            ["EMAIL", "CALL"] * 4 + ["SMS", "email", "CALL ", "", None]
        ),
        "conversion": rng.choice(["N"] * 8 + ["Y"] * 4 + ["y", "N ", "", None]),
        "received_dt": _time(rng) or datetime(2019, 3, 24),
        "campaign_name": rng.choice(_TEXTS),
        "offer_name": rng.choice(["A", "B", "C", "a", "～", "\U0001f4de", "", None]),
        "offer_description": rng.choice([*_TEXTS, "long, " * 700]),
        "x_attr_1": rng.choice(["PREMIUM", "VALUE", "VALUE", "", None]),
        "x_attr_2": rng.choice(["North", "South", None]),
        "x_attr_3": rng.choice(_CONTRACT_ENDS),
        "x_attr_4": rng.choice(_LABELS),
        "x_attr_5": rng.choice([None, None, "", " ", "NONE", "Fibre 40", "Basic"]),
        "x_attr_13": rng.choice(_TIERS),
        "x_attr_19": "overwritten in samples",
        "x_attr_25": rng.choice(_TEXTS),
    }


def _random_features(rng, account):
    return {
        "bill_accnt_key": account,
        "bb_product_status": rng.choice(_STATUSES),
        "bb_promotion_group_curr": rng.choice(["Fibre 80", "Basic", "", None]),
        "mob_gsm_service_status": rng.choice(_STATUSES),
        "mob_promotion_key": rng.choice([*range(90), None]),
        "monthly_spend": rng.choice(
            [Decimal(rng.randrange(-500, 9000)) / 100] * 6 + [None, Decimal(99999999)]
        ),
        "data_usage_gb": rng.choice(
            [rng.random() * 30] * 5 + [None, 0.0, -0.0, float("nan"), float("inf")]
        ),
        "segment": rng.choice(["PREMIUM", "VALUE", "", None]),
        "region_name": rng.choice(_TEXTS),
        "tenure_months": rng.choice([0, -1, 12, 60, 2**31 - 1, None]),
        "contract_months_left": rng.choice([*range(12), None]),
        "complaints_90d": rng.choice([0, 0, 1, 2, None]),
        "household_id": rng.choice([1, None]),
        "st_score": rng.choice([0.0, -0.0, float("nan"), None]),
    }


def _random_archive_rows(rng, account):
    features = _random_features(rng, account)
    prev_features = features
    for sunday in _SUNDAYS:
        features, prev_features = (
            rng.choice(
                [features, features, prev_features, _random_features(rng, account)]
            ),
            features,
        )
        if rng.random() < 0.8:
            yield features | {"snapshot_date": sunday}


def _random_retention_contact(rng, response_id):
    product = rng.choice(["BB_CHURN", "SIM_CHURN", "HANDSET_CHURN"])
    return _random_response(rng, response_id) | {
        "product_name": product,
        "billing_account_key": rng.randrange(100, 130),
    }


def _random_lookalike_archive_rows(rng, account):
    for row in _random_archive_rows(rng, account):
        statuses = {
            name: rng.choice("LLLC")
            for name in ("bb_product_status", "mob_gsm_service_status")
        }
        yield row | statuses | {"contract_months_left": None, "complaints_90d": 0}


def _random_delivered_lines(rng, history_rows, load_dates):
    """Generate delivered lines: none for the first load, valid ones for the second and mixed faults for the rest."""
    lines = []
    for row in history_rows:
        line = ",".join(
            "" if row.get(name) is None else str(row[name]) for name in FEED_FILE.names
        )
        file_name = f"FEED_{rng.randrange(2)}_{row['load_date']:%Y%m%d}_060000.dat"
        if (
            row["load_date"] == load_dates[1]
            and line.count(",") == 30
            and not set(line) & set("\r\n")
        ):
            lines += [
                (file_name, line + rng.choice(["", "\r"])),
                (file_name, ",".join(FEED_FILE.names).upper()),
            ]
        elif row["load_date"] > load_dates[1]:
            file_name = rng.choice(
                [file_name] * 9
                + [
                    "F_20190230_060000.dat",
                    "F_20190304_060000.dat",
                    f"{file_name}\n",
                    "x",
                ]
            )
            line_variants = [line] * 6 + [
                line[:-1],
                f"x{line}",
                f"{line}\r\r",
                "",
                "\r",
                None,
            ]
            lines += [
                (file_name, text)
                for text in rng.choices(line_variants, k=rng.randrange(3))
            ]
    return [
        {"line_id": n, "file_name": file_name, "line_no": n + 1, "line": line}
        for n, (file_name, line) in enumerate(lines)
    ]


def _random_booking(rng, booking_id):
    return {
        "booking_id": booking_id,
        "week_end": rng.choice([date(2019, 3, 3)] * 3 + [date(2019, 3, 10), None]),
        "marketing_channel": rng.choice(
            ["EMAIL", "EMAIL", "SMS", "CALL", "APP", "call", "FAX", None]
        ),
        "contact_limit": rng.choice([1, 2, 3, 0, -4, None]),
    }


def _random_snapshot_row(rng):
    day = rng.choice(
        [date(2018, 9, 2), date(2018, 9, 9), date(2018, 11, 11), *_SUNDAYS[:2]]
    )
    source_table = rng.choice(
        [f"NEW_WEEK_SNAP{day:%d%m%y}", f"all_week_snap{day:%d%m%y} ", "TMP"]
    )
    snapshot_metadata = {"snapshot_date": day, "source_table": source_table}
    return _random_response(rng, 0) | _random_features(rng, 0) | snapshot_metadata


def _random_call(rng, call_id):
    return {
        "call_id": call_id,
        "contact_key": rng.choice([*range(-3, 220), *[None, _MAX_LONG] * 6]),
        "address_key": rng.choice([*range(700), *[None] * 90]),
        "telephone_no": rng.choice(_PHONES + _TEXTS * 4),
        "call_consent_validate_flg": rng.choice(
            ["Y", "N"] * 3 + ["y", "Y ", "Y,", "", None]
        ),
        "call_consent_outcome_cd": rng.choice(
            ["OC080"] * 6 + ["OC010", "oc080", "OC080 ", "", None]
        ),
        "billing_account_key": _random_account(rng),
        "call_dt": _time(rng),
    }


def _random_history_row(rng, load_date, source=None):
    source = source or _random_call(rng, 0)
    return make_history_row(
        load_date,
        partner_urn=rng.choice([None, rng.choice(_TEXTS)]),
        contact_key=source["contact_key"],
        address_key=source["address_key"],
        telephone_number=source["telephone_no"],
        spare_1=source["call_consent_validate_flg"] or None,
        spare_date_1=rng.choice([None, rng.choice(_TEXTS)]),
    )


def _random_promotions(rng):
    plans = ["SIM Only"] * 7 + [
        "SIM only",
        "Multi SIM only",
        "Premium Handset Plan",
        "handset",
        "",
        None,
    ]
    product_lines = ["Retail Mobile"] * 6 + ["retail mobile", "TV", None]
    return [
        {
            "edw_product_key": key,
            "promotion_product_line": rng.choice(product_lines),
            "promotion_group_lvl1": rng.choice(plans),
            "promotion_group_lvl4": label,
        }
        for key, label in enumerate(_LABELS * 3)
    ]


def _rules():
    column_names = (
        "rule_key",
        "product_name",
        "rate",
        "marketing_channel",
        "conversion",
        "x_attr_1",
    )
    rules = [
        (-1, "Fibre", Decimal(50), None, "Y", None),
        (0, "Fibre", Decimal("1.5"), None, "N", None),
        (1, "SIMO", Decimal(55), "EMAIL", "Y", None),
        (2, "SIMO", Decimal(2), "EMAIL", "N", None),
        (3, "SIMO", Decimal("33.3333"), "CALL", "Y", None),
        (4, "SIMO", Decimal(25), "CALL", "N", None),
        (6, "SIMO", Decimal(3), "SMS", None, None),
        (7, "SIMO", Decimal(250), None, "Y", "PREMIUM"),
        (8, "TV", Decimal(2), None, "N", None),
        (9, "TV", None, None, "Y", None),
        (10, "SIMO", Decimal("99999.9999"), None, None, ""),
        (11, "Family Sim", Decimal(-5), None, None, None),
        (12, "Family Sim", Decimal(4), "", None, None),
        (13, "Family Sim", Decimal(7), None, None, None),
        (15, "Landline", Decimal(60), None, None, None),
        (17, "", Decimal(60), None, None, None),
        (19, "Sport", Decimal(10), "FAX", None, None),
    ]
    return [dict(zip(column_names, values, strict=True)) for values in rules]


def _build_registry():
    entries = [
        ("200119", None),
        ("270119", datetime(2019, 1, 28, 5)),
        ("270119", datetime(2019, 1, 28, 5)),
        ("030219", datetime(2019, 2, 4, 5)),
        ("030219_BKP", datetime(2019, 2, 4, 5)),
        ("030219_OLD", None),
        ("100219", datetime(2019, 2, 11, 23, 59)),
        ("100219", datetime(2019, 2, 11, 23, 59)),
        ("LATEST", datetime(2019, 2, 11)),
        ("170219", datetime(2019, 2, 18, 5)),
        ("240219", datetime(2019, 6, 1)),
    ]
    return [
        {"weekly_tab_name": f"ACCOUNT_FEATURES_SNAP_{suffix}", "created_dt": created_dt}
        for suffix, created_dt in entries
    ]
