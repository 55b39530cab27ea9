"""Generate random source tables from a small set of edge-case values per column.

All data is synthetic, including the malformed JSON and mis-encoded titles. The low cardinality
produces duplicate keys, tied sums, dates on window boundaries and fan-out in every join.
Each column is skewed toward its first value, and all columns except the ids are nullable.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time
from decimal import Decimal

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from marketlens.sources.schemas import table_schema

ROW_COUNTS = {
    "order_transaction": 2500,
    "order_shipping_billing_detail": 150,
    "amazon_returns": 500,
    "ebay_returns": 900,
    "order_expenses": 4000,
    "listing_data": 400,
    "inv_final_stock": 50,
    "traffic_data": 2500,
    "ppc": 3000,
    "ppc_performance": 5000,
    "support_messages": 2000,
    "message_app_logs": 600,
}
NULL_FRACTION = 0.08
HOT_KEY_FRACTION = 0.3

DATES = [
    date.fromisoformat(f"2026-{month_day}")
    for month_day in """06-15 01-01 03-14 04-06 04-07 04-13 04-14 04-15 04-30 05-01 05-31 06-01 06-13
    06-14 06-28 06-29 06-30 07-01 07-06 07-07 07-08 07-13 07-14 12-31""".split()
]
TIMESTAMPS = [
    datetime.combine(day, time_of_day)
    for day in DATES
    for time_of_day in (time.min, time.max)
]
ORDER_IDS = [f"O{number}" for number in range(200)] + ["", "o1"]
ITEM_IDS = [10, 11, 12, 900000000001]
ASINS = ["B1", "B2", "B3", "b1", ""] + [f"B{number}" for number in range(4, 12)]
LISTING_IDS = ASINS + [str(item_id) for item_id in ITEM_IDS] + ["P1", "P2", "0"]
SKUS = [
    *"GH1 gh1 GH1_AMX GH1-IDE GH1-IDE-FBA GH1-DE-FBA GH1-DE GH1__AMZ GH1___X_Y GH1_x-CA".split(),
    *"AB2PK AB2+GH1 AB2+GH1_AMD AB2-JK_AMZ AB2-JK AB2 _UK É😀 amzn.gr.GH1-x 0 P1".split(),
    *["GH1 UK", " GH1_ UK ", "AB2_ _NL", " amzn.gr.x", "", " "],
]
TEXTS = [
    "Wall décor",
    "WALL DÉCOR ",
    "Wall décor",
    "Wall d?cor",
    "Wall d�cor",
    "Really? Yes",
    ' "quoted", back\\slash\nnew line\r\nand\rmore 😀 ',
    "\tTabbed\t",
    "#hash",
    "",
    "  ",
]
EMAIL_ADDRESSES = [
    "ann@mail.example",
    " Notices@Platform.example",
    "ADMIN@shop.example ",
    "admin@shop.example",
    "help@other.example",
    "",
]
MESSAGE_BODIES = [
    '"Hi\\nthere \\u00fc \\ud83d\\udcf7"',
    '"\\"twice\\""',
    ' "padded" ',
    '"cut off',
    '"one" "two"',
    '"bad \\x escape"',
    "plain",
    "12",
    "null",
    '["a"]',
    '""',
    "",
]
PAYLOADS = [
    '{"phrase": " Carrier delay ", "send_type": 4}',
    '{"phrase": "Faulty", "send_type": 4}',
    '{"phrase": "faulty", "send_type": 1}',
    '{"phrase": "Other", "send_type": 9}',
    '{"phrase": "Quoted", "send_type": "4"}',
    '{"phrase": "Cut", "send_type": 4',
    '{"phrase": "Tail", "send_type": 4} x',
    '{"phrase": 7, "send_type": 4}',
    '{"phrase": "  ", "send_type": 2}',
    '{"inner": {"message_row_id": 41}}',
    '[{"message_row_id": 42}]',
    '{"message_row_id": 43.5}',
    '{"message_row_id": " 44"}',
    '{"message_row_id": 45',
    "{'message_row_id': 46}",
    "confirmed row 47",
    *[f'{{"message_row_id": {number}}}' for number in range(1, 8)],
    *[f'{{"message_row_id": "0{number}"}}' for number in range(6, 12)],
]

# Sample values by column name. Table-qualified names take precedence over unqualified ones.
SAMPLE_VALUES = {
    "order_id": ORDER_IDS,
    "asin": ASINS,
    "item_id": ITEM_IDS,
    "product_id": ["P1", "P2", "p1"],
    "ref_id": LISTING_IDS,
    "record_id": ["p1", "p2", "P1", "C1", "0"],
    "sku seller_sku": SKUS,
    "mapped_sku": [None, None, None, None, None, "", "", "GH1", "AB2-JK", "NEW"],
    "source which_channel": [1, 1, 2, 2, 3, 3, 16],
    "message_app_logs.source": [1, 2, 3, 1.5],
    "source_name": ["AMAZON", "EBAY", "EBAY", "SHOPIFY", "SHOPIFY", "B&Q"],
    "sub_source order_sub_source sub_source_id": [301, 411, 412],
    "support_messages.sub_source": [411, 412, 999],
    "marketplace_id": [51],
    "market_place marketplace": ["UK", "US", "Germany", "Canada", "Mexico"],
    "ss_name sub_source_name": ["quillmere", "quillmere_de"],
    "user_name": ["Breorel", "BREOREL", "breorel ", "Öskessel", "öskessel"],
    "currency seller_currency carrier_charge_currency": [
        "GBP",
        "EUR",
        "gbp",
        "UNSPECIFIED",
        "",
    ],
    "order_status": ["Completed", "Completed", "Refunded", "completed"],
    "amazon_returns.reason": """AMZ-PG-BAD-DESC CR-AMZ-PG-BAD-DESC DEFECTIVE CR-DEFECTIVE
        CR-CR-DEFECTIVE CR-UNWANTED_ITEM CR- defective""".split(),
    "ebay_returns.reason": ["NOT_AS_DESCRIBED", "CR-WRONG_SIZE", "WRONG_SIZE", ""],
    "res_his_order wrong_sku test no_reply is_parent": [0, 0, 0, 1, 2],
    "is_child is_active": [1, 0],
    "is_resolved reply_status folder_id read_status msg_sync_status": [0, 1, 2],
    "return_qty": [1, 0.5, 1.5, 2.5, 0],
    "ebay_returns.status": ["CLOSED", "closed", "ESCALATED"],
    "listing_data.status record_status": ["active", "paused", "Active"],
    "fulfilment": ["FBA", "ohter"],
    "title item_title comments": TEXTS,
    "event": ["RefundEventList", "ShipmentEventList", "AdjustmentEventList"],
    "charge_type": """Principal Principal|0 Tax|1|2 TaxDiscount ShippingCharge ShippingTax
        Commission RefundCommission DigitalServicesFee|0 principal |0""".split(),
    "transaction_type": ["SALE", "NON_SALE_CHARGE", "REFUND", "CREDIT"],
    "fee_type": ["AD_FEE", "PREMIUM_AD_FEES", "FINAL_VALUE_FEE"],
    "booking_entry": ["DEBIT", "CREDIT", "debit"],
    "type": ["refund", "charge", "refund_failure", "adjustment", "dispute"],
    "source_type": ["Payments::Refund", "charge"],
    "payout_status": ["paid", "in_transit", "pending", "failed"],
    "warehouse_location": ["UK", "Germany", "US"],
    "view_order": ["2", "10", "01", "x", " 3", "1234567890", "4\n", ""],
    "query_impression": [1000, 999, 0, 1],
    "impression impressions": [100, 0, 50],
    "session_count": [100, 85, 90, 84, 0],
    "bsr": [100, 120, 121, 200],
    "parent_id child_id": ["C1", "C2", "C3", "C4", "C5", "0"],
    "ppc_performance.parent_id": ["C1", "C2", "C3", "C4", "C5", "0", "unknown"],
    "record_main_type": ["campaign", "ad_group", "ad", "asset_group", "asset"],
    "record_subtype": ["SP", "SB", "ON_SITE", "COST_PER_SALE", "OFF_SITE"],
    "record_type": "ad campaign product asset keyword search_term asin_target".split(),
    "match_type": ["BROAD", "EXACT", "TARGETING_EXPRESSION", "broad"],
    "keyword_text": ["close-match", "lamp", "0"],
    "old_value new_value": [
        "1.005",
        "-2",
        "3.",
        ".5",
        "123456789",
        "1e2",
        "7\n",
        "paused",
    ],
    "applied_by": ["0", "7"],
    "message_id": [f"m{number}" for number in range(300)],
    "subject message_content": MESSAGE_BODIES,
    "from_msg to_msg customer_email": EMAIL_ADDRESSES,
    "from_name": ["Ann", "Bo", " Platform Notices "],
    "sender_id receiver_id ebay_buyer_id": ["ann", "bo", "eBay", "ebay", "411"],
    "ext_message_id": [600306281530, 7],
    "attachments": [
        '["a", "b", "a"]',
        "[]",
        '["a"',
        '["a", 1]',
        '["a", null]',
        '"a"',
        "[] x",
        "",
    ],
    "root_cause": [
        "Carrier delay",
        " Faulty ",
        "faulty",
        "Quoted",
        "Cut",
        "Tail",
        "Other",
        " ",
    ],
    "action": [
        "phrase_added",
        "root_cause_confirmed",
        "root_cause_confirmed",
        "sync_retry",
    ],
    "data": PAYLOADS,
}
_VALUES_BY_COLUMN = {
    column: values
    for columns, values in SAMPLE_VALUES.items()
    for column in columns.split()
}

_VALUES_BY_TYPE = {
    StringType: ["a", "A", "é", ""],
    LongType: [1, 0, 2, 9, 10, -3],
    DoubleType: [10.0, 0.0, 0.01, 0.125, 5.0, 19.99, -2.375, 5000.0],
    DecimalType: [Decimal(text) for text in ("1.50", "0.00", "0.01", "20.00")],
    BooleanType: [True, False],
    DateType: DATES,
    TimestampNTZType: TIMESTAMPS,
}
_TYPE_CONVERTERS = {StringType: str, DoubleType: float}


def generate_tables(seed: int) -> dict[str, list[dict[str, object]]]:
    """Generate rows for all source tables, enforcing only their non-null and unique id constraints."""
    rng = random.Random(seed)
    rows_by_table = {
        name: [_value(rng, name, "", table_schema(name)) for _ in range(row_count)]
        for name, row_count in ROW_COUNTS.items()
    }
    for name, rows in rows_by_table.items():
        id_column = table_schema(name).names[0]
        if name == "order_shipping_billing_detail":
            ids = rng.sample(ORDER_IDS, len(rows))
        elif name in ("order_expenses", "support_messages"):
            ids = _generate_ids_per_source(rows)
        else:
            ids = rng.sample(range(-200_000, 200_000), len(rows))
        for row, row_id in zip(rows, ids):
            row[id_column] = row_id
    rows_by_table["message_app_logs"] += [
        {**row, "id": None} for row in rows_by_table["message_app_logs"][:20]
    ] * 2
    return rows_by_table


def _generate_ids_per_source(rows: list[dict[str, object]]) -> list[int]:
    last_id_by_source, ids = {}, []
    for row in rows:
        source = row["source"] = row["source"] or 1
        last_id_by_source[source] = last_id_by_source.get(source, 0) + 1
        ids.append(last_id_by_source[source])
    return ids


def _value(
    rng: random.Random, table_name: str, column: str, data_type: DataType
) -> object:
    if column and rng.random() < NULL_FRACTION:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: _value(rng, table_name, field.name, field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [
            _value(rng, table_name, column, data_type.elementType)
            for _ in range(rng.randrange(4))
        ]
    values = (
        _VALUES_BY_COLUMN.get(f"{table_name}.{column}")
        or _VALUES_BY_COLUMN.get(column)
        or _VALUES_BY_TYPE[type(data_type)]
    )
    value = values[0] if rng.random() < HOT_KEY_FRACTION else rng.choice(values)
    return (
        None
        if value is None
        else _TYPE_CONVERTERS.get(type(data_type), lambda x: x)(value)
    )
