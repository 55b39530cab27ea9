"""Source table schemas. All columns except the leading id are nullable."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

TABLE_COLUMNS = {
    # One row per order line. order_total is the line's revenue, including shipping.
    "order_transaction": """
        order_item_info bigint, order_id string, item_id string, asin string, product_id string,
        sku string, item_price decimal(18,2), quantity bigint, order_status string,
        order_date timestamp_ntz, order_total double, order_sub_source bigint, ss_name string,
        source bigint, source_name string, market_place string, fba_sales boolean,
        category_id bigint, category_name string, user_id bigint, user_name string,
        item_title string""",
    # One row per order.
    "order_shipping_billing_detail": """
        order_id string, warehouse_name string, warehouse_location string,
        customer_first_name string, customer_last_name string, customer_email string,
        ebay_buyer_id string, tracking_number string, shipment_status string, carrier_name string,
        carrier_charge double, carrier_charge_currency string, shipping_template_price double,
        shipping_city string, shipping_country string""",
    # One row per return. created_at is the ingestion timestamp.
    "amazon_returns": """
        id bigint, request_date date, order_id string, asin string, item_id bigint,
        fulfilment string, reason string, comments string, qty bigint, sku string,
        refunded_amount double, currency string, label_cost double, status string,
        resolution string, category string, sub_source bigint, market_place string,
        sub_source_name string, created_at timestamp_ntz""",
    # One row per return (res_his_order 0) or earlier history entry. There is no SKU column.
    "ebay_returns": """
        id bigint, res_his_order double, request_date timestamp_ntz, order_id string,
        item_id bigint, reason string, return_qty double, comments string, status string,
        seller_refund_amount double, seller_currency string, buyer_refund_amount double,
        buyer_currency string, sub_source bigint, market_place_code string, market_place string,
        sub_source_name string, created_at timestamp_ntz""",
    # Settlement ledgers, one row per charge, fee or payment. id is unique within source.
    "order_expenses": """
        id bigint, source int, date date, order_id string, item_id bigint, sub_source bigint,
        currency string, amount double, fee double, seller_sku string, event string,
        charge_type string, transaction_type string, transaction_amount double, fee_type string,
        booking_entry string, type string, source_type string, payout_status string, test int""",
    # One row per listing and variant SKU. Only rows with wrong_sku 0 are valid.
    "listing_data": """
        id bigint, ref_id string, sku string, mapped_sku string, which_channel int,
        which_channel_name string, market_place string, sub_source bigint, sub_source_name string,
        fulfilment string, quantity bigint, wrong_sku bigint, is_parent bigint, is_child bigint,
        is_offer bigint, price double, currency string, title string, product_description string,
        product_type string, status string,
        bullet_points array<struct<view_order: string, points: string>>,
        merchant_products array<struct<product_id: string, feed_label: string, lan: string,
            title: string, availability: string, customer_name: string, is_active: int>>""",
    # Current stock snapshot, one row per SKU and warehouse. No history is retained.
    "inv_final_stock": """
        id bigint, sku string, stock bigint, warehouse_name string, warehouse_location string""",
    # Organic traffic, one row per listing and day.
    "traffic_data": """
        id bigint, date date, ref_id string, which_channel int, sub_source bigint,
        sub_source_name string, market_place string, impression bigint, click bigint,
        conversion decimal(18,2), category_id bigint, category_name string, user_name string,
        session_count bigint, query_impression bigint, bsr bigint""",
    # Daily snapshots of campaigns, ad groups, ads and assets, one row per entity and snapshot.
    "ppc": """
        ppc_etl_id bigint, snapshot_date date, source int, source_name string,
        marketplace_id bigint, market_place string, sub_source_id bigint, ss_name string,
        parent_id string, child_id string, record_main_type string, record_subtype string,
        record_name string, record_status string, bidding_strategy string, bid decimal(5,2),
        automation_log array<struct<action_type: string, old_value: string, new_value: string,
            rule_triggered: string, applied_by: string, status: string,
            action_datetime: timestamp_ntz>>""",
    # Ad metrics per entity and day, at several grains (record_type). Do not sum across grains.
    "ppc_performance": """
        performance_data_id bigint, date date, source int, source_name string,
        marketplace_id bigint, marketplace string, sub_source_id bigint, ss_name string,
        ref_id string, sku string, record_type string, record_id string, parent_id string,
        child_id string, impressions bigint, clicks bigint, sales decimal(10,2),
        orders decimal(10,2), spend decimal(10,2), category_name string, user_name string,
        term string, match_type string, keyword_text string""",
    # Channel support inboxes, one row per synced message. id is unique within source.
    "support_messages": """
        id bigint, source int, message_id string, sub_source bigint, ss_name string,
        date timestamp_ntz, subject string, message_content string, message_type string,
        no_reply bigint, root_cause string, tag_name string, tag_phrase string, from_msg string,
        from_name string, order_id string, is_resolved bigint, asin string, to_msg string,
        attachments string, ext_message_id double, sender_id string, receiver_id string,
        item_id string, folder_id bigint, read_status bigint, reply_status bigint,
        msg_sync_status bigint, response_date timestamp_ntz""",
    # One row per action in the support tool. id is also nullable here; data is JSON or plain text.
    "message_app_logs": """
        id bigint, date date, source double, sub_source double, action string, data string,
        user_id bigint""",
}


@cache
def table_schema(name: str) -> StructType:
    """Return the declared schema of a source table."""
    return StructType.fromDDL(TABLE_COLUMNS[name])
