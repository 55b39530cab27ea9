-- Real ledger rows, each with the line of the profit statement it belongs to and its part in it.
SELECT *, coalesce(currency, 'UNSPECIFIED') AS ccy,
       ['AMAZON', 'EBAY', 'SHOPIFY'][source] AS source_name,
       CASE WHEN source = 1 AND event = 'RefundEventList' THEN 'refunds'
            WHEN source = 1 AND event = 'ShipmentEventList'
                 AND split_part(coalesce(charge_type, ''), '|', 1)
                     NOT IN ('Principal', 'ShippingCharge', 'Tax', 'ShippingTax') THEN 'fees'
            WHEN source = 2 AND transaction_type = 'SALE' THEN 'sale_fees'
            WHEN source = 2 AND transaction_type = 'REFUND' THEN 'fee_reversals'
            WHEN source = 2 AND transaction_type = 'NON_SALE_CHARGE'
                 AND fee_type IN ('AD_FEE', 'PREMIUM_AD_FEES') THEN 'ad_fees'
            WHEN source = 3 THEN 'expense' END AS item,
       CASE WHEN item IN ('fees', 'refunds') THEN amount
            WHEN item IN ('sale_fees', 'fee_reversals') THEN fee
            WHEN item = 'ad_fees' AND booking_entry = 'DEBIT' THEN fee
            WHEN item = 'ad_fees' AND booking_entry = 'CREDIT' THEN -fee
            WHEN source <> 3 THEN 0
            WHEN type = 'charge' AND source_type = 'charge'
                 AND payout_status IN ('paid', 'in_transit') THEN fee
            WHEN type = 'refund' AND source_type = 'Payments::Refund'
                 AND payout_status IN ('paid', 'in_transit') THEN abs(amount)
            WHEN type = 'adjustment' AND payout_status IN ('paid', 'pending')
                 THEN greatest(-amount, 0)
            WHEN type = 'refund_failure' AND source_type = 'Payments::Refund'
                 AND payout_status = 'paid' THEN -abs(amount) END AS part,
       coalesce(if(item IN ('fees', 'refunds', 'fee_reversals'), -part, part), 0)::DECIMAL(18,2)
           AS cost
FROM order_expenses
WHERE source IN (1, 2) OR source = 3 AND test = 0
