-- Current eBay returns in the report window, with reported currency and refund.
SELECT *, coalesce(seller_currency, 'UNSPECIFIED') AS ccy, item_id::VARCHAR AS item,
       coalesce(seller_refund_amount::DECIMAL(18,2), 0) AS refund
FROM ebay_returns
WHERE res_his_order = 0 AND request_date >= $run_date - INTERVAL 3 MONTH
  AND (created_at IS NULL OR created_at::DATE <= $loaded_by)
