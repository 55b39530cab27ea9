-- Amazon returns in the report window, with reported currency, reason and refund.
SELECT *, coalesce(currency, 'UNSPECIFIED') AS ccy,
       regexp_replace(reason, '^CR-', '') AS base_reason,
       coalesce(refunded_amount::DECIMAL(18,2), 0) AS refund
FROM amazon_returns
WHERE request_date >= $run_date - INTERVAL 3 MONTH
  AND (created_at IS NULL OR created_at::DATE <= $loaded_by)
