SELECT base_reason AS reason, sum(refund)::DECIMAL(18,2) AS refund,
       sum(postage)::DECIMAL(18,2) AS label_cost, sum(refund + postage)::DECIMAL(18,2) AS true_cost
FROM (SELECT *, coalesce(label_cost::DECIMAL(18,2), 0) AS postage FROM {{recent_amazon_returns}})
WHERE currency = 'GBP'
GROUP BY base_reason
