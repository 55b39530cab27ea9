WITH refunded AS (
    SELECT channel, ccy, order_id, count(*) AS return_count,
           coalesce(sum(amount), 0)::DECIMAL(18,2) AS total_refunded
    FROM {{returns_of_all_channels}}
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT channel, ccy,
       row_number() OVER (
           PARTITION BY channel, ccy ORDER BY total_refunded DESC, return_count DESC, order_id
       ) AS rank,
       order_id, return_count, total_refunded
FROM refunded
QUALIFY rank <= 10
