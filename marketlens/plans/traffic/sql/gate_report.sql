SELECT market_place, owner, coalesce(gate, 'NONE (SCALER)') AS gate,
       list_position(['G0', 'G1', 'G2', 'G3', 'G4', 'G4.5', 'G5', NULL], gate) - 1 AS gates_passed,
       count(*) AS listing_count,
       count(*) FILTER (previous_sessions > 0 AND sessions * 10 < previous_sessions * 9
                        AND clicks > 0 AND conversions * 100 > clicks * 3) AS dying_champions,
       coalesce(sum(revenue), 0)::DECIMAL(18,2) AS revenue,
       coalesce(sum(order_lines), 0)::BIGINT AS order_lines
FROM {{gate_figures}}
GROUP BY ALL
