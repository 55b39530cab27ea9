SELECT asin, market_place, sub_source, gate,
       CASE WHEN gate IS NULL THEN 'SCALER' WHEN gate = 'G0' THEN 'COMPLIANCE'
            WHEN gate IN ('G1', 'G2') THEN 'DISCOVERY' ELSE 'REPAIR' END AS label
FROM {{gate_figures}}
