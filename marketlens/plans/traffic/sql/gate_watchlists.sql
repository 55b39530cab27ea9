WITH entries AS (
    SELECT asin, market_place, sub_source, owner, category_name, gate,
           unnest(['scalers', 'losing_sessions', 'low_ctr', 'high_returns', 'worsening_rank',
                   'dying_champions']) AS watchlist,
           unnest([cvr, session_change, ctr, return_rate, rank_slip, cvr]) AS figure,
           unnest([gate IS NULL, gate = 'G2', gate = 'G3', return_rate > 5, rank_slip > 20,
                   previous_sessions > 0 AND session_change < -10 AND clicks > 0 AND cvr > 3])
               AS listed
    FROM {{gate_figures}}
)
SELECT * EXCLUDE (listed) FROM entries WHERE listed
