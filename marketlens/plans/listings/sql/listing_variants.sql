SELECT id, ref_id, which_channel, market_place, sub_source_name, resolved_sku,
       if(fulfilment = 'ohter', 'other', fulfilment) AS fulfilment, quantity,
       count(DISTINCT resolved_sku)
           OVER (PARTITION BY ref_id, which_channel, market_place, sub_source) AS variant_count
FROM {{valid_listings}}
WHERE sellable
