-- What is left of each listing SKU after one and after two passes of the allowlist rule.
WITH RECURSIVE passes (resolved_sku, pass, rest) AS (
    SELECT DISTINCT resolved_sku, 0, trim(resolved_sku, E' \t\r\n')
    FROM {{valid_listings}}
    WHERE resolved_sku IS NOT NULL
    UNION ALL
    SELECT resolved_sku, pass + 1, coalesce([
        trim(rtrim(rest[:length(rest) - instr(reverse(rest), mark)], '_'), E' \t\r\n')
        FOR mark IN ['_', '-', ' ']
        IF contains(rest, mark) AND regexp_full_match(
            trim(split(rest, mark)[-1], E' \t\r\n'), '[A-Z]{1,2}|ADE|AFR|FB[A-Z]|AM[A-Z0-9]{0,4}')
    ][1], rest)
    FROM passes
    WHERE pass < 2
)
SELECT resolved_sku, pass,
       CASE WHEN NOT trim(resolved_sku, E' \t\r\n') ^@ 'amzn.gr.'
            THEN nullif(trim(rtrim(rest, '_'), E' \t\r\n'), '') END AS base
FROM passes
WHERE pass > 0
