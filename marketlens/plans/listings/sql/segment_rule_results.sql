-- The segments rule applied to every spelling that listings, the allowlist rule or ads give.
WITH spellings AS (
    SELECT unnest([resolved_sku, base]) AS spelling FROM {{allowlist_passes}}
    UNION
    SELECT sku FROM ppc_performance
), steps AS (
    SELECT spelling, E' \t\r\n' AS padding, trim(spelling, padding) AS whole,
           trim(regexp_replace(whole, '-(IDE|CA|IFR|NL)$', ''), padding) AS unmarked,
           if(contains(unmarked, '__'),
              trim(unmarked[:length(unmarked) - instr(reverse(unmarked), '__') - 1], padding),
              unmarked) AS shorter,
           if(contains(shorter, '_'),
              trim(shorter[:length(shorter) - instr(reverse(shorter), '_')], padding),
              shorter) AS shortest
    FROM spellings
)
SELECT spelling, CASE WHEN NOT whole ^@ 'amzn.gr.' THEN nullif(shortest, '') END AS base FROM steps
