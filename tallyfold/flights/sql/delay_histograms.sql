WITH bins AS (
    SELECT variant, highest, hi, unnest(range(lo, hi, 10))::INT AS bin_lo
    FROM (VALUES ('all', 0, 1990, 1990), ('positive', 1, 2001, 2001), ('trimmed', 1, 91, 81))
         variants(variant, lo, hi, highest)
)
SELECT variant, bin_lo, bin_lo + 10 AS bin_hi, count(id) AS flights
FROM bins
LEFT JOIN studied ON dep_delay_new BETWEEN bin_lo AND least(bin_lo + 10, highest)
                 AND (dep_delay_new < bin_lo + 10 OR dep_delay_new = hi)
GROUP BY variant, bin_lo
