SELECT tail_num, manufacture_year, min(id) AS first_id
FROM aircraft WHERE tail_num IS NOT NULL GROUP BY tail_num, manufacture_year
QUALIFY row_number() OVER (PARTITION BY tail_num ORDER BY first_id) > 1
