SELECT tail_num, id, manufacture_year,
       if(isnan(number_of_seats), NULL, number_of_seats) AS number_of_seats
FROM aircraft WHERE tail_num IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tail_num ORDER BY manufacture_year DESC NULLS LAST, id DESC) = 1
