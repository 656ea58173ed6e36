WITH classes(status_class, code) AS (
    VALUES ('repaid', 'A'), ('repaid', 'C'), ('unpaid', 'B'), ('unpaid', 'D')
),
counted AS (
    SELECT upper(status) AS code,
           (SELECT count(*) FROM owner_loans o WHERE o.loan_id = l.loan_id) AS owners
    FROM loan l
)
SELECT status_class, count(owners) AS loans, coalesce(sum(owners), 0)::BIGINT AS joined,
       count(*) FILTER (owners = 0) AS lost,
       coalesce(sum(owners - 1) FILTER (owners > 1), 0)::BIGINT AS extra,
       lost = 0 AND extra = 0 AS balanced
FROM classes LEFT JOIN counted USING (code) GROUP BY status_class
