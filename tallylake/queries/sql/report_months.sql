-- The default range of months, each with the midnight at which it ends.
SELECT range::DATE AS month, range + INTERVAL 1 MONTH AS month_end
FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2021-10-01', INTERVAL 1 MONTH)
