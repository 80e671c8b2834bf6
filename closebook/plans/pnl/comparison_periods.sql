-- The comparison periods and the number of days each looks back.
SELECT *
FROM (VALUES ('DAILY', 1), ('WEEKLY', 7), ('BIWEEKLY', 15), ('MONTHLY', 30))
    AS periods (effective_period, days_back)
