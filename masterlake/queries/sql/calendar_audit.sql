WITH calendar AS (FROM ranked_dates WHERE valid AND _rank = 1)
SELECT id_date, date_ AS calendar_date, id_date = strftime(date_, '%Y%m%d') AS id_matches,
    coalesce(year_ = year(date_) AND month_ = month(date_) AND day_ = day(date_), false) AS fields_match,
    count(*) OVER (PARTITION BY date_) AS keys_on_date,
    coalesce(date_ - (SELECT max(e.date_) FROM calendar e WHERE e.date_ < c.date_) - 1, 0)::INTEGER
        AS missing_days_before
FROM calendar c
