SELECT strftime(date, '%m') AS month, if(isodow(date) >= 6, 'Weekend', 'Weekday') AS day_type,
    sum(ridership) AS total_ridership
FROM {{rows ridership_daily_load}}
GROUP BY ALL
