WITH coverage AS (
    SELECT category, count(*) AS num_articles, rank() OVER (ORDER BY num_articles DESC) AS news_rank
    FROM {{rows market_news_load}} WHERE CAST(published_at AS DATE) = '2025-05-15' GROUP BY category
),
performance AS (
    SELECT category, avg(percent_change) AS avg_percent_change,
        rank() OVER (ORDER BY avg_percent_change DESC NULLS LAST) AS perf_rank
    FROM {{rows yesterdays_bars}} GROUP BY category
)
SELECT *, abs(news_rank - perf_rank) AS rank_mismatch FROM coverage JOIN performance USING (category)
