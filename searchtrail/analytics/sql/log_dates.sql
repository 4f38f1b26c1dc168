SELECT unnest(generate_series(min(createdat)::DATE, max(createdat)::DATE, INTERVAL 1 DAY))::DATE AS event_date
FROM search_log
