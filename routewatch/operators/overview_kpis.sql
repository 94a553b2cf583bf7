-- Figures of the static overview.
-- needs: executive_summary, latest_summed_destinations, latest_alerts
SELECT max(latest_data_month) AS latest_data_month, COALESCE(CAST(trunc(sum(passengers)) AS BIGINT), 0) AS passengers,
       COALESCE(CAST(trunc(sum(direct_flights)) AS BIGINT), 0) AS direct_flights,
       (SELECT destinations FROM latest_summed_destinations) AS destinations, (SELECT count(*) FROM latest_alerts) AS alerts
FROM executive_summary
