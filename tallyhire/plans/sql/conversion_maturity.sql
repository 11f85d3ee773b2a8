-- uses: fact_application
SELECT cohort_month, d.days, count(*) AS cvs_sent,
       CASE WHEN ripe THEN avg(CASE WHEN daystointerview <= d.days THEN 1.0 ELSE 0.0 END) END AS interview_rate,
       CASE WHEN ripe THEN avg(CASE WHEN daystooffer <= d.days THEN 1.0 ELSE 0.0 END) END AS offer_rate,
       CASE WHEN ripe THEN avg(CASE WHEN daystoplaced <= d.days THEN 1.0 ELSE 0.0 END) END AS placed_rate
FROM (SELECT *, date_trunc('month', strptime(CAST(submitteddatekey AS VARCHAR), '%Y%m%d'))::DATE AS cohort_month
      FROM fact_application WHERE submitteddatekey <> -1) a,
     (SELECT unnest([30, 60, 90, 180]) AS days) d,
     LATERAL (SELECT last_day(cohort_month) + d.days <= DATE '2026-10-31' AS ripe) r
GROUP BY cohort_month, d.days, ripe
