-- Per-subject time-in-range report, manual and auto rows, 18 mean daily percentages.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(reading_date, '\d{1,2}/\d{1,2}/\d{4}')
               AND regexp_full_match(reading_time, '\d{1,2}:\d{1,2}:\d{1,2}')
              THEN try_strptime(reading_date || ' ' || reading_time, '%m/%d/%Y %H:%M:%S') END AS ts
  FROM cgm_readings
), readings AS (
  SELECT reading_id, max(subject_id) AS subject_id, max(ts) AS ts,
         max(CASE WHEN isnan(sensor_glucose) THEN NULL ELSE sensor_glucose END) AS glucose
  FROM parsed GROUP BY reading_id HAVING max(ts) IS NOT NULL
), pump AS (
  SELECT event_id, max(subject_id) AS subject_id, max(alarm) AS alarm,
         max(CASE WHEN regexp_full_match(event_date, '\d{1,2}/\d{1,2}/\d{4}')
                   AND regexp_full_match(event_time, '\d{1,2}:\d{1,2}:\d{1,2}')
                  THEN try_strptime(event_date || ' ' || event_time, '%m/%d/%Y %H:%M:%S') END) AS ts
  FROM pump_events GROUP BY event_id
), switches AS (
  SELECT subject_id, min(ts) AS switch_ts FROM pump
  WHERE alarm = 'AUTO MODE ACTIVE PLGM OFF' AND ts IS NOT NULL GROUP BY subject_id
), null_days AS (
  SELECT DISTINCT subject_id, CAST(ts AS DATE) AS day FROM readings WHERE glucose IS NULL
), split AS (
  SELECT r.subject_id, CAST(r.ts AS DATE) AS day, r.ts, r.glucose,
         CASE WHEN r.ts >= s.switch_ts THEN 'auto' ELSE 'manual' END AS mode
  FROM readings r JOIN switches s USING (subject_id)
  WHERE (r.subject_id, CAST(r.ts AS DATE)) NOT IN (SELECT (subject_id, day) FROM null_days)
), daily AS (
  SELECT subject_id, mode, day, count(*) AS readings,
    count(*) FILTER (WHERE hour(ts) < 6 AND glucose > 180) AS overnight_hyper,
    count(*) FILTER (WHERE hour(ts) < 6 AND glucose > 250) AS overnight_hyper_critical,
    count(*) FILTER (WHERE hour(ts) < 6 AND glucose BETWEEN 70 AND 180) AS overnight_in_range,
    count(*) FILTER (WHERE hour(ts) < 6 AND glucose BETWEEN 70 AND 150) AS overnight_in_range_secondary,
    count(*) FILTER (WHERE hour(ts) < 6 AND glucose < 70) AS overnight_hypo_l1,
    count(*) FILTER (WHERE hour(ts) < 6 AND glucose < 54) AS overnight_hypo_l2,
    count(*) FILTER (WHERE hour(ts) >= 6 AND glucose > 180) AS daytime_hyper,
    count(*) FILTER (WHERE hour(ts) >= 6 AND glucose > 250) AS daytime_hyper_critical,
    count(*) FILTER (WHERE hour(ts) >= 6 AND glucose BETWEEN 70 AND 180) AS daytime_in_range,
    count(*) FILTER (WHERE hour(ts) >= 6 AND glucose BETWEEN 70 AND 150) AS daytime_in_range_secondary,
    count(*) FILTER (WHERE hour(ts) >= 6 AND glucose < 70) AS daytime_hypo_l1,
    count(*) FILTER (WHERE hour(ts) >= 6 AND glucose < 54) AS daytime_hypo_l2,
    count(*) FILTER (WHERE glucose > 180) AS wholeday_hyper,
    count(*) FILTER (WHERE glucose > 250) AS wholeday_hyper_critical,
    count(*) FILTER (WHERE glucose BETWEEN 70 AND 180) AS wholeday_in_range,
    count(*) FILTER (WHERE glucose BETWEEN 70 AND 150) AS wholeday_in_range_secondary,
    count(*) FILTER (WHERE glucose < 70) AS wholeday_hypo_l1,
    count(*) FILTER (WHERE glucose < 54) AS wholeday_hypo_l2
  FROM split GROUP BY subject_id, mode, day HAVING count(*) >= 231
), means AS (
  SELECT subject_id, mode,
    avg(CASE WHEN overnight_hyper > 0 THEN overnight_hyper / 288.0 * 100 END) AS overnight_hyper,
    avg(CASE WHEN overnight_hyper_critical > 0 THEN overnight_hyper_critical / 288.0 * 100 END) AS overnight_hyper_critical,
    avg(CASE WHEN overnight_in_range > 0 THEN overnight_in_range / 288.0 * 100 END) AS overnight_in_range,
    avg(CASE WHEN overnight_in_range_secondary > 0 THEN overnight_in_range_secondary / 288.0 * 100 END) AS overnight_in_range_secondary,
    avg(CASE WHEN overnight_hypo_l1 > 0 THEN overnight_hypo_l1 / 288.0 * 100 END) AS overnight_hypo_l1,
    avg(CASE WHEN overnight_hypo_l2 > 0 THEN overnight_hypo_l2 / 288.0 * 100 END) AS overnight_hypo_l2,
    avg(CASE WHEN daytime_hyper > 0 THEN daytime_hyper / 288.0 * 100 END) AS daytime_hyper,
    avg(CASE WHEN daytime_hyper_critical > 0 THEN daytime_hyper_critical / 288.0 * 100 END) AS daytime_hyper_critical,
    avg(CASE WHEN daytime_in_range > 0 THEN daytime_in_range / 288.0 * 100 END) AS daytime_in_range,
    avg(CASE WHEN daytime_in_range_secondary > 0 THEN daytime_in_range_secondary / 288.0 * 100 END) AS daytime_in_range_secondary,
    avg(CASE WHEN daytime_hypo_l1 > 0 THEN daytime_hypo_l1 / 288.0 * 100 END) AS daytime_hypo_l1,
    avg(CASE WHEN daytime_hypo_l2 > 0 THEN daytime_hypo_l2 / 288.0 * 100 END) AS daytime_hypo_l2,
    avg(CASE WHEN wholeday_hyper > 0 THEN wholeday_hyper / 288.0 * 100 END) AS wholeday_hyper,
    avg(CASE WHEN wholeday_hyper_critical > 0 THEN wholeday_hyper_critical / 288.0 * 100 END) AS wholeday_hyper_critical,
    avg(CASE WHEN wholeday_in_range > 0 THEN wholeday_in_range / 288.0 * 100 END) AS wholeday_in_range,
    avg(CASE WHEN wholeday_in_range_secondary > 0 THEN wholeday_in_range_secondary / 288.0 * 100 END) AS wholeday_in_range_secondary,
    avg(CASE WHEN wholeday_hypo_l1 > 0 THEN wholeday_hypo_l1 / 288.0 * 100 END) AS wholeday_hypo_l1,
    avg(CASE WHEN wholeday_hypo_l2 > 0 THEN wholeday_hypo_l2 / 288.0 * 100 END) AS wholeday_hypo_l2
  FROM daily GROUP BY subject_id, mode
)
SELECT s.subject_id, m.mode,
  x.overnight_hyper, x.overnight_hyper_critical, x.overnight_in_range, x.overnight_in_range_secondary,
  x.overnight_hypo_l1,
  CASE WHEN m.mode = 'manual' THEN coalesce(x.overnight_hypo_l2, 0) ELSE x.overnight_hypo_l2 END AS overnight_hypo_l2,
  x.daytime_hyper, x.daytime_hyper_critical, x.daytime_in_range, x.daytime_in_range_secondary,
  x.daytime_hypo_l1, x.daytime_hypo_l2,
  x.wholeday_hyper, x.wholeday_hyper_critical, x.wholeday_in_range, x.wholeday_in_range_secondary,
  x.wholeday_hypo_l1, x.wholeday_hypo_l2
FROM switches s
CROSS JOIN (VALUES ('manual'), ('auto')) m(mode)
LEFT JOIN means x ON x.subject_id = s.subject_id AND x.mode = m.mode
