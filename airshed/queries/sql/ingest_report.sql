WITH lines AS (SELECT country_code AS code FROM country_config WHERE in_europe UNION ALL SELECT 'TOTAL'),
bad AS (SELECT * FROM page_validation WHERE state IN ('failed', 'corrupt'))
SELECT 'countries' AS stage, 'stations' AS metric, code AS item,
    (SELECT count(*) FROM ingest_stations WHERE code IN (country_code, 'TOTAL'))::DOUBLE AS figure, NULL::DATE AS day
FROM lines
UNION ALL
SELECT 'countries', 'readings', code,
    (SELECT count(*) FROM ingest_europe_run WHERE code IN (country_code, 'TOTAL')), NULL
FROM lines
UNION ALL SELECT 'parameters', 'readings', parameter, count(*), NULL FROM ingest_europe_run GROUP BY parameter
UNION ALL SELECT 'dates', 'first_date', '', NULL, min(date) FROM ingest_europe_run
UNION ALL SELECT 'dates', 'last_date', '', NULL, max(date) FROM ingest_europe_run
UNION ALL SELECT 'pages', 'failed', kind, count(*) FILTER (state = 'failed'), NULL FROM bad GROUP BY kind
UNION ALL SELECT 'pages', 'corrupt', kind, count(*) FILTER (state = 'corrupt'), NULL FROM bad GROUP BY kind
