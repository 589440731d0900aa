"""Reference SQL for the reports on audits, sharing and completeness (DuckDB, over the raw tables).

The statements take the plain way where the library takes a faster one: audits
are joined with each other, and the Gini coefficient compares all pairs of schools.
"""

from devicecensus.plans.reference_sql import INGEST_DEVICES, PREPARED_SOURCES, inventory_key_sql, inventory_name_sql

_GROUP = "CASE WHEN contains(asset_type, 'LAPTOP') THEN 'LAPTOP' ELSE asset_type END"
_CLASS = """CASE asset_group WHEN 'TABLET/IPAD' THEN 'ipad' WHEN 'LAPTOP' THEN 'laptop' WHEN 'DESKTOP' THEN 'desktop'
     WHEN 'WHITEBOARD (INTERACTIVE)' THEN 'whiteboard' WHEN 'PROJECTOR (LCD)' THEN 'projector' END"""

_LINES = f"""
lines AS (
  SELECT * FROM (SELECT *, {inventory_key_sql('location_name')} AS school_key, {_GROUP} AS asset_group
                 FROM ({INGEST_DEVICES}))
  WHERE NOT coalesce(school_key IN ('c.o.i.c.e. academy', 'warehouse', 'youth services center'), false)
)
"""

_SCANS = f"""
scans AS (
  SELECT scan_id, audit_date, upper(serial) AS serial, {inventory_key_sql('location_name')} AS school_key,
         {_GROUP} AS asset_group
  FROM (SELECT scan_id, audit_date, nullif(trim(serial, ' ' || chr(9)), 'NA') AS serial,
               nullif(trim(location_name, ' ' || chr(9)), 'NA') AS location_name,
               nullif(trim(asset_type, ' ' || chr(9)), 'NA') AS asset_type FROM audit_scans)
)
"""

_TOTALS = f"""
schools AS (SELECT school_key, sum(enrolled) AS students FROM enr GROUP BY school_key),
totals AS (
  SELECT asset_class, school_key, students,
         (SELECT count(*) FROM lines l WHERE l.school_key IS NOT DISTINCT FROM s.school_key
                                         AND {_CLASS} = asset_class) AS devices
  FROM schools s, (VALUES ('ipad'), ('laptop'), ('desktop'), ('whiteboard'), ('projector')) c(asset_class)
)
"""

INVENTORY_COMPLETENESS_BY_SCHOOL = "\nUNION ALL\n".join(
    f"""SELECT {inventory_name_sql('location_name')} AS school_name, '{column}' AS column_name, count(*) AS lines,
        count(*) - count({column}) AS missing, count(*) FILTER (WHERE CAST({column} AS VARCHAR) = '') AS blank,
        (count(*) - count({column})) / count(*) AS missing_share FROM ({INGEST_DEVICES}) GROUP BY 1"""
    for column in ("serial", "asset_type", "manufacturer", "model", "asset_tag", "shipping_date", "status", "room",
                   "purchase_order", "funding_source", "unit_cost", "last_audit"))

RECONCILE_INVENTORY_AUDITS = f"""WITH {_SCANS},
last_scans AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY audit_date, serial ORDER BY scan_id DESC) AS n
                 FROM scans WHERE serial <> '') WHERE n = 1
),
a AS (SELECT * FROM last_scans WHERE audit_date = (SELECT min(audit_date) FROM audit_scans)),
b AS (SELECT * FROM last_scans WHERE audit_date = (SELECT max(audit_date) FROM audit_scans))
SELECT coalesce(a.serial, b.serial) AS serial, CASE WHEN b.serial IS NULL THEN a.asset_group ELSE b.asset_group END,
       a.school_key AS from_key, b.school_key AS to_key,
       CASE WHEN a.serial IS NULL THEN 'added' WHEN b.serial IS NULL THEN 'missing'
            WHEN a.school_key IS DISTINCT FROM b.school_key THEN 'moved' ELSE 'kept' END AS outcome
FROM a FULL JOIN b ON a.serial = b.serial
"""

INVENTORY_VERSUS_AUDIT = f"""WITH {_LINES}, {_SCANS},
latest AS (SELECT * FROM scans WHERE audit_date = (SELECT max(audit_date) FROM audit_scans)),
listed AS (SELECT DISTINCT school_key, upper(serial) AS serial FROM lines WHERE serial <> ''),
checked AS (
  SELECT school_key, EXISTS (SELECT 1 FROM latest s WHERE s.serial = l.serial
                             AND s.school_key IS NOT DISTINCT FROM l.school_key) AS here,
         EXISTS (SELECT 1 FROM latest s WHERE s.serial = l.serial) AS anywhere
  FROM listed l
),
keys AS (SELECT school_key, count(*) FILTER (WHERE serial IS NULL OR serial = '') AS no_serial FROM lines GROUP BY 1)
SELECT k.school_key, count(c.here) AS serials, count(*) FILTER (WHERE here), count(*) FILTER (WHERE anywhere AND NOT here),
       count(*) FILTER (WHERE NOT anywhere), k.no_serial,
       CASE WHEN count(c.here) > 0 THEN count(*) FILTER (WHERE NOT anywhere) / count(c.here) END
FROM keys k LEFT JOIN checked c ON k.school_key IS NOT DISTINCT FROM c.school_key GROUP BY k.school_key, k.no_serial
"""

COVERAGE_CHANGE_BETWEEN_AUDITS = f"""WITH {PREPARED_SOURCES}, {_SCANS},
named AS (SELECT scan_id, {inventory_name_sql("nullif(trim(location_name, ' ' || chr(9)), 'NA')")} AS school_name
          FROM audit_scans),
counted AS (
  SELECT {_CLASS} AS asset_class, n.school_name, r.level_text, avg(r.at_risk_pct) AS at_risk,
         count(r.at_risk_pct) AS known, count(*) AS rows_, avg(f.staff_n + e.enrolled) AS population,
         count(*) FILTER (WHERE audit_date = (SELECT min(audit_date) FROM audit_scans)) AS from_count,
         count(*) FILTER (WHERE audit_date = (SELECT max(audit_date) FROM audit_scans)) AS to_count
  FROM scans s JOIN named n USING (scan_id) JOIN enr e ON s.school_key IS NOT DISTINCT FROM e.school_key
  LEFT JOIN risk r ON s.school_key IS NOT DISTINCT FROM r.school_key
  LEFT JOIN staff_n f ON s.school_key IS NOT DISTINCT FROM f.school_key
  WHERE r.level_text IN (SELECT DISTINCT level_text FROM fact)
    AND NOT coalesce(s.school_key IN ('c.o.i.c.e. academy', 'warehouse', 'youth services center'), false)
    AND audit_date IN ((SELECT min(audit_date) FROM audit_scans), (SELECT max(audit_date) FROM audit_scans))
  GROUP BY 1, 2, 3
)
SELECT asset_class, school_name, level_text, CASE WHEN known = rows_ THEN at_risk END, population, from_count, to_count,
       CASE WHEN from_count > 1 THEN population / from_count END AS from_ppd,
       CASE WHEN to_count > 1 THEN population / to_count END AS to_ppd, to_ppd - from_ppd AS change
FROM counted WHERE asset_class IS NOT NULL
"""

DEVICE_REALLOCATION_BALANCE = f"""WITH {PREPARED_SOURCES}, {_LINES}, {_TOTALS},
quotas AS (
  SELECT *, sum(devices) OVER c * students // sum(students) OVER c AS whole,
         sum(devices) OVER c * students % sum(students) OVER c AS rest
  FROM totals WINDOW c AS (PARTITION BY asset_class)
),
fair AS (
  SELECT *, CAST(whole + CASE WHEN row_number() OVER (PARTITION BY asset_class ORDER BY rest DESC, school_key)
                       <= sum(devices) OVER c - sum(whole) OVER c THEN 1 ELSE 0 END AS BIGINT) AS fair_devices
  FROM quotas WINDOW c AS (PARTITION BY asset_class)
)
SELECT asset_class, school_key, students, devices, fair_devices, devices - fair_devices AS surplus FROM fair
"""

DEVICE_ACCESS_INEQUALITY = f"""WITH {PREPARED_SOURCES}, {_LINES}, {_TOTALS},
sums AS (SELECT asset_class, sum(students) AS students, sum(devices) AS devices,
                coalesce(sum(students) FILTER (WHERE devices = 0), 0) AS students_without FROM totals GROUP BY 1)
SELECT s.*, CASE WHEN s.devices > 0 THEN (
         SELECT sum(i.students * j.students * abs(i.devices / i.students - j.devices / j.students))
         FROM totals i JOIN totals j USING (asset_class) WHERE i.asset_class = s.asset_class
       ) / (2.0 * s.students * s.devices) END AS gini
FROM sums s
"""

DEVICE_SPEND_PER_STUDENT = f"""WITH {PREPARED_SOURCES}, {_LINES},
schools AS (SELECT school_key, sum(enrolled) AS students FROM enr GROUP BY school_key),
spent AS (SELECT school_key AS k, count(*) AS devices, count(unit_cost) AS priced, sum(unit_cost) AS spend,
                 sum(unit_cost) FILTER (WHERE funding_source = 'Title I') AS fund FROM lines GROUP BY 1),
needy AS (SELECT school_key AS k, CASE WHEN count(*) = count(at_risk_pct) THEN avg(at_risk_pct) END AS at_risk
          FROM risk GROUP BY 1)
SELECT school_key, students, coalesce(devices, 0), coalesce(priced, 0), coalesce(spend, 0), coalesce(spend, 0) / students,
       CASE WHEN spend > 0 THEN coalesce(fund, 0) / spend END, at_risk
FROM schools LEFT JOIN spent s ON school_key IS NOT DISTINCT FROM s.k
LEFT JOIN needy n ON school_key IS NOT DISTINCT FROM n.k
"""

TESTING_READINESS_BY_SCHOOL = f"""WITH {PREPARED_SOURCES}, {_LINES},
schools AS (
  SELECT school_key, CASE WHEN count(*) = count(enrolled_3_12) THEN sum(enrolled_3_12) END AS tested_students,
         (SELECT count(*) FROM lines l WHERE l.school_key IS NOT DISTINCT FROM e.school_key
                                         AND asset_group IN ('LAPTOP', 'DESKTOP')) AS computers
  FROM enr e GROUP BY school_key
)
SELECT *, tested_students / nullif(computers, 0), CAST(ceil(tested_students / nullif(computers, 0)) AS BIGINT) FROM schools
"""

UNMATCHED_STAFF_SHARE = f"""WITH {PREPARED_SOURCES},
kept AS (
  SELECT DISTINCT nullif(trim(school_code, ' ' || chr(9)), 'NA') AS school_code,
         nullif(trim(school_name, ' ' || chr(9)), 'NA') AS school_name
  FROM enrollment WHERE nullif(trim(lea_name, ' ' || chr(9)), 'NA') = 'Capital City Public Schools' AND enrolled > 100
),
keyed AS (
  SELECT *, trim(regexp_replace(regexp_replace(replace(regexp_replace(lower(school_name),
      ' middle school| high school| elementary school| education campus', '', 'g'), ' @ francis-stevens', ' francis-stevens'),
      '(?s)[,@(].*', '', 'g'), 'benjamin |duke | college preparatory|woodrow | i\\.| c\\.|h\\.|d\\.', '', 'g'),
      ' ' || chr(9) || chr(13) || chr(10)) AS school_key FROM kept
),
worked AS (SELECT building_code, k.school_key AS staff_key FROM staff s JOIN staff_buildings USING (record_id)
           JOIN (SELECT DISTINCT department_name, school_key FROM staff_keyed) k USING (department_name))
SELECT school_code, school_name, count(building_code) AS staff_records,
       count(*) FILTER (WHERE building_code IS NOT NULL AND staff_key NOT IN (SELECT school_key FROM enr)) AS unmatched,
       count(*) FILTER (WHERE staff_key IN (SELECT school_key FROM enr) AND staff_key <> school_key) AS elsewhere,
       unmatched / nullif(staff_records, 0) AS unmatched_share
FROM keyed LEFT JOIN worked ON building_code = school_code GROUP BY school_code, school_name
"""

MODEL_AGE_PROFILE = f"""WITH {PREPARED_SOURCES}
SELECT model, count(*), count(ship_date), min(year(ship_date)), median(year(ship_date)), max(year(ship_date)),
       count(DISTINCT school_key) FILTER (WHERE school_key IN (SELECT school_key FROM enr))
FROM dated d LEFT JOIN loc l ON d.location_name IS NOT DISTINCT FROM l.location_name
WHERE model <> '' AND NOT coalesce(school_key IN ('c.o.i.c.e. academy', 'warehouse', 'youth services center'), false)
GROUP BY model
"""

SHIP_DATE_CONTRADICTIONS = f"""WITH {PREPARED_SOURCES},
seen AS (SELECT serial, audit_date AS day FROM audit_scans UNION ALL SELECT serial, CAST(event_time AS DATE) FROM device_moves
         UNION ALL SELECT serial, CAST(last_audit AS DATE) FROM devices),
first_seen AS (SELECT upper(trim(serial, ' ' || chr(9))) AS tag, min(day) AS first_day FROM seen GROUP BY 1)
SELECT tag, ship_date, CASE WHEN shipping_date = '' THEN 'vendor' ELSE 'inventory' END AS date_source, first_day,
       CAST(ship_date - first_day AS INTEGER), count(*)
FROM dated JOIN first_seen ON upper(serial) = tag WHERE tag <> '' AND ship_date > first_day GROUP BY ALL
"""

DEVICE_REGISTER = f"""WITH {PREPARED_SOURCES},
sightings AS (
  SELECT upper(serial) AS serial, last_audit AS t, 0 AS kind, NULL AS n, location_name, FALSE AS retired, asset_type
  FROM ({INGEST_DEVICES})
  UNION ALL SELECT upper(nullif(trim(serial, ' ' || chr(9)), 'NA')), CAST(audit_date AS TIMESTAMP), 1, scan_id,
         nullif(trim(location_name, ' ' || chr(9)), 'NA'), FALSE, nullif(trim(asset_type, ' ' || chr(9)), 'NA') FROM audit_scans
  UNION ALL SELECT upper(nullif(trim(serial, ' ' || chr(9)), 'NA')), event_time, 2, event_id,
         nullif(trim(to_location, ' ' || chr(9)), 'NA'), upper(event_type) = 'RETIRE', NULL FROM device_moves
),
ranked AS (SELECT *, {_GROUP} AS asset_group, row_number() OVER (PARTITION BY serial ORDER BY t DESC NULLS LAST, kind DESC,
             n DESC NULLS LAST, location_name DESC NULLS LAST) AS r FROM sightings WHERE serial <> ''),
shipped AS (SELECT upper(serial) AS serial, min(ship_date) AS ship_date FROM dated GROUP BY 1)
SELECT a.serial, min(asset_group), max({inventory_key_sql('location_name')}) FILTER (WHERE r = 1), max(t) FILTER (WHERE r = 1),
       max(CASE kind WHEN 0 THEN 'inventory' WHEN 1 THEN 'audit' ELSE 'event' END) FILTER (WHERE r = 1),
       CASE WHEN bool_or(retired) FILTER (WHERE r = 1) THEN 'retired' WHEN bool_or(retired) THEN 'reappeared' ELSE 'active' END,
       any_value(ship_date), min(kind) = 0
FROM ranked a LEFT JOIN shipped s ON a.serial = s.serial GROUP BY a.serial
"""

DEVICE_LIFE_TABLE = f"""WITH {PREPARED_SOURCES},
shipped AS (SELECT {_GROUP} AS asset_group, upper(serial) AS serial, min(ship_date) AS ship_date FROM dated
            WHERE serial <> '' GROUP BY 1, 2 HAVING min(ship_date) < DATE '2017-07-01'),
gone AS (SELECT upper(nullif(trim(serial, ' ' || chr(9)), 'NA')) AS serial, event_time FROM device_moves
         WHERE upper(event_type) = 'RETIRE'),
rates AS (
  SELECT asset_group, CAST(date_sub('year', ship_date, DATE '2017-07-01') AS INTEGER) AS age, count(*) AS devices,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM gone g WHERE g.serial = s.serial AND event_time < DATE '2018-07-01')) AS retired
  FROM shipped s WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.serial = s.serial AND event_time < DATE '2017-07-01')
  GROUP BY 1, 2
)
SELECT *, retired / devices, product(1 - retired / devices) OVER (PARTITION BY asset_group ORDER BY age) FROM rates
"""
