"""Reference SQL for the equity reports, written independently of the Spark code.

Each constant states in plain SQL (DuckDB dialect, over the raw tables
``devices``, ``vendor_dates``, ``enrollment``, ``budget`` and ``staff``) what
a report returns.  Tests run the same report on Spark and through these
statements and compare the rows.  The rule chains are spelled out here
literally rather than generated from ``functions.rules``, so a mistake in
either place shows up as a difference.
"""

# Cleaned sources, the four key chains, the backfill, the prepared inventory
# and the fact, as a list of common table expressions.
PREPARED_SOURCES = r"""
pad AS (SELECT ' ' || chr(9) AS ws, ' ' || chr(9) || chr(13) || chr(10) AS kws),
dev AS (
  SELECT nullif(trim(serial, p.ws), 'NA') AS serial,
         nullif(trim(location_name, p.ws), 'NA') AS location_name,
         nullif(trim(asset_type, p.ws), 'NA') AS asset_type,
         nullif(trim(manufacturer, p.ws), 'NA') AS manufacturer,
         nullif(trim(model, p.ws), 'NA') AS model,
         nullif(trim(shipping_date, p.ws), 'NA') AS shipping_date,
         nullif(trim(room, p.ws), 'NA') AS room
  FROM devices, pad p
),
vend AS (
  SELECT service_tag, system_ship_date FROM (
    SELECT nullif(trim(service_tag, p.ws), 'NA') AS service_tag,
           nullif(trim(system_ship_date, p.ws), 'NA') AS system_ship_date,
           row_number() OVER (PARTITION BY nullif(trim(service_tag, p.ws), 'NA') ORDER BY row_id) AS rn
    FROM vendor_dates, pad p) WHERE rn = 1
),
backfilled AS (
  SELECT d.*, CASE WHEN d.shipping_date = '' THEN v.system_ship_date ELSE d.shipping_date END AS date_text
  FROM dev d LEFT JOIN vend v ON d.serial IS NOT DISTINCT FROM v.service_tag
),
dated AS (
  SELECT *, CAST(try_strptime(nullif(regexp_extract(date_text, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''),
                              '%m/%d/%Y') AS DATE) AS ship_date
  FROM backfilled
),
loc_name AS (
  SELECT location_name,
         CASE WHEN n IN ('bilingual school-oyster campus', 'bilingual school- adams campus')
              THEN 'oyster-adams bilingual school' ELSE n END AS school_name
  FROM (SELECT location_name,
               replace(replace(replace(replace(lower(location_name), ' es', ' elementary school'),
                 ' ms', ' middle school'), ' hs', ' high school'), ' ec', ' education campus') AS n
        FROM (SELECT DISTINCT location_name FROM dev))
),
loc AS (
  SELECT l.location_name, l.school_name,
         trim(regexp_replace(
                replace(regexp_replace(l.school_name, ' middle school| high school| elementary school| education campus', '', 'g'),
                        ' @ francis-stevens', ' francis-stevens'),
                '(?s)[,@(].*| alternative|h\.|d\. ', '', 'g'), p.kws) AS school_key,
         CASE WHEN contains(lower(l.location_name), ' es') THEN 'elementary'
              WHEN contains(lower(l.location_name), ' ms') OR contains(lower(l.location_name), ' middle school') THEN 'middle'
              WHEN contains(lower(l.location_name), ' hs') THEN 'high'
              WHEN contains(lower(l.location_name), ' ec') THEN 'education campus'
              ELSE 'other' END AS level
  FROM loc_name l, pad p
),
inventory AS (
  SELECT d.serial, l.school_name, l.school_key,
         CASE WHEN contains(d.asset_type, 'LAPTOP') THEN 'LAPTOP' ELSE d.asset_type END AS asset_group,
         d.manufacturer, l.level,
         CAST(CASE WHEN contains(l.school_key, 'macfarland') THEN 2016 WHEN contains(l.school_key, 'brookland') THEN 2015
              WHEN contains(l.school_key, 'river terrace') THEN 2015 WHEN contains(l.school_key, 'van ness') THEN 2015
              WHEN contains(l.school_key, 'ron brown') THEN 2016 WHEN contains(l.school_key, 'ballou') THEN 2015
              WHEN contains(l.school_key, 'cardozo') THEN 2013 WHEN contains(l.school_key, 'cleveland') THEN 2015
              WHEN contains(l.school_key, 'deal') THEN 2014 WHEN contains(l.school_key, 'dunbar') THEN 2013
              WHEN contains(l.school_key, 'ellington') THEN 2017 WHEN contains(l.school_key, 'hearst') THEN 2015
              WHEN contains(l.school_key, 'lafayette') THEN 2015 WHEN contains(l.school_key, 'mann') THEN 2015
              WHEN contains(l.school_key, 'marie reed') THEN 2017 WHEN contains(l.school_key, 'mckinley') THEN 2014
              WHEN contains(l.school_key, 'payne') THEN 2016 WHEN contains(l.school_key, 'powell') THEN 2016
              WHEN contains(l.school_key, 'roosevelt') THEN 2017 WHEN contains(l.school_key, 'stanton') THEN 2016
              WHEN contains(l.school_key, 'stuart-hobson') THEN 2015 WHEN contains(l.school_key, 'turner') THEN 2013
              WHEN contains(l.school_key, 'watkins') THEN 2017 END AS INTEGER) AS modernized_year,
         CAST(CASE WHEN regexp_matches(upper(d.room),
              'OFFICE|STORAGE|PRINCIPAL|MANAGER|TEACHER|LOUNGE|CLOSET|CLINC|BOILER|DESK|NURSE|KITCHEN|CUSTODIA|PSYCHOLOGIST|SOCIAL WORKER|VAULT|SUPPLY ROOM|SUITE')
              THEN 0 ELSE 1 END AS INTEGER) AS classroom,
         d.ship_date,
         CAST(CASE WHEN d.ship_date < DATE '2015-01-01' THEN 1 WHEN d.ship_date >= DATE '2015-01-01' THEN 0 END AS INTEGER) AS over3,
         CAST(CASE WHEN d.ship_date < DATE '2014-01-01' THEN 1 WHEN d.ship_date >= DATE '2014-01-01' THEN 0 END AS INTEGER) AS over4
  FROM dated d LEFT JOIN loc l ON d.location_name IS NOT DISTINCT FROM l.location_name
  WHERE NOT coalesce(l.school_key IN ('c.o.i.c.e. academy', 'warehouse', 'youth services center'), false)
),
enr AS (
  SELECT trim(regexp_replace(
           regexp_replace(
             replace(regexp_replace(lower(e.sn), ' middle school| high school| elementary school| education campus', '', 'g'),
                     ' @ francis-stevens', ' francis-stevens'),
             '(?s)[,@(].*', '', 'g'),
           'benjamin |duke | college preparatory|woodrow | i\.| c\.|h\.|d\.', '', 'g'), p.kws) AS school_key,
         e.enrolled,
         CAST(x03 + x04 + x05 + x06 + x07 + x08 + x09 + x10 + x11 + x12 AS BIGINT) AS enrolled_3_12,
         CAST(x06 + x07 + x08 + x09 + x10 + x11 + x12 AS BIGINT) AS enrolled_6_12
  FROM (SELECT *, nullif(trim(school_name, ' ' || chr(9)), 'NA') AS sn,
               nullif(trim(lea_name, ' ' || chr(9)), 'NA') AS lea FROM enrollment) e, pad p
  WHERE e.lea = 'Capital City Public Schools' AND e.enrolled > 100
),
risk AS (
  SELECT trim(
           replace(replace(replace(
             regexp_replace(
               replace(regexp_replace(lower(b.sn),
                 'college preparatory high school| education campus| middle school| alternative|benjamin | sec| es| ms| hs| ec|h\.|d\.', '', 'g'),
                 ' @ francis-stevens', ' francis-stevens'),
               '(?s)[,@(].*', '', 'g'),
             'cap hill montessori', 'capitol hill montessori school'),
             'oyster-adams bilingual', 'oyster-adams bilingual school'),
             ' ace', ' architecture'), p.kws) AS school_key,
         b.at_risk_pct, b.lt AS level_text
  FROM (SELECT *, nullif(trim(school_name, ' ' || chr(9)), 'NA') AS sn,
               nullif(trim(level_text, ' ' || chr(9)), 'NA') AS lt FROM budget) b, pad p
  WHERE b.budget_year = 2018
),
staff_keyed AS (
  SELECT department_name,
         trim(CASE k
           WHEN 'amidon' THEN 'amidon-bowen'
           WHEN 'capitol hill montessori@logan' THEN 'capitol hill montessori school'
           WHEN 'duke ellington school of arts' THEN 'ellington school of the arts'
           WHEN 'eliot' THEN 'eliot-hine'
           WHEN 'hyde' THEN 'hyde-addison'
           WHEN 'king, ml' THEN 'king'
           WHEN 'lasalle' THEN 'lasalle-backus'
           WHEN 'luke c. moore academy' THEN 'luke moore'
           WHEN 'oyster - adams billingual s' THEN 'oyster-adams bilingual school'
           WHEN 'phelps' THEN 'phelps architecture'
           WHEN 'reed marie lc' THEN 'marie reed'
           WHEN 'ronald brown' THEN 'ron brown'
           WHEN 'school w/out walls' THEN 'school without walls'
           WHEN 'school within school @ goding' THEN 'school-within-school'
           WHEN 'stuart hobson' THEN 'stuart-hobson'
           WHEN 'webb - wheatley' THEN 'wheatley'
           WHEN 'wilson j.o.' THEN 'j.o. wilson'
           WHEN 'harris c.w.' THEN 'c.w. harris'
           WHEN 'francis stevens ec' THEN 'school without walls francis-stevens'
           ELSE k END, p.kws) AS school_key
  FROM (SELECT department_name,
               regexp_replace(lower(department_name),
                 'college prep| benjamin | shs| jhs| es| ms| hs| ec|h\.|d\.', '', 'g') AS k
        FROM staff), pad p
),
staff_n AS (SELECT school_key, count(*) AS staff_n FROM staff_keyed GROUP BY school_key),
fact AS (
  SELECT i.*, e.enrolled, r.at_risk_pct, r.level_text, s.staff_n,
         s.staff_n + e.enrolled AS population, CAST(year(i.ship_date) AS INTEGER) AS ship_year
  FROM inventory i
  JOIN enr e ON i.school_key IS NOT DISTINCT FROM e.school_key
  LEFT JOIN risk r ON i.school_key IS NOT DISTINCT FROM r.school_key
  LEFT JOIN staff_n s ON i.school_key IS NOT DISTINCT FROM s.school_key
  WHERE r.level_text IN ('Elementary', 'Middle', 'High', 'Education Campus')
),
classed AS (
  SELECT *, CASE asset_group WHEN 'TABLET/IPAD' THEN 'ipad' WHEN 'LAPTOP' THEN 'laptop'
              WHEN 'DESKTOP' THEN 'desktop' WHEN 'WHITEBOARD (INTERACTIVE)' THEN 'whiteboard'
              WHEN 'PROJECTOR (LCD)' THEN 'projector' END AS asset_class
  FROM fact
),
coverage AS (
  SELECT asset_class, school_name, level_text, count(*) AS device_count,
         CASE WHEN count(population) = count(*) THEN avg(CAST(population AS DOUBLE)) END AS population,
         CASE WHEN count(enrolled) = count(*) THEN avg(CAST(enrolled AS DOUBLE)) END AS enrolled,
         CASE WHEN count(at_risk_pct) = count(*) THEN
              CASE WHEN min(at_risk_pct) = max(at_risk_pct) THEN min(at_risk_pct) ELSE avg(at_risk_pct) END END AS at_risk
  FROM classed WHERE asset_class IS NOT NULL
  GROUP BY asset_class, school_name, level_text
  HAVING count(*) >= 2
),
device_coverage AS (
  SELECT asset_class, school_name, level_text, device_count, population, enrolled, at_risk,
         population / device_count AS people_per_device, enrolled / device_count AS students_per_device
  FROM coverage
)
"""

BACKFILL_SHIP_DATES = "WITH " + PREPARED_SOURCES + """
SELECT serial, location_name, asset_type, manufacturer, shipping_date, room, ship_date FROM dated
"""

PREPARE_INVENTORY = "WITH " + PREPARED_SOURCES + """
SELECT serial, school_name, school_key, asset_group, manufacturer, level, modernized_year, classroom,
       ship_date, over3, over4 FROM inventory
"""

PREPARE_ENROLLMENT = "WITH " + PREPARED_SOURCES + """
SELECT school_key, enrolled, enrolled_3_12, enrolled_6_12 FROM enr
"""

PREPARE_AT_RISK = "WITH " + PREPARED_SOURCES + """
SELECT school_key, at_risk_pct, level_text FROM risk
"""

PREPARE_STAFF = "WITH " + PREPARED_SOURCES + """
SELECT school_key, staff_n FROM staff_n
"""

ASSET_FACT = "WITH " + PREPARED_SOURCES + """
SELECT serial, school_name, school_key, asset_group, ship_date, ship_year, classroom, over3, over4,
       enrolled, at_risk_pct, level_text, staff_n, population FROM fact
"""

DEVICE_COVERAGE = "WITH " + PREPARED_SOURCES + """
SELECT * FROM device_coverage
ORDER BY asset_class, people_per_device ASC NULLS LAST, school_name, level_text
"""

LAPTOP_COVERAGE = "WITH " + PREPARED_SOURCES + """
SELECT school_name, level_text, device_count, population, enrolled, at_risk, people_per_device,
       students_per_device
FROM device_coverage WHERE asset_class = 'laptop'
ORDER BY people_per_device ASC NULLS LAST, school_name, level_text
"""

COVERAGE_DISTRIBUTION = "WITH " + PREPARED_SOURCES + """
SELECT asset_class, level_text, school_name, people_per_device
FROM device_coverage WHERE people_per_device IS NOT NULL
"""

AGE_SUMMARY = "WITH " + PREPARED_SOURCES + """,
ages AS (
  SELECT asset_group, school_name, min(ship_date) AS min_ship,
         median(CAST(ship_date - DATE '1970-01-01' AS DOUBLE)) AS median_days, max(ship_date) AS max_ship,
         CASE WHEN count(at_risk_pct) = count(*) THEN
              CASE WHEN min(at_risk_pct) = max(at_risk_pct) THEN min(at_risk_pct) ELSE avg(at_risk_pct) END END AS at_risk
  FROM fact WHERE asset_group IN ('LAPTOP', 'DESKTOP') AND ship_date IS NOT NULL
  GROUP BY asset_group, school_name
)
SELECT asset_group, school_name, min_ship,
       CAST(DATE '1970-01-01' + CAST(floor(median_days) AS INTEGER) AS DATE) AS median_ship, max_ship, at_risk,
       CAST(year(DATE '1970-01-01' + CAST(floor(median_days) AS INTEGER)) AS INTEGER) AS median_year
FROM ages ORDER BY asset_group, median_days, school_name
"""

MISSING_DATE_SHARE = "WITH " + PREPARED_SOURCES + """
SELECT asset_group, school_name, avg(CASE WHEN ship_date IS NULL THEN 1.0 ELSE 0.0 END) AS missing_share
FROM fact WHERE asset_group IN ('LAPTOP', 'DESKTOP')
GROUP BY asset_group, school_name
"""

AGE_SPLIT = "WITH " + PREPARED_SOURCES + """
SELECT asset_group, CAST(ship_year < 2015 AS INTEGER) AS before_cutoff, count(*) AS device_count
FROM fact WHERE asset_group IN ('LAPTOP', 'DESKTOP') AND ship_date IS NOT NULL
GROUP BY 1, 2
"""

OLD_DEVICE_SHARE = "WITH " + PREPARED_SOURCES + """,
old AS (
  SELECT asset_group, school_name, count(*) AS old_count FROM fact
  WHERE asset_group IN ('LAPTOP', 'DESKTOP') AND ship_year < 2011
  GROUP BY asset_group, school_name
)
SELECT upper(c.asset_class) AS asset_group, c.school_name, c.level_text,
       o.old_count / c.device_count AS old_share
FROM old o RIGHT JOIN device_coverage c
  ON o.asset_group = upper(c.asset_class) AND o.school_name IS NOT DISTINCT FROM c.school_name
WHERE c.asset_class IN ('laptop', 'desktop')
ORDER BY old_share DESC NULLS LAST
"""

LOOKUP_WORKLIST = "WITH " + PREPARED_SOURCES + """
SELECT d.serial, d.location_name, d.asset_type, d.manufacturer, d.shipping_date
FROM dev d LEFT JOIN loc l ON d.location_name IS NOT DISTINCT FROM l.location_name
WHERE (d.shipping_date IS NULL OR d.shipping_date = '') AND d.manufacturer = 'DELL'
  AND (contains(d.asset_type, 'LAPTOP') OR d.asset_type = 'DESKTOP')
  AND NOT coalesce(l.school_key IN ('c.o.i.c.e. academy', 'warehouse', 'youth services center'), false)
"""

# --- per-value lookups -----------------------------------------------------

_TRIMMED_SITES = r"""
sites AS (SELECT trim(location_name, ' ' || chr(9)) AS location_name, count(*) AS device_lines
          FROM devices GROUP BY 1),
site_names AS (
  SELECT location_name, device_lines,
         CASE WHEN n IN ('bilingual school-oyster campus', 'bilingual school- adams campus')
              THEN 'oyster-adams bilingual school' ELSE n END AS school_name
  FROM (SELECT *, replace(replace(replace(replace(lower(location_name), ' es', ' elementary school'),
                   ' ms', ' middle school'), ' hs', ' high school'), ' ec', ' education campus') AS n FROM sites)
),
site_keys AS (
  SELECT location_name, school_name, device_lines,
         trim(regexp_replace(
                replace(regexp_replace(school_name, ' middle school| high school| elementary school| education campus', '', 'g'),
                        ' @ francis-stevens', ' francis-stevens'),
                '(?s)[,@(].*| alternative|h\.|d\. ', '', 'g'), ' ' || chr(9) || chr(13) || chr(10)) AS school_key
  FROM site_names
)
"""

INVENTORY_SCHOOL_KEYS = "WITH " + _TRIMMED_SITES + """
SELECT location_name, school_name, school_key, device_lines FROM site_keys
"""

ENROLLMENT_SCHOOL_KEYS = """
SELECT sn AS school_name,
       trim(regexp_replace(regexp_replace(
         replace(regexp_replace(lower(sn), ' middle school| high school| elementary school| education campus', '', 'g'),
                 ' @ francis-stevens', ' francis-stevens'), '(?s)[,@(].*', '', 'g'),
         'benjamin |duke | college preparatory|woodrow | i\\.| c\\.|h\\.|d\\.', '', 'g'),
         ' ' || chr(9) || chr(13) || chr(10)) AS school_key
FROM (SELECT DISTINCT trim(school_name, ' ' || chr(9)) AS sn FROM enrollment)
"""

BUDGET_SCHOOL_KEYS = """
SELECT sn AS school_name,
       trim(replace(replace(replace(regexp_replace(
         replace(regexp_replace(lower(sn),
           'college preparatory high school| education campus| middle school| alternative|benjamin | sec| es| ms| hs| ec|h\\.|d\\.', '', 'g'),
           ' @ francis-stevens', ' francis-stevens'), '(?s)[,@(].*', '', 'g'),
         'cap hill montessori', 'capitol hill montessori school'),
         'oyster-adams bilingual', 'oyster-adams bilingual school'), ' ace', ' architecture'),
         ' ' || chr(9) || chr(13) || chr(10)) AS school_key
FROM (SELECT DISTINCT trim(school_name, ' ' || chr(9)) AS sn FROM budget)
"""

STAFF_SCHOOL_KEYS = "WITH " + PREPARED_SOURCES + """
SELECT department_name, min(school_key) AS school_key, count(*) AS staff_rows
FROM staff_keyed GROUP BY department_name
"""

SCHOOL_LEVEL_GUESS = """
SELECT location_name,
       CASE WHEN contains(lower(location_name), ' es') THEN 'elementary'
            WHEN contains(lower(location_name), ' ms') OR contains(lower(location_name), ' middle school') THEN 'middle'
            WHEN contains(lower(location_name), ' hs') THEN 'high'
            WHEN contains(lower(location_name), ' ec') THEN 'education campus'
            ELSE 'other' END AS level
FROM (SELECT DISTINCT trim(location_name, ' ' || chr(9)) AS location_name FROM devices)
"""

BUILDING_YEAR_LOOKUP = "WITH " + _TRIMMED_SITES + """
SELECT school_key,
       CAST(CASE WHEN contains(school_key, 'macfarland') THEN 2016 WHEN contains(school_key, 'brookland') THEN 2015
            WHEN contains(school_key, 'river terrace') THEN 2015 WHEN contains(school_key, 'van ness') THEN 2015
            WHEN contains(school_key, 'ron brown') THEN 2016 WHEN contains(school_key, 'ballou') THEN 2015
            WHEN contains(school_key, 'cardozo') THEN 2013 WHEN contains(school_key, 'cleveland') THEN 2015
            WHEN contains(school_key, 'deal') THEN 2014 WHEN contains(school_key, 'dunbar') THEN 2013
            WHEN contains(school_key, 'ellington') THEN 2017 WHEN contains(school_key, 'hearst') THEN 2015
            WHEN contains(school_key, 'lafayette') THEN 2015 WHEN contains(school_key, 'mann') THEN 2015
            WHEN contains(school_key, 'marie reed') THEN 2017 WHEN contains(school_key, 'mckinley') THEN 2014
            WHEN contains(school_key, 'payne') THEN 2016 WHEN contains(school_key, 'powell') THEN 2016
            WHEN contains(school_key, 'roosevelt') THEN 2017 WHEN contains(school_key, 'stanton') THEN 2016
            WHEN contains(school_key, 'stuart-hobson') THEN 2015 WHEN contains(school_key, 'turner') THEN 2013
            WHEN contains(school_key, 'watkins') THEN 2017 END AS INTEGER) AS modernized_year
FROM (SELECT DISTINCT school_key FROM site_keys)
"""

ROOM_CLASSIFICATION = """
SELECT room,
       CAST(CASE WHEN regexp_matches(upper(room),
            'OFFICE|STORAGE|PRINCIPAL|MANAGER|TEACHER|LOUNGE|CLOSET|CLINC|BOILER|DESK|NURSE|KITCHEN|CUSTODIA|PSYCHOLOGIST|SOCIAL WORKER|VAULT|SUPPLY ROOM|SUITE')
            THEN 0 ELSE 1 END AS INTEGER) AS classroom,
       count(*) AS device_lines
FROM (SELECT trim(room, ' ' || chr(9)) AS room FROM devices) GROUP BY room
"""

ASSET_TYPE_CATALOG = """
SELECT asset_type, asset_group,
       CASE asset_group WHEN 'TABLET/IPAD' THEN 'ipad' WHEN 'LAPTOP' THEN 'laptop' WHEN 'DESKTOP' THEN 'desktop'
            WHEN 'WHITEBOARD (INTERACTIVE)' THEN 'whiteboard' WHEN 'PROJECTOR (LCD)' THEN 'projector' END AS asset_class,
       device_lines
FROM (SELECT asset_type, CASE WHEN contains(asset_type, 'LAPTOP') THEN 'LAPTOP' ELSE asset_type END AS asset_group,
             count(*) AS device_lines
      FROM (SELECT trim(asset_type, ' ' || chr(9)) AS asset_type FROM devices) GROUP BY asset_type)
"""

# --- data quality ----------------------------------------------------------

SCHOOL_KEY_CROSSWALK = "WITH " + PREPARED_SOURCES + """,
tagged AS (
  SELECT school_key, 'd' AS src, 1 AS n FROM inventory
  UNION ALL SELECT school_key, 'e', 1 FROM enr
  UNION ALL SELECT school_key, 'b', 1 FROM risk
  UNION ALL SELECT school_key, 's', 1 FROM staff_keyed
)
SELECT school_key,
       CAST(coalesce(sum(n) FILTER (WHERE src = 'd'), 0) AS BIGINT) AS device_lines,
       CAST(coalesce(sum(n) FILTER (WHERE src = 'e'), 0) AS BIGINT) AS enrollment_rows,
       CAST(coalesce(sum(n) FILTER (WHERE src = 'b'), 0) AS BIGINT) AS budget_rows,
       CAST(coalesce(sum(n) FILTER (WHERE src = 's'), 0) AS BIGINT) AS staff_rows
FROM tagged GROUP BY school_key
"""

UNMATCHED_INVENTORY_SITES = "WITH " + PREPARED_SOURCES + """
SELECT school_name, school_key, count(*) AS device_lines
FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM enr e WHERE e.school_key IS NOT DISTINCT FROM i.school_key)
GROUP BY school_name, school_key
"""

DIMENSION_KEY_COLLISIONS = "WITH " + PREPARED_SOURCES + """,
counted AS (
  SELECT school_key, count(*) FILTER (WHERE src = 'e') AS enrollment_rows,
         count(*) FILTER (WHERE src = 'b') AS budget_rows
  FROM (SELECT school_key, 'e' AS src FROM enr UNION ALL SELECT school_key, 'b' FROM risk)
  GROUP BY school_key
)
SELECT school_key, enrollment_rows, budget_rows,
       CASE WHEN enrollment_rows > 0 AND budget_rows > 0 THEN enrollment_rows * budget_rows
            ELSE enrollment_rows END AS fanout
FROM counted WHERE enrollment_rows > 1 OR budget_rows > 1
"""

DATE_PARSE_AUDIT = r"""
SELECT shipping_date,
       CAST(try_strptime(nullif(regexp_extract(shipping_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''),
                         '%m/%d/%Y') AS DATE) AS parsed,
       count(*) AS device_lines
FROM (SELECT trim(shipping_date, ' ' || chr(9)) AS shipping_date FROM devices) GROUP BY shipping_date
"""

DUPLICATE_SERIALS = r"""
WITH lines AS (
  SELECT upper(trim(serial, ' ' || chr(9))) AS s,
         upper(regexp_replace(trim(location_name, ' ' || chr(9)), '\s+', ' ', 'g')) AS site, *
  FROM devices
)
SELECT s AS serial, count(*) AS lines, count(DISTINCT site) AS sites,
       count(*) - count(DISTINCT (serial, location_name, asset_type, manufacturer, model, asset_tag,
         shipping_date, status, room, purchase_order, funding_source, unit_cost, last_audit, notes,
         custodian_role)) AS exact_repeats
FROM lines WHERE s IS NOT NULL AND s <> ''
GROUP BY s HAVING count(*) >= 2
"""

DEDUP_INVENTORY_LINES = """
SELECT DISTINCT serial, location_name, asset_type, manufacturer, model, asset_tag, shipping_date, status, room,
       purchase_order, funding_source, unit_cost, last_audit, notes, custodian_role
FROM devices
"""

VENDOR_LOOKUP_CONFLICTS = """
WITH v AS (SELECT row_id, service_tag, system_ship_date FROM vendor_dates),
firsts AS (SELECT service_tag, system_ship_date AS first_date FROM
           (SELECT *, row_number() OVER (PARTITION BY service_tag ORDER BY row_id) AS rn FROM v) WHERE rn = 1)
SELECT g.service_tag, g.lookups, g.distinct_dates, f.first_date
FROM (SELECT service_tag, count(*) AS lookups, count(DISTINCT system_ship_date) AS distinct_dates
      FROM v GROUP BY service_tag) g
JOIN firsts f ON g.service_tag IS NOT DISTINCT FROM f.service_tag
WHERE g.distinct_dates >= 2
"""

BACKFILL_OUTCOME_BY_SCHOOL = "WITH " + PREPARED_SOURCES + """
SELECT l.school_name,
       count(*) FILTER (WHERE d.ship_date IS NOT NULL AND NOT coalesce(d.shipping_date = '', false)) AS own_date,
       count(*) FILTER (WHERE d.ship_date IS NOT NULL AND coalesce(d.shipping_date = '', false)) AS vendor_date,
       count(*) FILTER (WHERE d.ship_date IS NULL) AS no_date
FROM dated d LEFT JOIN loc l ON d.location_name IS NOT DISTINCT FROM l.location_name
GROUP BY l.school_name
"""

STAFF_DEPARTMENTS_UNMATCHED = "WITH " + PREPARED_SOURCES + """
SELECT department_name, min(school_key) AS school_key, count(*) AS staff_rows
FROM staff_keyed s
WHERE NOT EXISTS (SELECT 1 FROM enr e WHERE e.school_key IS NOT DISTINCT FROM s.school_key)
GROUP BY department_name
"""

ENROLLMENT_GRADE_CHECK = """
WITH e AS (
  SELECT nullif(trim(lea_code, ' ' || chr(9)), 'NA') AS lea_code,
         nullif(trim(school_code, ' ' || chr(9)), 'NA') AS school_code,
         nullif(trim(school_name, ' ' || chr(9)), 'NA') AS school_name, enrolled,
         CAST(coalesce(pk3, 0) + coalesce(pk4, 0) + coalesce(kg, 0) + coalesce(x01, 0) + coalesce(x02, 0)
           + coalesce(x03, 0) + coalesce(x04, 0) + coalesce(x05, 0) + coalesce(x06, 0) + coalesce(x07, 0)
           + coalesce(x08, 0) + coalesce(x09, 0) + coalesce(x10, 0) + coalesce(x11, 0) + coalesce(x12, 0) AS BIGINT) AS grade_sum,
         CAST((pk3 IS NULL)::INT + (pk4 IS NULL)::INT + (kg IS NULL)::INT + (x01 IS NULL)::INT + (x02 IS NULL)::INT
           + (x03 IS NULL)::INT + (x04 IS NULL)::INT + (x05 IS NULL)::INT + (x06 IS NULL)::INT + (x07 IS NULL)::INT
           + (x08 IS NULL)::INT + (x09 IS NULL)::INT + (x10 IS NULL)::INT + (x11 IS NULL)::INT + (x12 IS NULL)::INT AS INTEGER) AS null_grades
  FROM enrollment
)
SELECT * FROM e WHERE grade_sum <> enrolled OR null_grades > 0
"""

AT_RISK_TREND = "WITH " + PREPARED_SOURCES + """,
b AS (SELECT DISTINCT ON (school_code, budget_year) nullif(trim(school_code, ' ' || chr(9)), 'NA') AS school_code,
             budget_year, nullif(trim(school_name, ' ' || chr(9)), 'NA') AS school_name, at_risk_pct FROM budget),
keyed AS (
  SELECT b.*, k.school_key FROM b LEFT JOIN (""" + BUDGET_SCHOOL_KEYS + """) k ON b.school_name = k.school_name
)
SELECT school_code, budget_year, school_key, at_risk_pct,
       lag(at_risk_pct) OVER (PARTITION BY school_code ORDER BY budget_year) AS prev_pct,
       at_risk_pct - lag(at_risk_pct) OVER (PARTITION BY school_code ORDER BY budget_year) AS change
FROM keyed
"""

MANUFACTURER_MIX = "WITH " + PREPARED_SOURCES + """,
m AS (
  SELECT school_name, asset_group,
         CASE WHEN upper(trim(manufacturer, ' ' || chr(9))) IS NULL OR upper(trim(manufacturer, ' ' || chr(9))) = ''
              THEN 'UNKNOWN' ELSE upper(trim(manufacturer, ' ' || chr(9))) END AS manufacturer,
         count(*) AS devices
  FROM inventory WHERE asset_group IN ('LAPTOP', 'DESKTOP') GROUP BY 1, 2, 3
)
SELECT *, devices / sum(devices) OVER (PARTITION BY school_name, asset_group) AS share FROM m
"""

DEVICE_AGE_HISTOGRAM = "WITH " + PREPARED_SOURCES + """
SELECT asset_group, CAST(year(ship_date) AS INTEGER) AS ship_year, count(*) AS devices
FROM inventory GROUP BY 1, 2
"""

# --- analyses ----------------------------------------------------------------

COVERAGE_BY_LEVEL = "WITH " + PREPARED_SOURCES + """
SELECT asset_class, level_text, count(*) AS schools, CAST(sum(device_count) AS BIGINT) AS devices,
       median(people_per_device) AS median_ppd, min(people_per_device) AS min_ppd, max(people_per_device) AS max_ppd
FROM device_coverage GROUP BY asset_class, level_text
"""

COVERAGE_RANK_WITHIN_LEVEL = "WITH " + PREPARED_SOURCES + """
SELECT asset_class, level_text, school_name, people_per_device,
       CAST(rank() OVER (PARTITION BY asset_class, level_text ORDER BY people_per_device) AS INTEGER) AS coverage_rank,
       count(*) OVER (PARTITION BY asset_class, level_text) AS schools_in_level
FROM device_coverage WHERE people_per_device IS NOT NULL
"""

WORST_COVERED_SCHOOLS = "WITH " + PREPARED_SOURCES + """
SELECT asset_class, school_name, level_text, people_per_device, CAST(position AS INTEGER) AS position
FROM (SELECT *, rank() OVER (PARTITION BY asset_class ORDER BY people_per_device DESC) AS position
      FROM device_coverage WHERE people_per_device IS NOT NULL)
WHERE position <= 10
"""

AT_RISK_COVERAGE_REGRESSION = "WITH " + PREPARED_SOURCES + """
SELECT asset_class, count(*) AS n,
       CASE WHEN min(at_risk) < max(at_risk) THEN regr_slope(people_per_device, at_risk) END AS slope,
       CASE WHEN min(at_risk) < max(at_risk) THEN regr_intercept(people_per_device, at_risk) END AS intercept,
       CASE WHEN min(at_risk) < max(at_risk) THEN corr(people_per_device, at_risk) END AS correlation
FROM device_coverage WHERE at_risk IS NOT NULL AND people_per_device IS NOT NULL
GROUP BY asset_class
"""

AT_RISK_QUARTILE_GAP = "WITH " + PREPARED_SOURCES + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY asset_class ORDER BY at_risk, school_name, level_text) AS rn,
         count(*) OVER (PARTITION BY asset_class) AS n
  FROM device_coverage WHERE at_risk IS NOT NULL AND people_per_device IS NOT NULL
)
SELECT asset_class, CAST(ceil(4 * rn / n) AS INTEGER) AS quartile, count(*) AS schools,
       avg(at_risk) AS mean_at_risk, avg(people_per_device) AS mean_ppd, sum(population) AS total_population,
       CAST(sum(device_count) AS BIGINT) AS total_devices, sum(population) / sum(device_count) AS pooled_ppd
FROM numbered GROUP BY 1, 2
"""

CLASSROOM_DEVICE_SHARE = "WITH " + PREPARED_SOURCES + """
SELECT asset_class, school_name, level_text, count(*) AS devices,
       count(*) FILTER (WHERE classroom = 1) AS in_classrooms,
       count(*) FILTER (WHERE classroom = 1) / count(*) AS classroom_share,
       CASE WHEN count(*) FILTER (WHERE classroom = 1) > 0 AND count(enrolled) = count(*)
            THEN CASE WHEN min(enrolled) = max(enrolled) THEN min(enrolled) ELSE avg(enrolled) END
                 / count(*) FILTER (WHERE classroom = 1) END AS students_per_classroom_device
FROM classed WHERE asset_class IS NOT NULL GROUP BY 1, 2, 3
"""

MODERNIZATION_AGE_GAP = "WITH " + PREPARED_SOURCES + """
SELECT asset_group, CAST(modernized_year IS NOT NULL AS INTEGER) AS modernized, count(*) AS devices,
       median(ship_year) AS median_ship_year, avg(CAST(ship_year < 2015 AS INTEGER)) AS share_before_2015,
       count(*) FILTER (WHERE modernized_year IS NOT NULL AND ship_year >= modernized_year) AS shipped_after_modernization
FROM fact WHERE asset_group IN ('LAPTOP', 'DESKTOP') AND ship_date IS NOT NULL
GROUP BY 1, 2
"""

AGING_FLAGS_BY_SCHOOL = "WITH " + PREPARED_SOURCES + """
SELECT asset_group, school_name, count(*) AS devices, count(ship_date) AS dated,
       CAST(coalesce(sum(over3), 0) AS BIGINT) AS over3, CAST(coalesce(sum(over4), 0) AS BIGINT) AS over4,
       CASE WHEN count(ship_date) > 0 THEN coalesce(sum(over3), 0) / count(ship_date) END AS over3_share
FROM fact WHERE asset_group IN ('LAPTOP', 'DESKTOP') GROUP BY 1, 2
"""

COVERAGE_ROLLUP = "WITH " + PREPARED_SOURCES + """
SELECT asset_class, level_text, school_name,
       CAST(grouping(asset_class) + grouping(level_text) + grouping(school_name) AS INTEGER) AS grouping_level,
       count(*) AS devices
FROM classed WHERE asset_class IS NOT NULL
GROUP BY ROLLUP (asset_class, level_text, school_name)
"""

REPLACEMENT_NEED_BY_SCHOOL = "WITH " + PREPARED_SOURCES + """,
schools AS (
  SELECT asset_class, school_name, level_text, count(*) AS device_count,
         CASE WHEN count(population) = count(*) THEN
              CASE WHEN min(population) = max(population) THEN CAST(min(population) AS DOUBLE)
                   ELSE avg(CAST(population AS DOUBLE)) END END AS population,
         count(*) FILTER (WHERE over4 = 1) AS past_age_count
  FROM classed WHERE asset_class IS NOT NULL
  GROUP BY asset_class, school_name, level_text
  HAVING count(*) >= 2
),
ratios AS (SELECT *, population / device_count AS people_per_device FROM schools),
targets AS (SELECT asset_class, median(people_per_device) AS target_people_per_device FROM ratios GROUP BY 1)
SELECT r.asset_class, school_name, level_text, device_count, population, people_per_device,
       target_people_per_device,
       CAST(CASE WHEN population / nullif(target_people_per_device, 0) IS NOT NULL THEN
            greatest(ceil(round(population / nullif(target_people_per_device, 0), 9)) - device_count, 0) END AS BIGINT)
         AS devices_needed,
       past_age_count
FROM ratios r LEFT JOIN targets t ON r.asset_class = t.asset_class
"""

SCHOOL_SCORECARD = "WITH " + PREPARED_SOURCES + """,
counts AS (
  SELECT school_name, level_text,
         count(*) FILTER (WHERE asset_group = 'LAPTOP') AS laptops,
         count(*) FILTER (WHERE asset_group = 'DESKTOP') AS desktops,
         count(*) FILTER (WHERE asset_group = 'TABLET/IPAD') AS tablets,
         count(*) FILTER (WHERE asset_group = 'WHITEBOARD (INTERACTIVE)') AS whiteboards,
         count(*) FILTER (WHERE asset_group = 'PROJECTOR (LCD)') AS projectors
  FROM fact GROUP BY 1, 2
),
ages AS (
  SELECT school_name,
         CAST(year(DATE '1970-01-01' + CAST(floor(median(CAST(ship_date - DATE '1970-01-01' AS DOUBLE))) AS INTEGER)) AS INTEGER) AS y
  FROM fact WHERE asset_group = 'LAPTOP' AND ship_date IS NOT NULL GROUP BY 1
),
missing AS (
  SELECT school_name, avg(CASE WHEN ship_date IS NULL THEN 1.0 ELSE 0.0 END) AS share
  FROM fact WHERE asset_group = 'LAPTOP' GROUP BY 1
),
old AS (
  SELECT school_name, count(*) AS old_count FROM fact WHERE asset_group = 'LAPTOP' AND ship_year < 2011 GROUP BY 1
)
SELECT c.school_name, c.level_text, c.laptops, c.desktops, c.tablets, c.whiteboards, c.projectors,
       v.people_per_device AS people_per_laptop, a.y AS laptop_median_year, m.share AS laptop_missing_share,
       CASE WHEN v.device_count IS NOT NULL THEN o.old_count / v.device_count END AS laptop_old_share
FROM counts c
LEFT JOIN device_coverage v ON v.asset_class = 'laptop' AND v.school_name IS NOT DISTINCT FROM c.school_name
     AND v.level_text IS NOT DISTINCT FROM c.level_text
LEFT JOIN ages a ON a.school_name IS NOT DISTINCT FROM c.school_name
LEFT JOIN missing m ON m.school_name IS NOT DISTINCT FROM c.school_name
LEFT JOIN old o ON o.school_name IS NOT DISTINCT FROM c.school_name
"""

# --- jobs that write tables -------------------------------------------------

INGEST_DEVICES = """
SELECT nullif(trim(serial, ' ' || chr(9)), 'NA') AS serial,
       nullif(trim(location_name, ' ' || chr(9)), 'NA') AS location_name,
       nullif(trim(asset_type, ' ' || chr(9)), 'NA') AS asset_type,
       nullif(trim(manufacturer, ' ' || chr(9)), 'NA') AS manufacturer,
       nullif(trim(model, ' ' || chr(9)), 'NA') AS model,
       nullif(trim(asset_tag, ' ' || chr(9)), 'NA') AS asset_tag,
       nullif(trim(shipping_date, ' ' || chr(9)), 'NA') AS shipping_date,
       nullif(trim(status, ' ' || chr(9)), 'NA') AS status,
       nullif(trim(room, ' ' || chr(9)), 'NA') AS room,
       nullif(trim(purchase_order, ' ' || chr(9)), 'NA') AS purchase_order,
       nullif(trim(funding_source, ' ' || chr(9)), 'NA') AS funding_source,
       unit_cost, last_audit
FROM devices
"""

READ_INVENTORY_CSV = INGEST_DEVICES

INGEST_VENDOR_DATES = """
SELECT row_id, nullif(trim(service_tag, ' ' || chr(9)), 'NA') AS service_tag,
       nullif(trim(system_ship_date, ' ' || chr(9)), 'NA') AS system_ship_date
FROM vendor_dates
"""


def _null_cells(table: str, text: list[str], other: list[str]) -> str:
    terms = [f"count(*) FILTER (WHERE nullif(trim({c}, ' ' || chr(9)), 'NA') IS NULL)" for c in text]
    terms += [f"count(*) FILTER (WHERE {c} IS NULL)" for c in other]
    return (f"SELECT '{table}' AS table_name, count(*) AS rows_read, count(*) AS rows_written, "
            f"CAST({' + '.join(terms)} AS BIGINT) AS null_cells FROM {table}")


INGEST_SCHOOL_SOURCES = "\nUNION ALL\n".join([
    _null_cells("enrollment", ["lea_code", "lea_name", "school_code", "school_name"],
                ["enrolled", "pk3", "pk4", "kg"] + [f"x{g:02d}" for g in range(1, 13)]),
    _null_cells("budget", ["school_code", "school_name", "level_text"],
                ["budget_year", "at_risk_pct", "ward", "total_budget", "projected_enrollment"]),
    _null_cells("staff", ["department_name", "position_title", "pay_plan", "grade", "hire_date"],
                ["record_id", "fte", "fiscal_year"]),
])

QUARANTINE_DEVICE_ROWS = r"""
WITH d AS (""" + INGEST_DEVICES + r"""),
r AS (
  SELECT 'missing_serial' AS reason, serial, location_name, shipping_date FROM d WHERE serial IS NULL OR serial = ''
  UNION ALL
  SELECT 'missing_location', serial, location_name, shipping_date FROM d WHERE location_name IS NULL OR location_name = ''
  UNION ALL
  SELECT 'bad_date', serial, location_name, shipping_date FROM d
  WHERE shipping_date IS NOT NULL AND shipping_date <> ''
    AND try_strptime(nullif(regexp_extract(shipping_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y') IS NULL
)
SELECT * FROM r
"""

EXPORT_REPORTS_CSV = "WITH " + PREPARED_SOURCES + """
SELECT 'device_coverage' AS report_name, (SELECT count(*) FROM device_coverage) AS rows_read_back
UNION ALL SELECT 'age_summary', (SELECT count(*) FROM (SELECT DISTINCT asset_group, school_name FROM fact
                                 WHERE asset_group IN ('LAPTOP', 'DESKTOP') AND ship_date IS NOT NULL))
UNION ALL SELECT 'missing_date_share', (SELECT count(*) FROM (SELECT DISTINCT asset_group, school_name FROM fact
                                        WHERE asset_group IN ('LAPTOP', 'DESKTOP')))
UNION ALL SELECT 'age_split', (SELECT count(*) FROM (SELECT DISTINCT asset_group, ship_year < 2015 FROM fact
                               WHERE asset_group IN ('LAPTOP', 'DESKTOP') AND ship_date IS NOT NULL))
UNION ALL SELECT 'old_device_share', (SELECT count(*) FROM device_coverage WHERE asset_class IN ('laptop', 'desktop'))
"""

TECH_EQUITY_REPORT_RUN = "WITH " + PREPARED_SOURCES + """
SELECT 'asset_fact' AS output_name, (SELECT count(*) FROM fact) AS rows_written
UNION ALL SELECT 'device_coverage', (SELECT count(*) FROM device_coverage)
UNION ALL SELECT 'coverage_distribution', (SELECT count(*) FROM device_coverage WHERE people_per_device IS NOT NULL)
UNION ALL SELECT 'age_summary', (SELECT count(*) FROM (SELECT DISTINCT asset_group, school_name FROM fact
                                 WHERE asset_group IN ('LAPTOP', 'DESKTOP') AND ship_date IS NOT NULL))
UNION ALL SELECT 'missing_date_share', (SELECT count(*) FROM (SELECT DISTINCT asset_group, school_name FROM fact
                                        WHERE asset_group IN ('LAPTOP', 'DESKTOP')))
UNION ALL SELECT 'age_split', (SELECT count(*) FROM (SELECT DISTINCT asset_group, ship_year < 2015 FROM fact
                               WHERE asset_group IN ('LAPTOP', 'DESKTOP') AND ship_date IS NOT NULL))
UNION ALL SELECT 'old_device_share', (SELECT count(*) FROM device_coverage WHERE asset_class IN ('laptop', 'desktop'))
UNION ALL SELECT 'lookup_worklist', (SELECT count(*) FROM dev d LEFT JOIN loc l ON d.location_name IS NOT DISTINCT FROM l.location_name
  WHERE (d.shipping_date IS NULL OR d.shipping_date = '') AND d.manufacturer = 'DELL'
    AND (contains(d.asset_type, 'LAPTOP') OR d.asset_type = 'DESKTOP')
    AND NOT coalesce(l.school_key IN ('c.o.i.c.e. academy', 'warehouse', 'youth services center'), false))
"""

# --- the device event feed and upserts -----------------------------------


def inventory_name_sql(location: str) -> str:
    """The display school name of a SQL expression with a site name."""
    lowered = f"lower(trim({location}, ' ' || chr(9)))"
    name = (f"replace(replace(replace(replace({lowered}, ' es', ' elementary school'), ' ms', ' middle school'),"
            f" ' hs', ' high school'), ' ec', ' education campus')")
    return (f"(CASE WHEN {name} IN ('bilingual school-oyster campus', 'bilingual school- adams campus') "
            f"THEN 'oyster-adams bilingual school' ELSE {name} END)")


def inventory_key_sql(location: str) -> str:
    """The inventory rule chain applied to a SQL expression."""
    name = inventory_name_sql(location)
    key = (f"replace(regexp_replace({name}, ' middle school| high school| elementary school| education campus', '', 'g'),"
           f" ' @ francis-stevens', ' francis-stevens')")
    key = f"regexp_replace({key}, '(?s)[,@(].*| alternative|h\\.|d\\. ', '', 'g')"
    return f"trim({key}, ' ' || chr(9) || chr(13) || chr(10))"


_UNIQUE_EVENTS = """
ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS _c
                      FROM device_moves) WHERE _c = 1),
dev_ev AS (SELECT upper(trim(serial, ' ' || chr(9))) AS s, * FROM ev WHERE serial IS NOT NULL)
"""

LATE_EVENT_REPORT = "WITH " + _UNIQUE_EVENTS + """
SELECT source_system, CAST(date_trunc('month', event_time) AS DATE) AS month, count(*) AS events,
       count(*) FILTER (WHERE received_at - event_time > INTERVAL 86400 SECONDS) AS late_1d,
       count(*) FILTER (WHERE received_at - event_time > INTERVAL 604800 SECONDS) AS late_7d,
       max(epoch_us(received_at) - epoch_us(event_time)) // 1000000 AS max_delay_s
FROM ev GROUP BY 1, 2
"""

SITE_TRANSFER_MATRIX = "WITH " + _UNIQUE_EVENTS + f"""
SELECT {inventory_key_sql('from_location')} AS from_key, {inventory_key_sql('to_location')} AS to_key,
       count(*) AS transfers, count(DISTINCT serial) AS devices
FROM ev WHERE upper(event_type) = 'TRANSFER' AND from_location IS NOT NULL
GROUP BY 1, 2
"""

SITE_COUNTS_AS_OF = "WITH " + _UNIQUE_EVENTS + """,
latest AS (
  SELECT s, loc FROM (
    SELECT s, trim(to_location, ' ' || chr(9)) AS loc,
           row_number() OVER (PARTITION BY s ORDER BY event_time DESC, event_id DESC) AS rn
    FROM dev_ev WHERE event_time <= TIMESTAMP '2018-01-01 00:00:00') WHERE rn = 1
),
lines AS (
  SELECT upper(trim(serial, ' ' || chr(9))) AS s, trim(location_name, ' ' || chr(9)) AS own FROM devices
)
SELECT CASE WHEN l.loc IS NOT NULL THEN l.loc ELSE d.own END AS site, count(*) AS lines,
       count(*) FILTER (WHERE l.loc IS NOT NULL) AS moved
FROM lines d LEFT JOIN latest l ON d.s = l.s AND d.s <> ''
GROUP BY 1
"""

MERGE_DEVICE_LOCATIONS = "WITH " + _UNIQUE_EVENTS + """
SELECT s AS serial, trim(to_location, ' ' || chr(9)) AS location, to_room AS room, event_type, event_time, event_id,
       coalesce(upper(event_type) = 'RETIRE', false) AS retired
FROM (SELECT *, row_number() OVER (PARTITION BY s ORDER BY event_time DESC, event_id DESC) AS rn FROM dev_ev)
WHERE rn = 1
"""

DEVICE_LOCATION_HISTORY = "WITH " + _UNIQUE_EVENTS + """,
marked AS (
  SELECT s, trim(to_location, ' ' || chr(9)) AS location, event_time, event_id,
         row_number() OVER w AS rn, lag(trim(to_location, ' ' || chr(9))) OVER w AS prev
  FROM dev_ev WINDOW w AS (PARTITION BY s ORDER BY event_time, event_id)
),
changes AS (SELECT * FROM marked WHERE rn = 1 OR location IS DISTINCT FROM prev)
SELECT s AS serial, location, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY s ORDER BY event_time, event_id) AS valid_to, event_id,
       lead(event_time) OVER (PARTITION BY s ORDER BY event_time, event_id) IS NULL AS is_current
FROM changes
"""

COVERAGE_EXCLUDING_RETIRED = "WITH " + PREPARED_SOURCES + "," + _UNIQUE_EVENTS + """,
retired AS (
  SELECT s FROM (SELECT s, event_type,
                        row_number() OVER (PARTITION BY s ORDER BY event_time DESC, event_id DESC) AS rn FROM dev_ev)
  WHERE rn = 1 AND upper(event_type) = 'RETIRE'
),
flagged AS (
  SELECT c.*, r.s IS NOT NULL AS gone
  FROM classed c LEFT JOIN retired r
    ON upper(trim(c.serial, ' ' || chr(9))) = r.s AND upper(trim(c.serial, ' ' || chr(9))) <> ''
  WHERE c.asset_class IN ('laptop', 'desktop')
),
agg AS (
  SELECT asset_class, school_name, level_text,
         count(*) FILTER (WHERE NOT gone) AS device_count, count(*) FILTER (WHERE gone) AS retired_removed,
         CASE WHEN count(population) FILTER (WHERE NOT gone) = count(*) FILTER (WHERE NOT gone)
              THEN avg(CAST(population AS DOUBLE)) FILTER (WHERE NOT gone) END AS pop,
         CASE WHEN count(enrolled) FILTER (WHERE NOT gone) = count(*) FILTER (WHERE NOT gone)
              THEN avg(CAST(enrolled AS DOUBLE)) FILTER (WHERE NOT gone) END AS enr
  FROM flagged GROUP BY 1, 2, 3
)
SELECT asset_class, school_name, level_text, device_count, retired_removed,
       pop / device_count AS people_per_device, enr / device_count AS students_per_device
FROM agg WHERE device_count >= 2
"""

MERGE_VENDOR_LOOKUPS = """
SELECT service_tag, row_id, system_ship_date FROM (
  SELECT *, row_number() OVER (PARTITION BY service_tag ORDER BY row_id) AS rn FROM vendor_dates) WHERE rn = 1
"""

# --- streaming ------------------------------------------------------------

STREAM_DEVICES_INGEST = "SELECT DISTINCT * FROM (" + INGEST_DEVICES + ")"

STREAM_MOVES_DEDUP = "WITH " + _UNIQUE_EVENTS + """
SELECT event_id, serial, event_type, from_location, to_location, to_room, event_time, received_at, source_system, note
FROM ev
"""

STREAM_SITE_DEVICE_COUNTS = "WITH lines AS (SELECT DISTINCT * FROM (" + INGEST_DEVICES + """))
SELECT CASE WHEN n IN ('bilingual school-oyster campus', 'bilingual school- adams campus')
            THEN 'oyster-adams bilingual school' ELSE n END AS school_name,
       asset_group, count(*) AS lines
FROM (SELECT replace(replace(replace(replace(lower(location_name), ' es', ' elementary school'), ' ms', ' middle school'),
                     ' hs', ' high school'), ' ec', ' education campus') AS n,
             CASE WHEN contains(asset_type, 'LAPTOP') THEN 'LAPTOP' ELSE asset_type END AS asset_group
      FROM lines)
GROUP BY 1, 2
"""

STREAM_DAILY_MOVES_BY_SITE = "WITH " + _UNIQUE_EVENTS + """,
marked AS (
  SELECT *, max(event_time) OVER (ORDER BY received_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 7 DAY AS wm
  FROM ev
)
SELECT trim(to_location, ' ' || chr(9)) AS to_location, CAST(event_time AS DATE) AS day,
       count(*) FILTER (WHERE upper(event_type) IN ('TRANSFER', 'ASSIGN')) AS arrivals, count(*) AS events
FROM marked WHERE wm IS NULL OR event_time >= wm
GROUP BY 1, 2
"""

# --- estimates ----------------------------------------------------------------

APPROX_TOP_MODELS = """
SELECT model, count(*) AS est_lines
FROM (SELECT trim(model, ' ' || chr(9)) AS model FROM devices) WHERE model IS NOT NULL AND model <> ''
GROUP BY model ORDER BY est_lines DESC, model LIMIT 20
"""

# Whole-line de-duplication of the device table (NULLs compare equal).
DEDUP_INVENTORY_LINES = """
SELECT DISTINCT * FROM devices
"""

# --- vendor lookups in rounds ---------------------------------------------------

# Every round looks at all lookups up to it again and joins them with the whole worklist.
VENDOR_LOOKUP_ROUNDS = f"""
WITH answers AS (
  SELECT row_id, service_tag, CAST(looked_up_at AS DATE) AS round_day,
         try_strptime(nullif(regexp_extract(system_ship_date, '^\\s*(\\d{{1,2}}/\\d{{1,2}}/\\d{{4}})', 1), ''),
                      '%m/%d/%Y') AS ship_date
  FROM ({INGEST_VENDOR_DATES}) JOIN (SELECT row_id, looked_up_at FROM vendor_dates) USING (row_id)
),
rounds AS (
  SELECT round_day, count(*) AS lookups, row_number() OVER (ORDER BY round_day NULLS FIRST) AS n
  FROM answers GROUP BY round_day
),
known AS (
  SELECT r.n, a.service_tag, true AS hit, (array_agg(a.ship_date ORDER BY a.row_id))[1] AS ship_date
  FROM answers a JOIN rounds own ON a.round_day IS NOT DISTINCT FROM own.round_day JOIN rounds r ON own.n <= r.n
  GROUP BY r.n, a.service_tag
)
SELECT r.round_day, r.lookups, count(k.hit) AS answered,
       count(k.ship_date) FILTER (WHERE w.shipping_date = '') AS dated, count(w.line) - count(k.hit) AS open
FROM rounds r LEFT JOIN (SELECT *, 1 AS line FROM ({LOOKUP_WORKLIST})) w ON true
     LEFT JOIN known k ON k.n = r.n AND w.line = 1 AND k.service_tag IS NOT DISTINCT FROM w.serial
GROUP BY r.round_day, r.lookups
"""
