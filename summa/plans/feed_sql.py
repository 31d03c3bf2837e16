"""DuckDB statements that state what the feed jobs return, used as test oracles.

Each constant is a complete query over the ``mark_events`` (and
``course_lines``) tables registered as views under their names.
"""

from summa.plans.grades_sql import _ENTRIES, shortest_float_text

_DEDUP = """
dedup AS (
  SELECT event_id, arg_min(course, arrival_time) AS course, arg_min(student, arrival_time) AS student,
         arg_min(mark_text, arrival_time) AS mark_text, arg_min(op, arrival_time) AS op,
         arg_min(event_time, arrival_time) AS event_time, arg_min(source, arrival_time) AS source,
         min(arrival_time) AS first_arrival, count(*) AS deliveries
  FROM mark_events GROUP BY event_id),
valid AS (
  SELECT event_id, course, student, mark_text, lower(trim(op)) AS op, event_time,
         CASE WHEN lower(trim(op)) = 'set' THEN CAST(trim(mark_text) AS FLOAT) END AS mark
  FROM dedup
  WHERE lower(trim(op)) = 'retract'
     OR (lower(trim(op)) = 'set' AND regexp_matches(trim(mark_text), '^[+-]?[0-9]+(\\.[0-9]+)?$'))),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY course, student ORDER BY event_time DESC, event_id DESC) AS rn
    FROM valid) WHERE rn = 1),
cur AS (SELECT course, student, mark_text, mark, event_id, event_time FROM winners WHERE op = 'set')
"""

CURRENT_MARKS = "WITH " + _DEDUP + "SELECT * FROM cur"

DEDUPLICATED_MARK_EVENTS = "WITH " + _DEDUP + "SELECT * FROM dedup"

LATE_MARK_EVENTS = "WITH " + _DEDUP + """
SELECT event_id, course, student, event_time, first_arrival,
       (epoch_us(first_arrival) - epoch_us(event_time)) / 3600000000.0 AS delay_hours
FROM dedup WHERE first_arrival > event_time + INTERVAL 24 HOUR
"""

INVALID_MARK_EVENTS = "WITH " + _DEDUP + """
SELECT event_id, op, mark_text, reason FROM (
  SELECT event_id, op, mark_text,
         CASE WHEN lower(trim(op)) NOT IN ('set', 'retract') THEN 'bad op'
              WHEN lower(trim(op)) = 'set' AND mark_text IS NULL THEN 'missing mark'
              WHEN lower(trim(op)) = 'set' AND NOT regexp_matches(trim(mark_text), '^[+-]?[0-9]+(\\.[0-9]+)?$')
                THEN 'bad mark' END AS reason
  FROM dedup) WHERE reason IS NOT NULL
"""

DAILY_COURSE_ACTIVITY = "WITH " + _DEDUP + """
SELECT course, CAST(event_time AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE lower(trim(op)) = 'set') AS sets,
       count(*) FILTER (WHERE lower(trim(op)) = 'retract') AS retracts,
       count(DISTINCT student) AS students
FROM dedup WHERE lower(trim(op)) IN ('set', 'retract') GROUP BY 1, 2
"""

MARK_CHANGE_HISTORY = "WITH " + _DEDUP + """
, sets AS (
  SELECT *, lag(mark) OVER (PARTITION BY course, student ORDER BY event_time, event_id) AS prev
  FROM valid WHERE op = 'set')
SELECT course, student, count(*) AS sets, CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> mark) AS BIGINT) AS changes,
       arg_min(mark, (event_time, event_id)) AS first_mark, arg_max(mark, (event_time, event_id)) AS last_mark,
       min(event_time) AS first_at, max(event_time) AS last_at
FROM sets GROUP BY course, student HAVING count(*) >= 2
"""

FEED_GRADE_REPORT = "WITH " + _DEDUP + """
, st AS (
  SELECT student, count(*) AS n, CAST(avg(CAST(mark AS DOUBLE)) AS FLOAT) AS avg_mark,
         string_agg(course || '(' || mark_text || ')', ',' ORDER BY course) AS courses
  FROM cur GROUP BY student)
SELECT student, n, avg_mark, student || '(' || """ + shortest_float_text("avg_mark") + """ || ')' AS label, courses
FROM st ORDER BY student
"""

FEED_FILE_RECONCILIATION = _ENTRIES + ", " + _DEDUP + """
, files AS (SELECT course, student, count(*) AS file_marks FROM marks GROUP BY course, student),
agree AS (SELECT DISTINCT m.course, m.student FROM marks m JOIN cur c USING (course, student) WHERE m.mark = c.mark)
SELECT course, student, c.mark AS feed_mark, coalesce(f.file_marks, 0) AS file_marks,
       CASE WHEN f.file_marks IS NULL THEN 'only_feed' WHEN c.mark IS NULL THEN 'only_files'
            WHEN a.course IS NOT NULL THEN 'agree' ELSE 'differ' END AS status
FROM cur c FULL OUTER JOIN files f USING (course, student)
LEFT JOIN agree a USING (course, student)
"""

MARK_VALIDITY_PERIODS = "WITH " + _DEDUP + """,
periods AS (
  SELECT *, lead(event_time) OVER (PARTITION BY course, student ORDER BY event_time, event_id) AS valid_to FROM valid)
SELECT course, student, event_time AS valid_from, valid_to, mark_text, mark, event_id
FROM periods WHERE op = 'set' AND (valid_to IS NULL OR valid_to > event_time)
"""

CONSOLIDATED_MARKS = _ENTRIES + ", " + _DEDUP + """,
dated AS (SELECT path, byte_offset, any_value(modified_at) AS modified_at FROM course_lines GROUP BY ALL),
records AS (
  SELECT course, student, trim(mark_text) AS trimmed, mark_text, modified_at AS decided_at, 0 AS feed, path, byte_offset,
         position, 'set' AS op
  FROM parsed JOIN dated USING (path, byte_offset) WHERE problem IS NULL
  UNION ALL
  SELECT course, student, trim(mark_text), mark_text, event_time, 1, '', 0, 0, op FROM winners),
decided AS (
  SELECT *, row_number() OVER (PARTITION BY course, student
                               ORDER BY decided_at DESC, feed DESC, path DESC, byte_offset DESC, position DESC) AS place
  FROM records)
SELECT course, student, mark_text, CAST(trimmed AS FLOAT) AS mark,
       CASE WHEN feed = 1 THEN 'feed' ELSE 'file' END AS source, decided_at
FROM decided WHERE place = 1 AND op = 'set'
"""
