"""DuckDB statements that state what the course-record jobs return, used as test oracles.

Each constant is a complete query over the ``course_lines`` table registered
as a view under its name.
"""



def shortest_float_text(x: str, max_digits: int = 12) -> str:
    """SQL printing the FLOAT ``x`` with the fewest fraction digits (at least one) that read back as ``x``."""
    cases = " ".join(
        f"WHEN CAST(round(CAST({x} AS DOUBLE), {d}) AS FLOAT) = {x} THEN printf('%.{d}f', CAST({x} AS DOUBLE))"
        for d in range(1, max_digits + 1)
    )
    return f"(CASE {cases} ELSE CAST({x} AS VARCHAR) END)"


# Distinct visible record lines, their entries split as the jobs split them,
# and the well-formed marks.
_ENTRIES = """
WITH raw AS (SELECT path, byte_offset, any_value(line) AS line FROM course_lines GROUP BY path, byte_offset),
lines AS (
  SELECT * FROM raw
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_') OR starts_with(regexp_extract(path, '[^/]*$'), '.'))),
fields AS (
  SELECT path, byte_offset, line,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM lines),
numbered AS (SELECT path, byte_offset, f, unnest(range(1, len(f))) AS position FROM fields),
entries AS (
  SELECT path, byte_offset, f[1] AS course, CAST(position AS INTEGER) AS position, f[position + 1] AS entry,
         CASE WHEN f[position + 1] = '' THEN ['']
              WHEN rtrim(f[position + 1], '()') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(rtrim(f[position + 1], '()'), '[()]+') END AS p
  FROM numbered),
parsed AS (
  SELECT path, byte_offset, course, position, entry, p[1] AS student, p[2] AS mark_text,
         CASE WHEN p[2] IS NULL THEN 'missing mark'
              WHEN NOT regexp_matches(trim(p[2]), '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN 'bad mark' END AS problem
  FROM entries),
marks AS (
  SELECT path, byte_offset, course, student, mark_text, CAST(trim(mark_text) AS FLOAT) AS mark
  FROM parsed WHERE problem IS NULL),
students AS (
  SELECT student, count(*) AS n, count(DISTINCT course) AS courses, sum(CAST(mark AS DOUBLE)) AS total,
         CAST(sum(CAST(mark AS DOUBLE)) / count(*) AS FLOAT) AS avg_mark, min(mark) AS min_mark, max(mark) AS max_mark,
         string_agg(course || '(' || mark_text || ')', ',' ORDER BY course, mark_text) AS course_list
  FROM marks GROUP BY student)
"""

COURSE_MARKS = _ENTRIES + "SELECT path, byte_offset, course, student, mark_text, mark FROM marks"

COURSE_ENTRY_ERRORS = _ENTRIES + """
SELECT path, byte_offset, position, entry, problem AS reason FROM parsed WHERE problem IS NOT NULL
"""

GRADE_REPORT_QUARANTINED = _ENTRIES + """
SELECT student, n, avg_mark, student || '(' || """ + shortest_float_text("avg_mark") + """ || ')' AS label,
       course_list AS courses
FROM students ORDER BY student
"""

STUDENT_AVERAGES = _ENTRIES + """
SELECT student, n, courses, total, avg_mark, min_mark, max_mark FROM students
"""

COURSE_STATISTICS = _ENTRIES + """
SELECT course, count(*) AS n, count(DISTINCT student) AS students, count(DISTINCT (path, byte_offset)) AS lines,
       avg(CAST(mark AS DOUBLE)) AS avg_mark, stddev_pop(CAST(mark AS DOUBLE)) AS stddev,
       min(mark) AS min_mark, max(mark) AS max_mark
FROM marks GROUP BY course
"""

COURSE_MARK_HISTOGRAM = _ENTRIES + """
SELECT course, bucket, n, n / sum(n) OVER (PARTITION BY course) AS share FROM (
  SELECT course, CAST(floor(mark) AS INTEGER) AS bucket, count(*) AS n FROM marks GROUP BY ALL)
"""

COURSE_MEDIAN_EXACT = _ENTRIES + """
SELECT course, count(*) AS n, CAST(median(CAST(mark AS DOUBLE)) AS DOUBLE) AS median FROM marks GROUP BY course
"""

STUDENT_RANK_IN_COURSE = _ENTRIES + """
, best AS (SELECT course, student, max(mark) AS mark FROM marks GROUP BY course, student)
SELECT course, student, mark, CAST(rank() OVER (PARTITION BY course ORDER BY mark DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY course) AS students
FROM best
"""

TOP_STUDENTS = _ENTRIES + """
SELECT CAST(row_number() OVER (ORDER BY avg_mark DESC, n DESC, student) AS INTEGER) AS rank, student, n, avg_mark
FROM students WHERE n >= 5 ORDER BY avg_mark DESC, n DESC, student LIMIT 100
"""

STUDENT_PERCENTILE = _ENTRIES + """
SELECT student, avg_mark, below,
       CASE WHEN s <= 1 THEN 0.0 ELSE below / (s - 1) END AS percentile FROM (
  SELECT student, avg_mark, CAST(rank() OVER (ORDER BY avg_mark) - 1 AS BIGINT) AS below, count(*) OVER () AS s
  FROM students)
"""

REPEATED_COURSE_ENTRIES = _ENTRIES + """
SELECT course, student, count(*) AS entries, count(DISTINCT mark) AS distinct_marks,
       count(DISTINCT (path, byte_offset)) AS lines
FROM marks GROUP BY course, student HAVING count(*) >= 2
"""

DUPLICATE_COURSE_LINES = _ENTRIES + """
SELECT line, count(*) AS copies, count(DISTINCT path) AS files, split_part(line, ',', 1) AS course
FROM lines WHERE NOT regexp_matches(line, '^[\\s,]*$')
GROUP BY line HAVING count(*) >= 2
"""

COURSE_OVERLAP = _ENTRIES + """
, enrolled AS (SELECT DISTINCT student, course FROM marks),
sizes AS (SELECT course, count(*) AS size FROM enrolled GROUP BY course),
shared AS (
  SELECT a.course AS course_a, b.course AS course_b, count(*) AS shared
  FROM enrolled a JOIN enrolled b ON a.student = b.student AND a.course < b.course
  GROUP BY ALL HAVING count(*) >= 3)
SELECT course_a, course_b, shared, shared / (sa.size + sb.size - shared) AS jaccard
FROM shared JOIN sizes sa ON sa.course = course_a JOIN sizes sb ON sb.course = course_b
"""

STUDENT_NAME_VARIANTS = _ENTRIES + """
, names AS (
  SELECT student, count(*) AS marks,
         lower(trim(regexp_replace(student, '\\s+', ' ', 'g'))) AS normal
  FROM marks GROUP BY student)
SELECT normal, student, marks FROM names
WHERE normal IN (SELECT normal FROM names GROUP BY normal HAVING count(*) >= 2)
"""

GRADE_REPORT = GRADE_REPORT_QUARANTINED.replace("course_lines", "final_course_lines")

STUDENT_TERM_REPORT = _ENTRIES + """
, terms AS (
  SELECT student, CASE WHEN contains(path, '/') THEN string_split(path, '/')[-2] ELSE '' END AS term,
         count(*) AS n, avg(CAST(mark AS DOUBLE)) AS avg_mark
  FROM marks GROUP BY ALL)
SELECT *, lag(term) OVER w AS previous_term, lag(avg_mark) OVER w AS previous_avg
FROM terms WINDOW w AS (PARTITION BY student ORDER BY term)
"""
