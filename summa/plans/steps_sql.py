"""DuckDB statements that state what the single pipeline steps return, used as test oracles."""

from summa.plans.documents_sql import _live
from summa.plans.grades_sql import _ENTRIES, shortest_float_text
from summa.plans.search_sql import _FOLDED
from summa.plans.text_index_sql import _LINES

SPLIT_LINES = _live() + "SELECT doc_id AS doc, line FROM doc_lines"

FOLD_CASE = _FOLDED + "SELECT doc, line FROM line_terms"

TOKENIZE = _LINES + "SELECT doc, term FROM tokens"

COLLECT_POSTINGS = _LINES + """
SELECT term, list({'doc': doc, 'tf': tf} ORDER BY doc) AS postings FROM freq GROUP BY term
"""

SORT_BY_KEY = _LINES + "SELECT DISTINCT term FROM tokens ORDER BY term"

FORMAT_POSTINGS = _LINES + """
SELECT term, string_agg('{' || doc || ':' || tf || '}', ',' ORDER BY doc) AS postings FROM freq GROUP BY term
"""

UNPIVOT_RECORD = _ENTRIES + "SELECT course, entry FROM parsed"

PARSE_ENTRY = _ENTRIES + "SELECT course, student, mark_text FROM parsed"

CAST_MARK = _ENTRIES + "SELECT course, student, mark FROM marks"

AVERAGE_BY_KEY = _ENTRIES + "SELECT student, n, total, avg_mark FROM students"

COLLECT_BY_KEY = _ENTRIES + """
SELECT student, list({'course': course, 'mark_text': mark_text} ORDER BY course, mark_text) AS courses
FROM marks GROUP BY student
"""

FORMAT_COURSES = _ENTRIES + "SELECT student, course_list AS courses FROM students"

FORMAT_AVERAGE = _ENTRIES + """
SELECT student, student || '(' || """ + shortest_float_text("avg_mark") + """ || ')' AS label FROM students
"""
