"""DuckDB statements that state what the search jobs return, used as test oracles.

Each constant is a complete query over the ``search_log`` and ``text_lines``
tables registered as views under their names.  DuckDB lower-cases ``İ`` and
a word-final capital sigma differently from the full Unicode mapping, so
those two letters are mapped first.
"""

from summa.plans.text_index_sql import _LINES


def fold(x: str) -> str:
    """SQL for the full Unicode lower-case mapping of ``x``."""
    return (
        f"lower(regexp_replace(replace({x}, chr(304), 'i' || chr(775)), '(\\pL)' || chr(931) || '(\\PL|$)', "
        f"'\\1' || chr(962) || '\\2', 'g'))"
    )


_FOLDED = (
    _LINES.replace("ELSE line END AS line", "ELSE line END AS raw_line")
    .replace("SELECT path, byte_offset, doc, line,", "SELECT path, byte_offset, doc, " + fold("raw_line") + " AS line,")
    .replace("FROM lines),\ntokens", "FROM (SELECT path, byte_offset, doc, raw_line FROM lines)),\ntokens")
)

INVERTED_INDEX_FOLDED = _FOLDED + """
SELECT term, string_agg('{' || doc || ':' || tf || '}', ',' ORDER BY doc) AS postings
FROM freq GROUP BY term ORDER BY term
"""

_SEARCHES = """
, searches AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id) AS rn FROM search_log) WHERE rn = 1),
stext AS (
  SELECT *, CASE WHEN length(query_text) >= 2 AND starts_with(query_text, '"') AND ends_with(query_text, '"')
                 THEN substr(query_text, 2, length(query_text) - 2) ELSE query_text END AS inner_text
  FROM searches),
qterms AS (
  SELECT DISTINCT query_id, term FROM (
    SELECT query_id, unnest(string_split(""" + fold("inner_text") + """, ' ')) AS term FROM stext
    WHERE query_text IS NOT NULL) WHERE term <> ''),
nterms AS (SELECT query_id, count(*) AS n_terms FROM qterms GROUP BY query_id)
"""

SEARCH_ALL_TERMS = _FOLDED + _SEARCHES + """
SELECT q.query_id, f.doc, sum(f.tf) AS matched_tf
FROM qterms q JOIN freq f USING (term) JOIN nterms n USING (query_id)
GROUP BY q.query_id, f.doc, n.n_terms HAVING count(*) = n.n_terms
"""

SEARCH_RANKED_TOP10 = _FOLDED + _SEARCHES + """
, nd AS (SELECT count(DISTINCT doc) AS n FROM freq),
dfs AS (SELECT term, count(*) AS df FROM freq GROUP BY term),
scores AS (
  SELECT q.query_id, f.doc, sum(f.tf * ln(nd.n / d.df)) AS score
  FROM qterms q JOIN freq f USING (term) JOIN dfs d USING (term), nd GROUP BY 1, 2)
SELECT query_id, rank, doc, score FROM (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc) AS INTEGER) AS rank, doc, score
  FROM scores) WHERE rank <= 10
"""

ZERO_RESULT_SEARCHES = _FOLDED + _SEARCHES + """
, answered AS (
  SELECT DISTINCT q.query_id FROM qterms q JOIN freq f USING (term) JOIN nterms n USING (query_id)
  GROUP BY q.query_id, f.doc, n.n_terms HAVING count(*) = n.n_terms),
vocab AS (SELECT DISTINCT term FROM freq)
SELECT s.query_id, s.query_text, s.issued_at,
       CAST((SELECT count(*) FROM qterms q WHERE q.query_id = s.query_id AND q.term NOT IN (SELECT term FROM vocab))
            AS INTEGER) AS missing
FROM searches s WHERE s.query_id IN (SELECT query_id FROM nterms) AND s.query_id NOT IN (SELECT query_id FROM answered)
"""

QUERY_TERM_STATS = _FOLDED + _SEARCHES + """
, dfs AS (SELECT term, count(*) AS df FROM freq GROUP BY term)
SELECT q.term, count(DISTINCT q.query_id) AS searches, count(DISTINCT s.session_id) AS sessions,
       coalesce(any_value(d.df), 0) AS df
FROM qterms q JOIN searches s USING (query_id) LEFT JOIN dfs d USING (term) GROUP BY q.term
"""

PHRASE_SEARCH = _FOLDED + _SEARCHES + """
, phrases AS (
  SELECT query_id, list_filter(string_split(""" + fold("substr(query_text, 2, length(query_text) - 2)") + """, ' '),
                               lambda x: x <> '') AS p
  FROM searches
  WHERE length(query_text) >= 2 AND starts_with(query_text, '"') AND ends_with(query_text, '"')),
starts AS (SELECT lt.path, lt.byte_offset, lt.doc, lt.terms, unnest(range(1, len(lt.terms) + 1)) AS i FROM line_terms lt)
SELECT p.query_id, s.doc, count(*) AS matches
FROM phrases p JOIN starts s ON s.terms[s.i] = p.p[1]
WHERE len(p.p) > 0 AND s.terms[s.i : s.i + len(p.p) - 1] = p.p
GROUP BY p.query_id, s.doc
"""

DAILY_SEARCH_VOLUME = """
WITH searches AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id) AS rn FROM search_log) WHERE rn = 1)
SELECT CAST(issued_at AS DATE) AS day, client, count(*) AS searches, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE query_text IS NULL OR trim(query_text) = '') AS empty
FROM searches GROUP BY 1, 2
"""

SESSION_STATS = _FOLDED + _SEARCHES + """
, st AS (SELECT session_id, count(DISTINCT term) AS distinct_terms
         FROM qterms JOIN searches USING (query_id) WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT s.session_id, count(*) AS searches, min(issued_at) AS first_at, max(issued_at) AS last_at,
       coalesce(any_value(st.distinct_terms), 0) AS distinct_terms, count(DISTINCT client) AS clients
FROM searches s LEFT JOIN st USING (session_id) WHERE s.session_id IS NOT NULL GROUP BY s.session_id
"""

SEARCH_ALERTS = _FOLDED + _SEARCHES + """
, file_terms AS (SELECT DISTINCT path, term FROM tokens),
arrivals AS (SELECT path, max(read_at) AS arrived_at FROM text_lines GROUP BY path),
answered AS (
  SELECT q.query_id, f.path FROM qterms q JOIN file_terms f USING (term) JOIN nterms n USING (query_id)
  GROUP BY q.query_id, f.path, n.n_terms HAVING count(*) = n.n_terms),
ranked AS (
  SELECT a.query_id, s.issued_at, a.path, r.arrived_at,
         row_number() OVER (PARTITION BY a.query_id ORDER BY r.arrived_at, a.path) AS place
  FROM answered a JOIN arrivals r USING (path) JOIN searches s USING (query_id))
SELECT query_id, issued_at, path, arrived_at FROM ranked WHERE place = 1 AND arrived_at > issued_at
"""

PROXIMITY_SEARCH = _FOLDED + _SEARCHES + """
, line_words AS (SELECT DISTINCT path, byte_offset, term FROM tokens),
whole AS (
  SELECT q.query_id, w.path, w.byte_offset, list(q.term) AS wanted
  FROM qterms q JOIN nterms n USING (query_id) JOIN line_words w USING (term)
  WHERE n.n_terms > 1 GROUP BY q.query_id, n.n_terms, w.path, w.byte_offset HAVING count(*) = n.n_terms),
places AS (
  SELECT w.query_id, w.wanted, l.path, l.byte_offset, l.doc, l.terms, unnest(range(1, len(l.terms) + 1)) AS i
  FROM whole w JOIN line_terms l USING (path, byte_offset)),
starts AS (
  SELECT *, list_max(list_transform(wanted, lambda t: list_position(terms[i:], t))) AS width,
         len(list_filter(wanted, lambda t: list_position(terms[i:], t) IS NULL)) AS missing
  FROM places WHERE list_contains(wanted, terms[i])),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id, doc ORDER BY width, path, byte_offset, i) AS place
  FROM starts WHERE missing = 0)
SELECT query_id, doc, CAST(width AS INTEGER) AS width, path, byte_offset, CAST(i - 1 AS INTEGER) AS position
FROM ranked WHERE place = 1
"""

WILDCARD_SEARCH = _FOLDED + _SEARCHES + """
, asked AS (SELECT DISTINCT term FROM qterms WHERE length(term) >= 5 AND NOT contains(term, '*')),
patterns AS (
  SELECT '' AS head, substr(term, 3) AS tail FROM asked
  UNION SELECT substr(term, 1, length(term) - 2), '' FROM asked
  UNION SELECT substr(term, 1, 2), substr(term, length(term) - 1) FROM asked),
vocabulary AS (SELECT term, count(*) AS df, sum(tf) AS cf FROM freq WHERE term <> '' GROUP BY term)
SELECT head || '*' || tail AS pattern, term, df, cf
FROM patterns JOIN vocabulary
  ON starts_with(term, head) AND ends_with(term, tail) AND length(term) >= length(head) + length(tail)
"""

SEARCH_COMPLETIONS = "WITH " + _SEARCHES.strip().removeprefix(",") + """
, texts AS (
  SELECT array_to_string(list_filter(string_split(""" + fold("inner_text") + """, ' '), lambda p: p <> ''), ' ') AS text
  FROM stext WHERE query_text IS NOT NULL),
counts AS (SELECT text, count(*) AS searches FROM texts WHERE text <> '' GROUP BY text),
begun AS (
  SELECT substr(text, 1, n) AS prefix, text, searches
  FROM (SELECT *, unnest(range(1, length(text) + 1)) AS n FROM counts))
SELECT * FROM (
  SELECT prefix, CAST(row_number() OVER (PARTITION BY prefix ORDER BY searches DESC, text) AS INTEGER) AS rank, text, searches
  FROM begun) WHERE rank <= 10
"""

SEARCH_CORRECTIONS = _FOLDED + _SEARCHES + """
, answered AS (
  SELECT DISTINCT q.query_id FROM qterms q JOIN freq f USING (term) JOIN nterms n USING (query_id)
  GROUP BY q.query_id, f.doc, n.n_terms HAVING count(*) = n.n_terms),
pieces AS (
  SELECT query_id, session_id, issued_at, list_filter(string_split(""" + fold("inner_text") + """, ' '), lambda p: p <> '') AS p
  FROM stext WHERE query_text IS NOT NULL AND session_id IS NOT NULL),
texts AS (
  SELECT query_id, session_id, issued_at, query_id IN (SELECT query_id FROM answered) AS found,
         array_to_string(list_filter(p, lambda term, i: list_position(p, term) = i), ' ') AS text
  FROM pieces WHERE len(p) > 0),
corrected AS (
  SELECT f.query_id, f.session_id, f.text AS failed_text, arg_min(s.text, (s.issued_at, s.query_id)) AS corrected_text
  FROM texts f JOIN texts s ON s.session_id = f.session_id AND (s.issued_at, s.query_id) > (f.issued_at, f.query_id)
  WHERE s.found AND NOT f.found GROUP BY ALL)
SELECT failed_text, corrected_text, count(*) AS searches, count(DISTINCT session_id) AS sessions FROM corrected GROUP BY ALL
"""
