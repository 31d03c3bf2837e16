"""DuckDB statements that state what the document change-log jobs return, used as test oracles.

Each constant is a complete query over the ``doc_versions`` table registered
as a view under its name.
"""


def _live(as_of: str | None = None) -> str:
    """Current live documents (optionally as of a moment) and their long-form index ``freq``."""
    cond = f"WHERE updated_at <= TIMESTAMPTZ '{as_of}+00'" if as_of else ""
    return f"""
WITH dv AS (SELECT DISTINCT ON (doc_id, version) * FROM doc_versions {cond}),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS versions,
           row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) AS rn FROM dv)
  WHERE rn = 1),
live AS (SELECT * FROM cur WHERE NOT deleted AND body IS NOT NULL AND body <> ''),
doc_lines AS (
  SELECT doc_id, unnest(regexp_split_to_array(
           regexp_replace(regexp_replace(body, '^\\x{{FEFF}}', ''), '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')) AS line
  FROM live),
tokens AS (
  SELECT doc_id, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(line, ' '), ' ') END) AS term
  FROM doc_lines),
freq AS (SELECT term, doc_id, count(*) AS tf FROM tokens GROUP BY term, doc_id)
"""


_POSTINGS = "SELECT term, list({'doc_id': doc_id, 'tf': tf} ORDER BY doc_id) AS postings FROM freq GROUP BY term"

DOCUMENT_INDEX = _live() + _POSTINGS

DOCUMENT_INDEX_AS_OF = _live("2026-03-15 00:00:00") + _POSTINGS

DOCUMENT_INDEX_REFRESH = DOCUMENT_INDEX

DOCUMENT_INDEX_DIFF = f"""
WITH before AS ({_live("2026-03-01 00:00:00")} SELECT * FROM freq),
after AS ({_live("2026-05-01 00:00:00")} SELECT * FROM freq)
SELECT term, doc_id, coalesce(b.tf, 0) AS tf_before, coalesce(a.tf, 0) AS tf_after,
       CASE WHEN b.tf IS NULL THEN 'added' WHEN a.tf IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM before b FULL OUTER JOIN after a USING (term, doc_id)
WHERE coalesce(b.tf, 0) <> coalesce(a.tf, 0)
"""

CURRENT_DOCUMENTS = _live() + r"""
SELECT doc_id, version, title, lower(trim(lang)) AS lang, updated_at, versions,
       CAST(CASE WHEN body IS NULL OR body = '' THEN 0
            ELSE len(regexp_split_to_array(
                   regexp_replace(regexp_replace(body, '^\x{FEFF}', ''), '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) END
            AS BIGINT) AS lines
FROM cur WHERE NOT deleted
"""

DOCUMENT_CHANGE_STATS = """
WITH dv AS (SELECT DISTINCT ON (doc_id, version) * FROM doc_versions)
SELECT CAST(updated_at AS DATE) AS day, count(*) AS versions,
       count(*) FILTER (WHERE version = 1) AS created,
       count(*) FILTER (WHERE version > 1 AND NOT deleted) AS changed,
       count(*) FILTER (WHERE deleted) AS deleted,
       count(DISTINCT doc_id) AS docs
FROM dv GROUP BY 1
"""

LANGUAGE_TERM_STATS = _live() + """
, docs AS (SELECT lower(trim(lang)) AS lang, count(*) AS docs FROM live GROUP BY 1),
terms AS (
  SELECT lower(trim(l.lang)) AS lang, count(*) AS tokens, count(DISTINCT t.term) AS distinct_terms
  FROM tokens t JOIN live l USING (doc_id) GROUP BY 1)
SELECT d.lang, d.docs, coalesce(t.tokens, 0) AS tokens, coalesce(t.distinct_terms, 0) AS distinct_terms,
       coalesce(t.tokens, 0) / d.docs AS avg_tokens
FROM docs d LEFT JOIN terms t ON d.lang IS NOT DISTINCT FROM t.lang
"""

EXACT_DUPLICATE_DOCUMENTS = _live() + r"""
, norm AS (
  SELECT doc_id, regexp_replace(regexp_replace(regexp_replace(body, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g'),
                                '\n$', '') AS text FROM live),
groups AS (SELECT text, min(doc_id) AS group_id, count(*) AS size FROM norm GROUP BY text HAVING count(*) >= 2)
SELECT doc_id, group_id, size FROM norm JOIN groups USING (text)
"""

# Shingle sets are compared in Python by the tests (DuckDB's lower-casing of a
# few letters differs), so the near-duplicate queries have no statement here.

DOCUMENT_VERSION_CHANGES = r"""
WITH dv AS (SELECT DISTINCT ON (doc_id, version) * FROM doc_versions),
steps AS (SELECT *, lag(version) OVER (PARTITION BY doc_id ORDER BY version) AS previous_version FROM dv),
version_lines AS (
  SELECT doc_id, version, line, count(*) AS n FROM (
    SELECT doc_id, version, unnest(regexp_split_to_array(
             regexp_replace(regexp_replace(body, '^\x{FEFF}', ''), '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
    FROM dv WHERE NOT deleted AND body <> '')
  GROUP BY ALL),
pairs AS (
  SELECT s.doc_id, s.version, l.line, l.n AS now, 0 AS before
  FROM steps s JOIN version_lines l ON l.doc_id = s.doc_id AND l.version = s.version
  UNION ALL
  SELECT s.doc_id, s.version, l.line, 0, l.n
  FROM steps s JOIN version_lines l ON l.doc_id = s.doc_id AND l.version = s.previous_version),
met AS (SELECT doc_id, version, line, sum(now) AS now, sum(before) AS before FROM pairs GROUP BY ALL)
SELECT s.doc_id, s.version, s.previous_version,
       CAST(coalesce(sum(greatest(now - before, 0)), 0) AS BIGINT) AS added,
       CAST(coalesce(sum(greatest(before - now, 0)), 0) AS BIGINT) AS removed,
       CAST(coalesce(sum(least(now, before)), 0) AS BIGINT) AS kept
FROM steps s LEFT JOIN met m ON m.doc_id = s.doc_id AND m.version = s.version
GROUP BY s.doc_id, s.version, s.previous_version
"""

_BODY_LINES = r"""regexp_split_to_array(
    regexp_replace(regexp_replace(body, '^\x{FEFF}', ''), '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')"""

DOCUMENT_LINE_ORIGINS = _live() + """
, held AS (
  SELECT doc_id, version, line, count(*) AS n FROM (
    SELECT doc_id, version, unnest(""" + _BODY_LINES + """) AS line FROM dv WHERE NOT deleted AND body <> '')
  GROUP BY ALL),
now AS (
  SELECT doc_id, line_no, line, row_number() OVER (PARTITION BY doc_id, line ORDER BY line_no) AS k FROM (
    SELECT doc_id, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS line_no
    FROM (SELECT doc_id, """ + _BODY_LINES + """ AS lines FROM live))),
lacking AS (
  SELECT l.doc_id, l.line_no, max(v.version) AS version
  FROM now l JOIN dv v USING (doc_id) LEFT JOIN held h ON h.doc_id = v.doc_id AND h.version = v.version AND h.line = l.line
  WHERE coalesce(h.n, 0) < l.k GROUP BY ALL)
SELECT l.doc_id, l.line_no, l.line, min(v.version) AS since_version, arg_min(v.updated_at, v.version) AS since
FROM now l LEFT JOIN lacking x USING (doc_id, line_no) JOIN dv v ON v.doc_id = l.doc_id
WHERE x.version IS NULL OR v.version > x.version GROUP BY ALL
"""
