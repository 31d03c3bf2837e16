"""DuckDB statements that state what the text-index jobs return, used as test oracles.

Each constant is a complete query over the ``text_lines`` (and
``search_log``) tables registered as views under their names.
"""

# Distinct visible lines with the document name and the first-line U+FEFF dropped,
# and their terms split on U+0020 with trailing empty pieces dropped.
_LINES = """
WITH raw AS (
  SELECT path, byte_offset, any_value(line) AS line FROM text_lines GROUP BY path, byte_offset),
lines AS (
  SELECT path, byte_offset, regexp_extract(path, '[^/]*$') AS doc,
         CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM raw
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_') OR starts_with(regexp_extract(path, '[^/]*$'), '.'))),
line_terms AS (
  SELECT path, byte_offset, doc, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS terms
  FROM lines),
tokens AS (SELECT path, byte_offset, doc, unnest(terms) AS term FROM line_terms),
freq AS (SELECT term, doc, count(*) AS tf FROM tokens GROUP BY term, doc)
"""

INVERTED_INDEX = _LINES + """
SELECT term, string_agg('{' || doc || ':' || tf || '}', ',' ORDER BY doc) AS postings
FROM freq GROUP BY term ORDER BY term
"""

TERM_FREQUENCY = _LINES + "SELECT term, doc, tf FROM freq"

DOCUMENT_FREQUENCY = _LINES + "SELECT term, count(*) AS df, sum(tf) AS cf FROM freq GROUP BY term"

INVERTED_INDEX_BY_PATH = _LINES + """
, pfreq AS (SELECT term, path, count(*) AS tf FROM tokens GROUP BY term, path)
SELECT term, string_agg('{' || path || ':' || tf || '}', ',' ORDER BY path) AS postings
FROM pfreq GROUP BY term ORDER BY term
"""

TF_IDF_WEIGHTS = _LINES + """
, n AS (SELECT count(DISTINCT doc) AS n FROM freq),
dfs AS (SELECT term, count(*) AS df FROM freq GROUP BY term)
SELECT f.term, f.doc, f.tf, ln(n.n / d.df) AS idf, f.tf * ln(n.n / d.df) AS weight
FROM freq f JOIN dfs d USING (term), n
"""

TOP_TERMS_PER_DOCUMENT = _LINES + """
SELECT doc, rank, term, tf FROM (
  SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY tf DESC, term) AS INTEGER) AS rank, term, tf
  FROM freq WHERE term <> '') WHERE rank <= 10
"""

TOP_TERMS_CORPUS = _LINES + """
SELECT CAST(row_number() OVER (ORDER BY cf DESC, term) AS INTEGER) AS rank, term, cf, df FROM (
  SELECT term, sum(tf) AS cf, count(*) AS df FROM freq WHERE term <> '' GROUP BY term)
ORDER BY cf DESC, term LIMIT 100
"""

DOCUMENT_STATS = _LINES + """
, line_stats AS (SELECT doc, path, octet_length(encode(line)) AS bytes FROM line_terms),
tok AS (SELECT doc, count(*) AS tokens, count(*) FILTER (WHERE term = '') AS empty_tokens,
               count(DISTINCT term) AS distinct_terms FROM tokens GROUP BY doc),
ln AS (SELECT doc, count(DISTINCT path) AS files, count(*) AS lines, sum(bytes) AS bytes FROM line_stats GROUP BY doc)
SELECT ln.doc, ln.files, ln.lines, CAST(ln.bytes AS BIGINT) AS bytes,
       coalesce(tok.tokens, 0) AS tokens, coalesce(tok.empty_tokens, 0) AS empty_tokens,
       coalesce(tok.distinct_terms, 0) AS distinct_terms
FROM ln LEFT JOIN tok USING (doc)
"""

BASE_NAME_COLLISIONS = """
WITH files AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS doc, count(DISTINCT byte_offset) AS lines
  FROM text_lines
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_') OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
  GROUP BY path)
SELECT doc, count(*) AS files, CAST(sum(lines) AS BIGINT) AS lines, min(path) AS first_path, max(path) AS last_path
FROM files GROUP BY doc HAVING count(*) >= 2
"""

REPEATED_LINES = _LINES + """
SELECT line, count(DISTINCT doc) AS docs, count(*) AS occurrences
FROM lines WHERE NOT regexp_matches(line, '^\\s*$')
GROUP BY line HAVING count(DISTINCT doc) >= 2
"""

POSITIONAL_INDEX = _LINES + """
, pos AS (
  SELECT path, byte_offset, unnest(terms) AS term, unnest(range(0, len(terms))) AS position FROM line_terms)
SELECT term, path, byte_offset, list(CAST(position AS INTEGER) ORDER BY position) AS positions
FROM pos GROUP BY term, path, byte_offset
"""

BIGRAM_COUNTS = _LINES + """
, pairs AS (
  SELECT doc, terms[i] AS first, terms[i + 1] AS second
  FROM (SELECT doc, terms, unnest(range(1, len(terms))) AS i FROM line_terms WHERE len(terms) >= 2))
SELECT first, second, count(*) AS n, count(DISTINCT doc) AS docs
FROM pairs WHERE first <> '' AND second <> '' GROUP BY first, second
"""

CLEAN_TEXT_LINES = """
SELECT path, byte_offset, regexp_extract(path, '[^/]*$') AS doc,
       CASE WHEN byte_offset = 0 AND starts_with(any_value(line), chr(65279)) THEN substr(any_value(line), 2)
            ELSE any_value(line) END AS line,
       any_value(modified_at) AS modified_at, min(read_at) AS read_at
FROM text_lines
WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_') OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
GROUP BY path, byte_offset
"""

SEGMENTED_POSTINGS = _LINES + """
, placed AS (SELECT *, CAST((row_number() OVER (PARTITION BY term ORDER BY doc) - 1) // 128 + 1 AS INTEGER) AS block FROM freq)
SELECT term, block, min(doc) AS first_doc, max(doc) AS last_doc, max(tf) AS max_tf,
       list({'doc': doc, 'tf': tf} ORDER BY doc) AS postings
FROM placed GROUP BY term, block
"""
