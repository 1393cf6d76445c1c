"""Reference SQL (DuckDB dialect) for the corpus queries, over ``corpus_lines``,
``category_links`` and ``search_queries``. Tests run each statement in DuckDB and compare
it with the Spark job. Retrieval statements score every (query, candidate) pair by brute
force, which is the definition the distributed jobs must reproduce."""

# Parsed documents, token counts per document, the 20,000-word vocabulary, document count,
# term frequencies, IDF and TF-IDF weights.
CORPUS_CTE = """
WITH l AS (
    SELECT line, instr(line, 'id="') AS p1, instr(line, '">') AS p3 FROM corpus_lines
), l2 AS (
    SELECT line, p3, substr(line, p1 + 4) AS after_id FROM l
    WHERE contains(line, 'id') AND contains(line, 'url=') AND p1 > 0 AND p3 > 0
), docs AS (
    SELECT substr(after_id, 1, instr(after_id, '" url=') - 1) AS doc_id,
           CASE WHEN length(substr(line, p3 + 2)) > 6
                THEN substr(substr(line, p3 + 2), 1, length(substr(line, p3 + 2)) - 6) ELSE '' END AS text
    FROM l2 WHERE instr(after_id, '" url=') > 0
), occurrences AS (
    SELECT doc_id, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS word FROM docs
), counts AS (
    SELECT doc_id, word, count(*) AS n FROM occurrences GROUP BY doc_id, word
), words AS (
    SELECT word, sum(n) AS n FROM counts GROUP BY word
), vocab AS (
    SELECT word, CAST(row_number() OVER (ORDER BY n DESC, word) - 1 AS INTEGER) AS term_id, n
    FROM words QUALIFY term_id < 20000
), n_docs AS (
    SELECT count(DISTINCT doc_id) AS n_docs FROM docs
), encoded AS (
    SELECT c.doc_id, v.term_id, c.n FROM counts c JOIN vocab v USING (word)
), tf AS (
    SELECT doc_id, term_id, n / sum(n) OVER (PARTITION BY doc_id) AS tf FROM encoded
), idf AS (
    SELECT term_id, count(*) AS df, ln((SELECT n_docs FROM n_docs) / count(*)) AS idf
    FROM encoded GROUP BY term_id
), weights AS (
    SELECT doc_id, term_id, tf * idf AS weight FROM tf JOIN idf USING (term_id)
), q_occ AS (
    SELECT query_id, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS word FROM search_queries
), q_enc AS (
    SELECT query_id, term_id, count(*) AS n FROM q_occ JOIN vocab USING (word) GROUP BY query_id, term_id
), q_weights AS (
    SELECT query_id, term_id, n / sum(n) OVER (PARTITION BY query_id) * idf AS weight
    FROM q_enc JOIN idf USING (term_id)
), links AS (
    SELECT DISTINCT doc_id, category FROM category_links WHERE doc_id IN (SELECT doc_id FROM docs)
)
"""

SCAN_DOCUMENTS_SQL = CORPUS_CTE + "SELECT doc_id, text FROM docs"
WORD_COUNTS_SQL = CORPUS_CTE + "SELECT word, CAST(n AS BIGINT) AS n FROM words"
VOCABULARY_SQL = CORPUS_CTE + "SELECT word, term_id, CAST(n AS BIGINT) AS n FROM vocab ORDER BY term_id"
VOCABULARY_ENDS_SQL = CORPUS_CTE + """
SELECT 'top' AS list, term_id, word, CAST(n AS BIGINT) AS n FROM vocab WHERE term_id < 10
UNION ALL
SELECT 'last' AS list, term_id, word, CAST(n AS BIGINT) AS n FROM vocab
WHERE term_id >= (SELECT count(*) FROM vocab) - 20
"""
ENCODE_TOKENS_SQL = CORPUS_CTE + "SELECT doc_id, term_id, n FROM encoded"
TERM_FREQUENCY_SQL = CORPUS_CTE + "SELECT doc_id, term_id, tf FROM tf"
TERM_PRESENCE_SQL = CORPUS_CTE + "SELECT doc_id, term_id, 1 AS present FROM encoded"
IDF_SQL = CORPUS_CTE + "SELECT term_id, df, idf FROM idf"
TFIDF_VECTORS_SQL = CORPUS_CTE + "SELECT doc_id, term_id, weight FROM weights"
VECTORIZE_QUERIES_SQL = CORPUS_CTE + "SELECT query_id, term_id, weight FROM q_weights"

CATEGORY_FEATURES_SQL = CORPUS_CTE + """
SELECT category, doc_id, term_id, weight FROM weights JOIN links USING (doc_id)
"""

LABEL_BY_PREFIX_SQL = CORPUS_CTE + """
SELECT DISTINCT doc_id, CAST(starts_with(doc_id, 'AU') AS INTEGER) AS label FROM docs
"""

KEYWORD_MEAN_COUNT_SQL = CORPUS_CTE + """
SELECT CAST(starts_with(doc_id, 'AU') AS INTEGER) AS label, word, avg(n) AS mean_count
FROM counts WHERE word IN ('applicant', 'and', 'attack', 'protein', 'court')
GROUP BY 1, 2 ORDER BY 1, 2
"""

CATEGORY_COUNTS_SQL = CORPUS_CTE + """
SELECT category, count(*) AS links,
       count(DISTINCT CASE WHEN doc_id IN (SELECT doc_id FROM docs) THEN doc_id END) AS documents
FROM category_links GROUP BY category ORDER BY documents DESC, category ASC
"""

# Scores rank by twelve digits, so that sums taken in another order still tie.
LEADING_DIGITS = """CASE WHEN score > 0 THEN round(score / pow(10, floor(log10(score))), 11)
    * pow(10, floor(log10(score))) ELSE 0 END"""

SIMILAR_DOCUMENTS_DOT_SQL = CORPUS_CTE + """
, dot AS (
    SELECT q.query_id, d.doc_id, sum(q.weight * d.weight) AS score
    FROM q_weights q JOIN weights d USING (term_id) GROUP BY 1, 2
), pairs AS (
    SELECT q.query_id, d.doc_id, coalesce(dot.score, 0.0) AS score
    FROM (SELECT DISTINCT query_id FROM q_weights) q
    CROSS JOIN (SELECT DISTINCT doc_id FROM weights) d
    LEFT JOIN dot ON dot.query_id = q.query_id AND dot.doc_id = d.doc_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY """ + LEADING_DIGITS + """ DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM pairs QUALIFY rank <= 10
"""

SIMILAR_DOCUMENTS_COSINE_SQL = CORPUS_CTE + """
, dot AS (
    SELECT q.query_id, d.doc_id, sum(q.weight * d.weight) AS score
    FROM q_weights q JOIN weights d USING (term_id) GROUP BY 1, 2
), dn AS (SELECT doc_id, sqrt(sum(weight * weight)) AS dn FROM weights GROUP BY 1 HAVING dn > 0),
qn AS (SELECT query_id, sqrt(sum(weight * weight)) AS qn FROM q_weights GROUP BY 1),
pairs AS (
    SELECT qn.query_id, dn.doc_id,
           CASE WHEN qn.qn > 0 THEN coalesce(dot.score, 0.0) / (qn.qn * dn.dn) ELSE 0.0 END AS score
    FROM qn CROSS JOIN dn
    LEFT JOIN dot ON dot.query_id = qn.query_id AND dot.doc_id = dn.doc_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY """ + LEADING_DIGITS + """ DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM pairs QUALIFY rank <= 10
"""

KNN_NEIGHBORS_SQL = CORPUS_CTE + """
, dot AS (
    SELECT q.query_id, d.doc_id, sum(q.weight * d.weight) AS score
    FROM q_weights q JOIN weights d USING (term_id) GROUP BY 1, 2
), pairs AS (
    SELECT q.query_id, k.doc_id, k.category, coalesce(dot.score, 0.0) AS score
    FROM (SELECT DISTINCT query_id FROM q_weights) q CROSS JOIN links k
    LEFT JOIN dot ON dot.query_id = q.query_id AND dot.doc_id = k.doc_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY """ + LEADING_DIGITS + """ DESC, doc_id, category) AS INTEGER) AS rank,
       doc_id, category, score
FROM pairs QUALIFY rank <= 10
"""

KNN_CATEGORY_VOTE_SQL = """
WITH nn AS (""" + KNN_NEIGHBORS_SQL + """)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, category) AS INTEGER) AS rank,
       category, count(*) AS votes
FROM nn GROUP BY query_id, category ORDER BY query_id, rank
"""
