"""DuckDB reference queries for the ``scoring`` jobs."""

from hoursift.jobs.sql_parts import (
    ARTICLES,
    DATED_POSTS,
    POSTS,
    HAS_VALID_DATE,
    bm25,
    edit_distances,
    phrase_starts,
    term_scores,
    tokens,
)

SCORE_BM25 = f"""
SELECT doc AS article_id, sum(score) AS score FROM {term_scores(ARTICLES)}
WHERE term IN ('storm', 'ferry', 'bridge') GROUP BY doc
"""

SCORE_PHRASE = f"""
WITH docs AS (
    SELECT doc, tok, len({phrase_starts("storm warning")})::INT AS tf FROM {ARTICLES}
    WHERE {HAS_VALID_DATE} AND date BETWEEN '2024-03-09-12' AND '2024-03-11-11'
), words AS (
    SELECT doc, df, dl, n, avgdl FROM {term_scores("docs")} WHERE term IN ('storm', 'warning')
)
SELECT doc AS article_id, tf, sum({bm25()}) AS score
FROM docs JOIN words USING (doc) WHERE tf > 0 GROUP BY doc, tf
"""

SCORE_BOOST = f"""
WITH docs AS {ARTICLES}, clauses AS (
    SELECT doc, 3 * score AS score FROM {term_scores("docs", "title_tok")} WHERE term = 'storm'
    UNION ALL
    SELECT doc, if(term = 'flood', 0.5, 1) * score FROM {term_scores("docs")}
    WHERE term IN ('storm', 'flood')
)
SELECT doc AS article_id, sum(score) AS score FROM clauses GROUP BY doc
"""

SCORE_CONSTANT = f"""
SELECT article_id,
       (if(len([t FOR t IN tok IF starts_with(t, 'flood')]) > 0, 1, 0)
        + if(section = 'Weather', 2, 0)
        + if(list_contains(title_tok, 'warning'), 0.5, 0))::DOUBLE AS score
FROM {ARTICLES} WHERE list_contains(tok, 'storm')
"""

SCORE_DIS_MAX = f"""
WITH docs AS {ARTICLES}, clauses AS (
    FROM {term_scores("docs", "title_tok")}
    UNION ALL FROM {term_scores("docs")}
    UNION ALL FROM {term_scores("docs", "captions_tok")}
)
SELECT doc AS article_id, max(score) AS best_score, 0.7 * max(score) + 0.3 * sum(score) AS score
FROM clauses WHERE term = 'ferry' GROUP BY doc
"""

SCORE_SYNONYM = f"""
WITH words AS (
    SELECT 'storm'
    UNION SELECT equivalent FROM synonym_pairs WHERE term = 'storm'
    UNION SELECT term FROM synonym_pairs WHERE equivalent = 'storm'
), blended AS (
    SELECT doc, dl, n, avgdl, sum(tf)::INT AS tf, max(max(df)) OVER () AS df
    FROM {term_scores(ARTICLES)} WHERE term IN (FROM words) GROUP BY doc, dl, n, avgdl
)
SELECT doc AS article_id, tf, {bm25()} AS score FROM blended
"""

SCORE_FUZZY = f"""
WITH words AS {term_scores(ARTICLES)}, variants AS (
    SELECT doc, tf, dl, n, avgdl, max(df) OVER () AS df,
           1 - edits / least(6, length(term)) AS weight
    FROM words
    JOIN {edit_distances("(SELECT DISTINCT 'harbor' AS a, term AS b FROM words)")} ON term = b
)
SELECT doc AS article_id, count(*)::INT AS variants, sum(weight * {bm25()}) AS score
FROM variants GROUP BY doc
"""

SEARCH_TOP_K = f"""
WITH docs AS (SELECT doc_id AS doc, {tokens("text")} AS tok FROM documents)
SELECT doc AS doc_id, row_number() OVER (ORDER BY round(score, 6) DESC, doc)::INT AS hit_rank, score
FROM {term_scores("docs")} WHERE term = 'thing' QUALIFY hit_rank <= 10
"""

SEARCH_AFTER = f"""
WITH docs AS MATERIALIZED {POSTS}, ranked AS (
    SELECT row_number() OVER (ORDER BY round(score, 6) DESC, post_id)::INT AS hit_rank,
           post_id, score
    FROM {term_scores("docs")} JOIN docs USING (doc) WHERE term = 'ferry'
)
SELECT hit_rank, (hit_rank + 9) // 10 AS page, post_id, score FROM ranked WHERE hit_rank <= 30
"""

SEARCH_RANKED = f"""
WITH docs AS MATERIALIZED {DATED_POSTS}, hits AS (
    SELECT doc, sum(score) AS score FROM {term_scores("docs", scope="date")}
    WHERE term IN ('storm', 'warning') GROUP BY doc
)
SELECT date,
       row_number() OVER (PARTITION BY date ORDER BY round(score, 6) DESC, post_id) AS hit_rank,
       post_id, score
FROM hits JOIN docs USING (doc)
"""

SEARCH_EXPORT = f"""
WITH docs AS MATERIALIZED {POSTS}, hits AS (
    SELECT doc, sum(score) AS score FROM {term_scores("docs")}
    WHERE term IN ('storm', 'flood', 'harbor') GROUP BY doc
), ranked AS (
    SELECT row_number() OVER (ORDER BY round(score, 6) DESC, post_id) AS hit_rank, post_id, score
    FROM hits JOIN docs USING (doc)
)
SELECT hit_rank, (hit_rank + 999) // 1000 AS page, post_id, score FROM ranked
"""
