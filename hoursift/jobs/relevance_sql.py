"""DuckDB reference queries for the ``relevance`` jobs. Predictions have no exact reference."""

from hoursift.jobs.sql_parts import ARTICLES, bm25, term_scores

JUDGED_PAIRS = """
SELECT search_id, article_id, held_out IS TRUE AS held_out, avg(grade) AS mean_grade
FROM judgments JOIN saved_searches USING (search_id) JOIN articles USING (article_id)
WHERE grade BETWEEN 0 AND 3 GROUP BY ALL
"""

_SEARCH_TERMS = """(
    SELECT search_id, unnest(list_distinct(list_concat(must_terms, should_terms))) AS term
    FROM saved_searches
)"""


def _build_ndcg_sql(k1_values: str, b_values: str) -> str:
    return f"""(
        WITH matched AS (
            SELECT *, doc AS article_id
            FROM {_SEARCH_TERMS} JOIN {term_scores(ARTICLES)} USING (term)
        ), scored AS (
            SELECT k1, b, search_id, held_out, article_id, mean_grade,
                   coalesce(sum({bm25("k1", "b")}), 0) AS total
            FROM ({JUDGED_PAIRS}) LEFT JOIN matched USING (search_id, article_id),
                 unnest({k1_values}::DOUBLE[]) k1s(k1), unnest({b_values}::DOUBLE[]) bs(b)
            GROUP BY ALL
        ), ranked AS (
            SELECT *, row_number() OVER (own ORDER BY round(total, 6) DESC, article_id) AS place,
                   row_number() OVER (own ORDER BY mean_grade DESC) AS best_place
            FROM scored WINDOW own AS (PARTITION BY k1, b, search_id)
        )
        SELECT k1, b, search_id, held_out, count(*) AS judged,
               sum(mean_grade / log2(place + 1)) FILTER (place <= 10) AS gain,
               sum(mean_grade / log2(best_place + 1)) FILTER (best_place <= 10) AS best_gain,
               if(best_gain = 0, 0, gain / best_gain) AS ndcg
        FROM ranked GROUP BY k1, b, search_id, held_out
    )"""


RANKING_QUALITY = (
    f"SELECT search_id, judged, ndcg FROM {_build_ndcg_sql('[1.2]', '[0.75]')}"
)

_K1_VALUES = "[0.6, 1.2, 2.0]"
_B_VALUES = "[0.25, 0.5, 0.75, 1.0]"

TUNE_BM25 = f"""
WITH settings AS (
    FROM unnest({_K1_VALUES}::DOUBLE[]) k1s(k1), unnest({_B_VALUES}::DOUBLE[]) bs(b)
), means AS (
    SELECT k1, b, coalesce(avg(ndcg) FILTER (NOT held_out), 0) AS train_ndcg,
           coalesce(avg(ndcg) FILTER (held_out), 0) AS test_ndcg
    FROM settings LEFT JOIN {_build_ndcg_sql(_K1_VALUES, _B_VALUES)} USING (k1, b) GROUP BY k1, b
)
SELECT *, row_number() OVER (ORDER BY round(train_ndcg, 6) DESC, k1, b) = 1 AS chosen FROM means
"""


def _build_expansion_sql(step: int) -> str:
    return f"""
    best_{step} AS (
        SELECT search_id, doc, sum(score) AS total
        FROM terms_{step - 1} JOIN postings USING (term) GROUP BY search_id, doc
        QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY round(total, 6) DESC, doc) <= 10
    ), added_{step} AS (
        SELECT search_id, term, {step} AS round_number, sum(score) AS weight
        FROM best_{step} JOIN postings USING (doc)
        ANTI JOIN terms_{step - 1} USING (search_id, term)
        GROUP BY search_id, term
        QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY round(weight, 6) DESC, term) = 1
    ), terms_{step} AS MATERIALIZED (FROM terms_{step - 1} UNION ALL BY NAME FROM added_{step})"""


FEEDBACK_EXPANSION = f"""
WITH postings AS MATERIALIZED {term_scores(ARTICLES)}, terms_0 AS {_SEARCH_TERMS},
{_build_expansion_sql(1)}, {_build_expansion_sql(2)}, {_build_expansion_sql(3)}
SELECT search_id, round_number, term AS added_term, weight FROM terms_3 WHERE weight IS NOT NULL
"""
