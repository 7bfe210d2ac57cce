"""Straightforward DuckDB reference implementations that define the expected results of some of the queries."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, array_to_string(words[start:start + 9], ' ') AS phrase
    FROM worded, unnest(range(1, greatest(len(words) - 8, 2))) AS starts (start)
    WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, start, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM worded, (SELECT DISTINCT width FROM windows), unnest(range(1, len(words) - width + 2)) AS starts (start)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM runs JOIN windows USING (width, phrase), unnest(range(start, start + width)) AS places (place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""

REPEATED_PASSAGES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM placed
    QUALIFY place + 20 <= n_words
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeated) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asking.vector, other.vector)]), 0)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters (letter) AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E'])
), orders (filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter, left(filter_order, step - 1) AS earlier
    FROM orders, range(1, 6) AS numbers (step)
    WHERE len(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * len(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), walked AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, earlier, '') = failed AS is_alive FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (is_alive AND NOT fails) AS kept,
        count(*) FILTER (is_alive AND fails) AS removed,
        count(*) FILTER (fails AND NOT is_alive) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (is_alive AND fails AND quality = 1) AS good_lost,
        count(*) FILTER (is_alive AND fails AND toxic = 1) AS toxic_lost
    FROM walked
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM counted
"""
