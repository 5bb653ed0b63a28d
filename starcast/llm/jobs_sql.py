"""DuckDB reference queries for the two join jobs, computed without candidate pruning."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"


def _ngrams_sql(size: str) -> str:
    """Build SQL for the `size`-grams of `words`. A shorter, non-empty list yields one n-gram."""
    starts = f"range(1, greatest(len(words) - {size} + 1, sign(len(words))) + 1)"
    return f"[array_to_string(words[i : i + {size} - 1], ' ') FOR i IN {starts}]"


BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
windows AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item, least(len(words), 13) AS size,
        unnest({_ngrams_sql("13")}) AS phrase
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark)),
passages AS (
    SELECT doc_id, unnest({_ngrams_sql("size")}) AS phrase, unnest(range(len(words))) AS start
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts)),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS word
    FROM passages JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

JACCARD_LINKS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct({_ngrams_sql("5")}) AS shingles
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)),
entries AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets"""

JACCARD_COMPONENTS = f"SELECT * EXCLUDE (n_links) FROM ({JACCARD_LINKS})"
