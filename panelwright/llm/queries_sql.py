"""Reference implementations of the corpus reports in plain DuckDB SQL, not optimized for scale.

Columns that depend on a trained model are omitted.
"""

from panelwright.llm.settings import NUM_SHARDS, URL_RULES

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _tokenize_sql(
    table: str, word_pattern: str = _WORD_PATTERN, text_expr: str = "text"
) -> str:
    return f"SELECT *, regexp_extract_all(coalesce({text_expr}, ''), '{word_pattern}') AS words FROM {table}"


def _ngrams_sql(table: str, key: str, width: str) -> str:
    """Build a query that explodes the ``words`` column into n-grams, each with its 1-based ``start`` position."""
    starts = f"generate_series(1, len(words) - {width} + 1)"
    return f"""
    SELECT {key}, {width} AS width, unnest({starts}) AS start,
           unnest([array_to_string(words[s : s + {width} - 1], ' ') FOR s IN {starts}]) AS run
    FROM {table} WHERE len(words) > 0"""


SUBSTRING_DEDUP = f"""
WITH split AS ({_tokenize_sql("documents")}),
repeats AS (FROM ({_ngrams_sql("split", "doc_id", "20")}) QUALIFY rank() OVER (PARTITION BY run ORDER BY doc_id, start) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + width)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

BALANCED_SHARDS = f"""
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents),
cut AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * {NUM_SHARDS} // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut"""

URL_RULE_MATCHES = f"""
WITH rules(rule_host, rule_path) AS (VALUES {", ".join(f"('{rule.host}', '{rule.path}')" for rule in URL_RULES)}),
parsed AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT *, (SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
           WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS rule
FROM parsed"""

QUALITY_COUNTS = f"""
WITH split AS ({_tokenize_sql("documents")}),
repeats AS (FROM ({_ngrams_sql("split", "doc_id", "3")}) QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(start, start + width)) AS place FROM repeats) GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
    FROM split)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)"""

BENCHMARK_CONTAMINATION = f"""
WITH split AS ({_tokenize_sql("documents", _PLAIN_WORD_PATTERN, _ascii_lower_sql("text"))}),
items AS ({_tokenize_sql("benchmark", _PLAIN_WORD_PATTERN, _ascii_lower_sql("text"))}),
windows AS ({_ngrams_sql("items", "item_id", "least(10, len(words))")}),
widths AS (FROM split, (SELECT DISTINCT width AS size FROM windows)),
found AS (FROM ({_ngrams_sql("widths", "doc_id", "size")}) JOIN windows AS w(item_id, width, item_start) USING (run, width)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM found) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)"""

JACCARD_GROUPS = f"""
WITH RECURSIVE split AS ({_tokenize_sql("documents", _WORD_PATTERN, _ascii_lower_sql("text"))}),
sets AS (SELECT DISTINCT doc_id, run FROM ({_ngrams_sql("split", "doc_id", "least(4, len(words))")})),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM sets),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sized a JOIN sized b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, target FROM reached JOIN links ON other = source)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
stored AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM stored"""
