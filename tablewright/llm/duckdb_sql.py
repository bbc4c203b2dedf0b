"""DuckDB reference queries for the parts of the corpus reports that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES = r"""
    WITH normalised AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
        FROM documents
    )
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
        sha256(content) AS text_sha256
    FROM normalised
    WINDOW equal AS (PARTITION BY content)"""

QUALITY_VERDICTS = rf"""
    WITH parts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id, source, {_WORDS_SQL} AS words,
            len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
            [line FOR line IN string_split(coalesce(text, ''), chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), runs AS (
        SELECT row_no, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w
            || ' ' || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS run
        FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts)
        WINDOW w AS (PARTITION BY row_no ORDER BY place)
    ), repeated AS (
        SELECT row_no, place FROM runs WHERE run IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
    ), covered AS (
        SELECT row_no, count(DISTINCT place) AS n
        FROM (SELECT row_no, unnest(range(place, place + 5)) AS place FROM repeated)
        GROUP BY row_no
    ), judged AS (
        SELECT doc_id, source, len(words) AS n_words,
            coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
            n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
            base_failed OR 100 * n_symbols > 30 * n_words OR 100 * n_dup_lines > 50 * len(lines)
                AS rule_failed
        FROM parts LEFT JOIN covered USING (row_no)
    ), hosts AS (
        SELECT source, count(*)::DOUBLE AS n, count_if(rule_failed)::DOUBLE AS f
        FROM judged WHERE source IS NOT NULL GROUP BY source
    ), prior AS (
        SELECT sum(f) / sum(n) AS mean,
            ((sum(f * f / n) - mean * sum(f)) / nullif(mean * (1 - mean), 0) - (count(*) - 1))
                / nullif(sum(n) - sum(n * n) / sum(n) - (count(*) - 1), 0) AS correlation,
            IF(correlation > 0, least(greatest(1 / correlation - 1, 2), 10000), 10000) AS strength
        FROM hosts
    ), rates AS (
        SELECT source, (f + mean * strength) / (n + strength) AS rate,
            rate > 0.5 AND f / n > mean AS rejected
        FROM hosts, prior
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
        NOT rule_failed AND rejected IS NOT TRUE AS kept, rule_failed, rate AS host_failure_rate,
        rejected IS TRUE AS host_rejected
    FROM judged LEFT JOIN rates USING (source)"""

# Covers only the rule-based part of URL filtering.
URL_RULE_MATCHES = """
    WITH rules (verdict, rule_host, rule_path) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
            ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
    ), parsed AS (
        SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
    FROM parsed
    JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

# Covers only the part of source mixing that does not depend on sampling.
SOURCE_SIZES = f"""
    SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
    FROM (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents)"""
