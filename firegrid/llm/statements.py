"""DuckDB SQL reference versions of the exact queries, for validating results without Spark."""

URL_VERDICTS_SQL = r"""
WITH urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(parts.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS host,
           parts.path AS path, parts.rest AS rest
    FROM (
        SELECT page_id, regexp_extract(
            coalesce(url, ''), '(?s)://([^/?#]*)([^?#]*)(.*)', ['host', 'path', 'rest']
        ) AS parts
        FROM pages
    )
), sites(site, folder, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), junk(pattern, regex) AS (
    VALUES ('||casino^', '^([^/?#]*\.)?casino([^A-Za-z0-9]|$)'),
           ('^casino-', '[^A-Za-z0-9]casino-'),
           ('-bets.', '-bets\.'),
           ('-pills.', '-pills\.'),
           ('||xxx^', '^([^/?#]*\.)?xxx([^A-Za-z0-9]|$)'),
           ('||adult-', '^([^/?#]*\.)?adult-'),
           ('||ads.', '^([^/?#]*\.)?ads\.'),
           ('/banner/*/click^', '(?s)/banner/.*/click([^A-Za-z0-9]|$)'),
           ('/wp-login.php^', '/wp-login\.php([^A-Za-z0-9]|$)'),
           ('/cart/*checkout^', '(?s)/cart/.*checkout([^A-Za-z0-9]|$)'),
           ('^sessionid=', '[^A-Za-z0-9]sessionid=')
), fits AS (
    SELECT row_no, 1 AS priority, site || folder AS rule, verdict, '||' || site || folder AS pattern
    FROM urls JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
    UNION ALL
    SELECT row_no, 0, NULL, 'block', pattern
    FROM urls JOIN junk ON regexp_matches(host || path || rest, regex)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict, pattern
FROM urls LEFT JOIN fits USING (row_no)
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY priority DESC, length(pattern) DESC, pattern DESC
) = 1
"""

EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, reached.other
    FROM reached JOIN links ON links.other = reached.vec_id
    WHERE reached.other < links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page,
           payload_bytes >= 100 AND page_id IS DISTINCT FROM first_page AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_page, NULL) AS refers_to
FROM payloads
"""

BASE_LICENSE_MENTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, list_filter(list_transform(words, lambda word, i: {
        'start': i - 1,
        'label': CASE WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit'
                      WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
                      WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl' END
    }), lambda place: place.label IS NOT NULL) AS found
    FROM texts
)
SELECT doc_id, n_words, len(found) AS n_base,
       found[1].start AS first_word, found[-1].start AS last_word,
       coalesce(array_to_string(
           list_sort(list_distinct(list_transform(found, lambda place: place.label))), ','
       ), '') AS base_labels
FROM places
"""
