"""DuckDB SQL reference implementations for independently validating some of the ``queries``.

The statements assume that ids are unique and non-null.
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS place,
           unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)])
               AS passage
    FROM split
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages
), digits AS (
    SELECT *, [('0x' || digest[i // 4 * 5 + 1:i // 4 * 5 + 5])::INTEGER >> (15 - i % 4 * 5)
               FOR i IN range(32)] AS quintets
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[q % 32 + 1] FOR q IN quintets], '')
           AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM digits
"""

SHARD_ASSIGNMENT_WITHOUT_CHECKSUMS_SQL = """
WITH RECURSIVE jumps(doc_id, shard, seed) AS (
    SELECT doc_id, 0::BIGINT, (doc_id::HUGEINT + (1::HUGEINT << 64)) % (1::HUGEINT << 64)
    FROM documents
    UNION ALL
    SELECT doc_id, floor((shard + 1) * (pow(2, 31) / ((next_seed >> 33) + 1)))::BIGINT, next_seed
    FROM (SELECT *, (seed * 2862933555777941757 + 1) % (1::HUGEINT << 64) AS next_seed FROM jumps)
    WHERE shard < 9
), landed AS (
    SELECT doc_id, max(shard) FILTER (shard < 8) AS shard, max(shard) FILTER (shard < 9) AS grown
    FROM jumps
    GROUP BY doc_id
)
SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size, 'key' AS law, shard::INTEGER AS shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot,
       grown::INTEGER AS grown_shard
FROM documents JOIN landed USING (doc_id)
"""
