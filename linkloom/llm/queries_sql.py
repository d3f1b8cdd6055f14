"""DuckDB SQL reference implementations of some of the queries."""

# Folds are assigned by CRC-32, which DuckDB lacks; 3988292384 is the CRC-32 polynomial.
UNIGRAM_SCORES_SQL = r"""
WITH RECURSIVE checksums(doc_id, digits, step, crc) AS (
    SELECT doc_id, doc_id::VARCHAR, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, digits, step + 1,
        xor(crc >> 1, (xor(crc, ascii(digits[step // 8 + 1]) >> (step % 8)) & 1) * 3988292384)
    FROM checksums WHERE step < 8 * length(digits)
), folds AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out
    FROM checksums WHERE step = 8 * length(digits)
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n + 1), 0) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents)
WINDOW equal AS (PARTITION BY text)
"""

_LOWER_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SOURCE_DIVERGENCE_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS (
    SELECT doc_id, lang, source, unnest(terms) AS term FROM texts
), common AS (
    SELECT lang, term,
        1 + 1000000000 * (count(*)::HUGEINT + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS (
    SELECT lang, source, term, q, count(doc_id) AS n,
        1 + 1000000000 * (n::HUGEINT + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN common USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, q
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM sources JOIN sources others(lang, item) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""

IMPORTANCE_SAMPLE_SQL = rf"""
WITH RECURSIVE uses AS (
    SELECT doc_id,
        unnest(regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)
), checksums(word, bits, step, crc) AS (
    SELECT DISTINCT word, encode(word)::BIT, 0, 4294967295::BIGINT FROM uses
    UNION ALL
    SELECT word, bits, step + 1,
        xor(crc >> 1, (xor(crc, get_bit(bits, xor(step, 7))) & 1) * 3988292384)
    FROM checksums WHERE step < bit_length(bits)
), features AS (
    SELECT doc_id, xor(crc, 4294967295) % 10000 AS bucket
    FROM uses JOIN checksums USING (word) WHERE step = bit_length(bits)
), gains AS (
    SELECT bucket, count(doc_id)::DOUBLE AS s, count(*) - s AS t, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM features GROUP BY bucket
), scores AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5) / 4294967296)))::BIGINT
        AS score
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket) GROUP BY doc_id
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores WHERE n_features >= 20 QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT * FROM scores LEFT JOIN drawn USING (doc_id)
"""
