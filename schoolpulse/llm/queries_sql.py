"""DuckDB equivalents of the ``queries`` results expressible in SQL, favouring clarity over scale."""


def _escaped_length(column: str) -> str:
    return rf"length({column}) + len(regexp_extract_all({column}, '<[|\\]'))"


def conversation_digests(table: str = "conversations") -> str:
    """Build the SQL that computes conversation digests from a table of turns."""
    return f"""
    WITH filled AS (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {table}),
    placed AS (
        SELECT *, row_number() OVER (ORDER BY turn NULLS LAST, role, text) AS place FROM filled),
    marked AS (
        SELECT *, CASE
            WHEN role = lag(role) OVER (PARTITION BY conv_id ORDER BY place)
            THEN length('<|im_sep|>')
            ELSE length('<|im_start|><|im_end|>') + 2 + {_escaped_length("role")}
                + length(replace(role, chr(10), '<|newline|>')) - length(role) END AS marker_chars
        FROM placed)
    SELECT conv_id, count(*) AS n_turns,
        sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
        sum(if(role = 'assistant', length(text), 0))::BIGINT AS loss_chars,
        sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY place)) AS loss_sha256,
        sum(marker_chars + {_escaped_length("text")})::BIGINT AS formatted_chars
    FROM marked GROUP BY conv_id"""


CONVERSATION_DIGESTS = conversation_digests()

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(concat(html)) AS payload_bytes,
        unhex(sha1(concat(html)))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY concat(html)) AS original
    FROM pages)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda i:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substring(bits, 5 * i + 1, 5))::INT + 1]), '')
        AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads"""

QUALITY_COUNTS = r"""
WITH worded AS (
    SELECT doc_id, concat(text) AS text,
        regexp_extract_all(concat(text), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(concat(text), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
single AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS phrase
    FROM single WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)),
recurring AS (
    SELECT * FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM recurring) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(concat(array_to_string(words, ''))) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN repeats USING (doc_id)"""

_NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(concat(text), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

_PHRASES = """unnest(list_transform(range(1, len(words) - size + 2),
    lambda i: {'place': i, 'phrase': words[i : i + size - 1]}), max_depth := 2)"""

BENCHMARK_CONTAMINATION = f"""
WITH worded AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS} AS words, least(len(words), 10) AS size
    FROM benchmark WHERE size > 0),
single AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM worded),
following AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM single),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS covered
    FROM following JOIN (SELECT item, size, {_PHRASES} FROM items)
        ON word = phrase[1] AND next_words[:size] = phrase)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(concat(array_to_string(ids, ','))) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN (
    SELECT doc_id, count(DISTINCT covered) AS n, list_sort(list(DISTINCT item)) AS ids
    FROM hits GROUP BY ALL) USING (doc_id)"""
