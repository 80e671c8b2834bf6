WITH split AS (
  SELECT row_number() OVER () AS serial, doc_id,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed AS (
  SELECT serial, doc_id, len(words) AS n_words,
    unnest(words) AS word, unnest(range(len(words))) AS place
  FROM split
), windows AS (
  SELECT *, string_agg(word, ' ') OVER (
    PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
  FROM placed
), judged AS (
  SELECT serial, place, word,
    place + 13 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS is_repeat
  FROM windows
), kept AS (
  SELECT serial, place, word FROM judged
  QUALIFY bool_or(is_repeat) OVER (
    PARTITION BY serial ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) IS NOT TRUE
), rest AS (
  SELECT serial, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
  FROM kept GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
  sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN rest USING (serial)
