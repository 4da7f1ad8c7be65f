-- Each document's text measures and verdict under the default rules, with its source as its host.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
), placed AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT row_no, place,
           string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed QUALIFY place + 7 <= n_words
), repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS covered
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1))
    GROUP BY row_no
), judged AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 25 * n_words OR 100 * n_dup_lines > 50 * n_lines AS failed
    FROM (SELECT doc_id, source, n_symbols, len(words) AS n_words, len(lines) AS n_lines,
                 coalesce(length(array_to_string(words, '')), 0) AS word_chars,
                 len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
          FROM docs LEFT JOIN repeats USING (row_no))
), hosts AS (
    SELECT source, count(*) AS size, count_if(failed) AS failures FROM judged WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT mean, if(variance IS NULL OR mean IN (0, 1) OR noise = 1, 4, greatest(
               1 / greatest((variance / (mean * (1 - mean)) - noise) / (1 - noise), 1 / (total + 1)) - 1, 4)) AS weight
    FROM (SELECT avg(failures / size) AS mean, var_samp(failures / size) AS variance, avg(1 / size) AS noise,
                 sum(size) AS total
          FROM hosts)
), rates AS (
    SELECT source, (failures + (SELECT mean * weight FROM prior)) / (size + (SELECT weight FROM prior)) AS rate FROM hosts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND (rate > 0.5) IS NOT TRUE AS kept, rate AS host_failure_rate
FROM judged LEFT JOIN rates USING (source)
