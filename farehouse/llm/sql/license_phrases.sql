WITH words AS (
    SELECT doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS words
    FROM documents
),
-- A word with other characters than ASCII is in no phrase, whatever its lower case may be.
numbered AS (
    SELECT doc_id, place, IF(strlen(word) = length(word), lower(word), '?') AS word
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM words)
),
ahead AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along AS two,
        two || ' ' || lead(word, 2) OVER along AS three
    FROM numbered
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
places AS (
    SELECT doc_id, place,
        CASE
            WHEN two = 'cc by' THEN 'cc-by'
            WHEN three = 'general public license' THEN 'gpl'
            WHEN three = 'all rights reserved' THEN 'reserved'
        END AS label
    FROM ahead
    WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words
LEFT JOIN places USING (doc_id)
GROUP BY doc_id
