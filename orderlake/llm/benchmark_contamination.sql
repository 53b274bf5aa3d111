-- DuckDB: every window of every benchmark item, looked for at every place of every document.
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), places AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
), found AS (
    SELECT d.id, i.id AS item_id, d.place, 10 AS size
    FROM runs d JOIN runs i USING (run)
    WHERE i.is_item AND NOT d.is_item AND i.place + 9 <= i.n_words
    UNION ALL
    SELECT d.id, i.id, d.place, i.n_words
    FROM runs d JOIN runs i ON d.word = i.word AND starts_with(d.run, i.run)
    WHERE i.is_item AND NOT d.is_item AND i.place = 1 AND i.n_words < 10
), hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (SELECT *, unnest(range(place, place + size)) AS hit FROM found)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
