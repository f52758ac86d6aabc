WITH split AS (
    SELECT doc_id,
           coalesce(text, '') AS text,
           regexp_extract_all(
               coalesce(text, ''), '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+'
           ) AS units,
           [('0x' || substr(sha256('42:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
    WHERE doc_id IS NOT NULL
), drawn AS (
    SELECT *,
           len(units) AS n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS first_cut,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS second_cut,
           CASE
               WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
               WHEN h[4] % 100 < 80 THEN 'spm'
               ELSE 'psm'
           END AS form
    FROM split
), parts AS (
    SELECT *,
           coalesce(array_to_string(units[:first_cut], ''), '') AS prefix,
           coalesce(array_to_string(units[first_cut + 1:second_cut], ''), '') AS middle,
           coalesce(array_to_string(units[second_cut + 1:], ''), '') AS suffix
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form
           WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
           WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
           ELSE text
       END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
