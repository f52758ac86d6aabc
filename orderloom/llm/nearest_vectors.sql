-- For each embedding whose id is divisible by 50, the five others with the highest inner product.
WITH components AS (
    SELECT vec_id,
           generate_subscripts(embedding, 1) AS dimension,
           CAST(floor(256 * CAST(unnest(embedding) AS DOUBLE)) AS BIGINT) AS value
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(sum(q.value * c.value) AS BIGINT) AS score
    FROM components q
    JOIN components c USING (dimension)
    WHERE q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
    GROUP BY ALL
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 5
