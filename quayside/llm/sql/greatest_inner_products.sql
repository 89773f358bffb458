WITH components AS (
    SELECT vec_id, place, CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT) AS component
    FROM (SELECT * FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
         unnest(embedding) WITH ORDINALITY AS vector (x, place)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, CAST(sum(query.component * other.component) AS BIGINT) AS score
    FROM components query JOIN components other USING (place)
    WHERE query.vec_id % 100 = 0 AND query.vec_id != other.vec_id
    GROUP BY ALL
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
