WITH RECURSIVE points AS (
  SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
  FROM embeddings
  WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), components AS MATERIALIZED (
  SELECT vec_id, generate_subscripts(vector, 1) AS i, unnest(vector) AS x FROM points
), seeds AS (
  SELECT vec_id, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster
  FROM points QUALIFY cluster < 8
), centroids(step, cluster, i, c) AS (
  SELECT 0, cluster, i, x FROM seeds JOIN components USING (vec_id)
  UNION ALL (
    WITH nearest AS (
      SELECT vec_id, cluster FROM components JOIN centroids USING (i) GROUP BY vec_id, cluster
      QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sum((x - c) * (x - c)), cluster) = 1
    ), sums AS (
      SELECT cluster, i, sum(x) AS total, count(*) AS n
      FROM nearest JOIN components USING (vec_id) GROUP BY ALL
    )
    SELECT step + 1, cluster, i, coalesce(total // n - (total % n < 0)::INT, c)::BIGINT
    FROM centroids LEFT JOIN sums USING (cluster, i) WHERE step < 10
  )
), assigned AS (
  SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
  FROM components JOIN centroids USING (i) WHERE step = 10 GROUP BY vec_id, cluster
  QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), digests AS (
  SELECT cluster, sha256(string_agg(c::VARCHAR, ',' ORDER BY i)) AS centroid_sha256
  FROM centroids WHERE step = 10 GROUP BY cluster
)
SELECT vec_id, cluster, distance,
  (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
  (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned JOIN digests USING (cluster)
