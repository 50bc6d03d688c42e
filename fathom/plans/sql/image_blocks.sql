WITH img AS (
  SELECT * FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: v IS NULL)) = 0
)
SELECT vec_id, CAST(b AS INTEGER) AS block,
       [embedding[((b - 1) // 2) * 32 + (k // 4) * 8 + ((b - 1) % 2) * 4 + (k % 4) + 1] FOR k IN range(16)] AS values
FROM img, range(1, 5) t(b)
