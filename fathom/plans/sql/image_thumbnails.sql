WITH img AS (
  SELECT * FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: v IS NULL)) = 0
)
SELECT vec_id, 4 AS width, 4 AS height,
       [(CAST(embedding[(2 * (p // 4)) * 8 + 2 * (p % 4) + 1] AS DOUBLE) + embedding[(2 * (p // 4)) * 8 + 2 * (p % 4) + 2]
         + embedding[(2 * (p // 4) + 1) * 8 + 2 * (p % 4) + 1] + embedding[(2 * (p // 4) + 1) * 8 + 2 * (p % 4) + 2]) / 4.0 FOR p IN range(16)] AS pixels
FROM img
