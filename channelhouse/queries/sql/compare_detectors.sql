WITH stored AS (
    -- uses: classify_images
),
-- uses: _boxes
, rescored AS (
    SELECT image_path, arg_max(image_category, box_index) AS new_category FROM boxes GROUP BY ALL
    UNION ALL SELECT image_path, 'failed' FROM headed ANTI JOIN pictures USING (image_path)
)
SELECT image_category AS stored_category, new_category,
    count(*) AS images,
    images / sum(images) OVER (PARTITION BY image_category) AS share
FROM stored FULL JOIN rescored USING (image_path)
GROUP BY image_category, new_category
