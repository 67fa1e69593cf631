-- uses: _pictures
, tiles AS (
    SELECT image_path, tile, [
        ('0x' || substr(
            pixels,
            2 * ((tile // (width // 8) * 8 + i // 8) * width + tile % (width // 8) * 8 + i % 8) + 1,
            2
        ))::INTEGER
        FOR i IN range(64)
    ] AS grey
    FROM (SELECT *, unnest(range((width // 8) * (height // 8))) AS tile FROM pictures)
), nearest AS (
    SELECT image_path, tile, (
        SELECT min({
            d: list_sum([abs(grey[i] - pixels[i]) FOR i IN range(1, 65)])::BIGINT,
            class_id: class_id,
            class_name: class_name
        })
        FROM detector_classes
    ) AS best
    FROM tiles
), found AS (
    SELECT image_path, best.class_name AS class_name,
        round_even((2048 - best.d) * 10000 / 2048, 0) / 10000 AS confidence,
        row_number() OVER in_order - 1 AS box_index,
        bool_or(best.class_name = 'person') OVER in_order AS person_so_far
    FROM nearest
    WHERE 1 - best.d / 2048 >= 0.25
    WINDOW in_order AS (PARTITION BY image_path ORDER BY best.d, tile)
), boxes AS (
    SELECT image_path,
        coalesce(box_index, 0)::INTEGER AS box_index,
        coalesce(class_name, 'none') AS detected_class,
        coalesce(confidence, 0) AS confidence_score,
        CASE person_so_far
            WHEN true THEN 'promotional' WHEN false THEN 'product_display' ELSE 'unclear'
        END AS image_category
    FROM pictures LEFT JOIN found USING (image_path)
)
