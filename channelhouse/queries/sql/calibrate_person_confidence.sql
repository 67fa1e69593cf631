-- The isotonic fit at a point is the greatest, over starts at or below it, of the least mean of a
-- range from that start to an end at or above the point.
WITH
-- uses: _judged
, points AS (
    SELECT score, count(*) AS images, count(*) FILTER (is_promotional) AS promotional_images
    FROM judged
    WHERE score IS NOT NULL
    GROUP BY score
), ranges AS (
    SELECT low.score AS start, high.*,
        sum(high.promotional_images) OVER from_start / sum(high.images) OVER from_start AS mean
    FROM points low JOIN points high ON low.score <= high.score
    WINDOW from_start AS (PARTITION BY low.score ORDER BY high.score)
)
SELECT score AS confidence_score, images, promotional_images, max(least_mean) AS probability
FROM (SELECT *, min(mean) OVER (PARTITION BY start ORDER BY score DESC) AS least_mean FROM ranges)
GROUP BY ALL
