WITH extent AS (
    SELECT
        if(min(exam_score) = max(exam_score), .5, 0)::DOUBLE AS margin,
        min(exam_score) - margin AS low,
        max(exam_score) + margin - low AS width
    FROM exam_results
    HAVING count(exam_score) > 0
),
binned AS (
    SELECT least(floor((exam_score - low) * 10 / width) + 1, 10) AS bin_no, count(*) AS n
    FROM exam_results, extent
    WHERE exam_score IS NOT NULL
    GROUP BY bin_no
)
SELECT
    bin_no::INT AS bin_no,
    low + width * (bin_no - 1) / 10 AS lower_edge,
    low + width * bin_no / 10 AS upper_edge,
    coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(1, 11)) AS bin_no FROM extent) LEFT JOIN binned USING (bin_no)
