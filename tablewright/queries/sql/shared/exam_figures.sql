exam_figures AS (
    SELECT
        count(*) AS n_rows,
        avg(exam_score) AS mean_score,
        median(exam_score::DOUBLE) AS median_score,
        (
            SELECT exam_score FROM exam_results WHERE exam_score IS NOT NULL
            GROUP BY exam_score ORDER BY count(*) DESC, exam_score LIMIT 1
        ) AS mode_score,
        var_samp(exam_score) AS variance_score,
        stddev_samp(exam_score) AS stddev_score,
        min(exam_score) AS min_score,
        max(exam_score) AS max_score,
        quantile_cont(exam_score::DOUBLE, .25) AS q1,
        quantile_cont(exam_score::DOUBLE, .75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence,
        nullif(corr(study_hours, exam_score), 'NaN') AS corr_hours,
        nullif(corr(attendance, exam_score), 'NaN') AS corr_attendance,
        nullif(corr(assignment_score, exam_score), 'NaN') AS corr_assignment,
        avg(coalesce(exam_score >= 50, false)::INT) AS p_pass,
        avg(coalesce(exam_score >= 80, false)::INT) AS p_top,
        avg(coalesce(study_hours > 5, false)::INT) AS p_long_study
    FROM exam_results
),
exam_z AS (
    SELECT
        *,
        (exam_score - avg(exam_score) OVER ()) / nullif(stddev_pop(exam_score) OVER (), 0) z_score
    FROM exam_results
)
