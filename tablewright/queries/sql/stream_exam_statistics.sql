WITH {{exam_figures}}
SELECT
    n_rows, mean_score, median_score, mode_score, stddev_score, min_score, max_score,
    corr_hours, p_pass, p_top, p_long_study
FROM exam_figures
