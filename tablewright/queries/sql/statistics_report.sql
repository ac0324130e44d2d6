WITH {{exam_figures}}
SELECT
    *,
    (SELECT count(*) FROM exam_z WHERE abs(z_score) > 2) AS n_z_outliers,
    (SELECT count(*) FROM exam_results WHERE exam_score NOT BETWEEN lower_fence AND upper_fence)
        AS n_iqr_outliers
FROM exam_figures
