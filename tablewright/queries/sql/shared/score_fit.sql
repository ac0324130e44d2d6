-- Solves the normal equations of three features by Cramer's rule, with the alpha in `penalty`.
examples AS (
    SELECT study_hours AS x1, attendance AS x2, assignment_score AS x3, exam_score AS y
    FROM distinct_records
    WHERE COLUMNS(*) IS NOT NULL
),
sums AS (
    SELECT
        count(*) AS n_rows, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(y) AS my,
        regr_sxy(x1, x1) + any_value(alpha) AS a, regr_sxy(x1, x2) AS b, regr_sxy(x1, x3) AS c,
        regr_sxy(x2, x2) + any_value(alpha) AS d, regr_sxy(x2, x3) AS e,
        regr_sxy(x3, x3) + any_value(alpha) AS f,
        regr_sxy(x1, y) AS u, regr_sxy(x2, y) AS v, regr_sxy(x3, y) AS w
    FROM examples, penalty
),
fit AS (
    SELECT
        n_rows,
        a * (d * f - e * e) + b * (c * e - b * f) + c * (b * e - c * d) AS det,
        (u * (d * f - e * e) + v * (c * e - b * f) + w * (b * e - c * d)) / det AS w1,
        (u * (c * e - b * f) + v * (a * f - c * c) + w * (b * c - a * e)) / det AS w2,
        (u * (b * e - c * d) + v * (b * c - a * e) + w * (a * d - b * b)) / det AS w3,
        my - w1 * m1 - w2 * m2 - w3 * m3 AS w0
    FROM sums
),
coefficients AS (
    SELECT
        unnest(['intercept', 'study_hours', 'attendance', 'assignment_score']) AS term,
        unnest([w0, w1, w2, w3]) AS coefficient,
        n_rows,
        (
            SELECT 1 - avg((y - w0 - w1 * x1 - w2 * x2 - w3 * x3) ** 2) / var_pop(y)
            FROM examples, fit
        ) AS r2
    FROM fit
    WHERE n_rows > 0
)
