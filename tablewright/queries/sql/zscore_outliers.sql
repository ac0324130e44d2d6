WITH {{exam_figures}}
SELECT * FROM exam_z WHERE abs(z_score) > 2
