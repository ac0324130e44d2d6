WITH {{exam_figures}}
SELECT p_pass, p_top, p_long_study FROM exam_figures
