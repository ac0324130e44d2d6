WITH {{exam_figures}}
SELECT student_id, exam_score, z_score FROM exam_z
