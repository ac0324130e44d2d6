WITH {{csv_lines}}
SELECT
    file_id,
    line_no,
    field['student_id']::BIGINT AS student_id,
    field['study_hours']::BIGINT AS study_hours,
    field['attendance']::BIGINT AS attendance,
    field['assignment_score']::BIGINT AS assignment_score,
    field['exam_score']::BIGINT AS exam_score
FROM csv_records
WHERE dataset = 'exams' AND NOT list_has_any(
    non_integers, ['student_id', 'study_hours', 'attendance', 'assignment_score', 'exam_score']
)
