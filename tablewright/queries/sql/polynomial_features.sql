WITH {{records}}
SELECT
    row_no,
    1::DOUBLE AS bias,
    study_hours,
    attendance,
    assignment_score,
    study_hours * study_hours AS hours_sq,
    study_hours * attendance AS hours_attendance,
    study_hours * assignment_score AS hours_assignment,
    attendance * attendance AS attendance_sq,
    attendance * assignment_score AS attendance_assignment,
    assignment_score * assignment_score AS assignment_sq
FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::DOUBLE FROM records)
