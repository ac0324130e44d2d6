WITH {{exam_figures}}
SELECT e.*, lower_fence, upper_fence
FROM exam_results e, exam_figures
WHERE exam_score NOT BETWEEN lower_fence AND upper_fence
