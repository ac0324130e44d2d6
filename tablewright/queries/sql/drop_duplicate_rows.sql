SELECT min(row_no) AS row_no, * EXCLUDE (row_no), count(*) AS n_copies FROM housing GROUP BY ALL
