WITH {{late}}
SELECT DISTINCT * FROM late
