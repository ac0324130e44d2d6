WITH {{passengers}}
SELECT * FROM passengers WHERE COLUMNS(['survived', 'pclass', 'age', 'sibsp', 'parch', 'fare']) >= 0
