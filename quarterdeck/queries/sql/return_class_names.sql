SELECT *
FROM (VALUES
    (1, 'High Excess Loss'), (2, 'Excess Loss'), (3, 'Neutral'), (4, 'Excess Return'),
    (5, 'High Excess Return')
) AS classes(class_no, class_name)
