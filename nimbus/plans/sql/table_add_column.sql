-- The people table after adding a nullable text column.
SELECT id, name, age, CAST(NULL AS VARCHAR) AS email FROM people
