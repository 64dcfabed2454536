-- The people table as stored.
SELECT id, name, age FROM people
