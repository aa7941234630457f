-- Display codes: 'Title ' and the last three digits of the zero-padded id.
SELECT content_id, 'Title ' || right('000' || CAST(content_id AS VARCHAR), 3) AS code FROM titles
