-- Member keys missing or held by two or more rows within a dimension.
SELECT dimension, member_id, count(*) AS occurrences
FROM wh_dimension_members
GROUP BY dimension, member_id
HAVING count(*) > 1 OR member_id IS NULL
