-- Order ids held by more than one dimension row.
SELECT order_id, count(*) AS copies, count(DISTINCT plate_num) AS plates
FROM order_dim GROUP BY order_id HAVING count(*) >= 2
