-- Vehicle positions inside the half-open box [5000, 7000) x [7000, 9000).
SELECT pos_id, plate_num, x, y FROM vehicle_positions
WHERE x >= 5000 AND x < 7000 AND y >= 7000 AND y < 9000
