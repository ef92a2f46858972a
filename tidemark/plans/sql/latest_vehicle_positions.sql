-- Last known position of each vehicle: latest ts, then greatest pos_id.
SELECT plate_num, pos_id, x, y, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY plate_num ORDER BY ts DESC, pos_id DESC) AS rn
  FROM vehicle_positions WHERE x IS NOT NULL AND y IS NOT NULL
) WHERE rn = 1
