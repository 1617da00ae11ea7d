-- The ten listings with the lowest serial numbers.
SELECT row_number() OVER (ORDER BY serial_no)::INT AS row_no, *
FROM giveaways
ORDER BY serial_no
LIMIT 10
