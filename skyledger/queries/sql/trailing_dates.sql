SELECT location_id, q, (DATE '2024-04-14' - unnest(range(1, 8))::INTEGER)::VARCHAR AS dt
FROM watch_list
WHERE active
