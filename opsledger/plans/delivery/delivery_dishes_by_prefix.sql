-- dishes whose name starts with salat
SELECT object_id, name FROM dishes WHERE starts_with(name, 'salat')
