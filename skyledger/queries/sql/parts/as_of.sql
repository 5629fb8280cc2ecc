TIMESTAMP '2026-03-09 18:00:00'
