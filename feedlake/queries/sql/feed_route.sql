SELECT line_id, route, line
FROM feed_lines
JOIN (VALUES ('A', 'add'), ('M', 'modify'), ('D', 'delete'), ('I', 'imbalance'), ('V', 'system'))
    routes(kind, route) ON kind = left(line, 1)
