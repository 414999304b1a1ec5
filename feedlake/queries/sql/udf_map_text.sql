SELECT line_id, concat_ws('|', f[7], f[5], f[6], f[8]) AS result_text
FROM (SELECT line_id, string_split(line, ',') AS f FROM feed_lines)
WHERE f[1] = 'A' AND len(f) >= 8
