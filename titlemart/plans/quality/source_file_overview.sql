WITH $delivery,
files AS (
    SELECT source_name, file_name, sum(len(codes) + 1)::BIGINT AS size_bytes,
        count(*) FILTER (line_pos > 1) AS data_lines,
        CASE WHEN count(utf8) = count(*) THEN 'utf-8'
            WHEN bool_or(list_has_any(codes, [129, 141, 143, 144, 157])) THEN 'latin-1'
            ELSE 'cp1252' END AS encoding
    FROM decoded_lines
    GROUP BY source_name, file_name
),
headers AS (
    SELECT files.*, coalesce(codes[:3] = [239, 187, 191], false) AS has_bom,
        CASE encoding WHEN 'utf-8' THEN substr(utf8, if(has_bom, 2, 1))
            WHEN 'cp1252' THEN substr(cp1252, if(has_bom, 4, 1))
            ELSE substr(latin1, if(has_bom, 4, 1)) END AS line
    FROM files LEFT JOIN (FROM decoded_lines WHERE line_pos = 1) USING (source_name, file_name)
    QUALIFY row_number() OVER (PARTITION BY source_name, file_name ORDER BY line_id) = 1
)
SELECT * EXCLUDE (line), coalesce([$trim(name) FOR name IN string_split(line, ',')], []) AS header_names
FROM headers
