WITH found AS (
    SELECT DISTINCT payload, day, doc -> '$.device.plat' AS plat, doc -> '$.device.brand' AS brand,
           doc -> '$.log_type' AS log_type, doc -> '$.gis.ip' AS ip
    FROM {{log_messages}}),
events AS (
    SELECT payload, day,
           if(json_type(COLUMNS(* EXCLUDE (payload, day))) = 'VARCHAR',
              json_extract_string(COLUMNS(* EXCLUDE (payload, day)), '$'), NULL)
    FROM found),
searches AS (
    SELECT DISTINCT payload, day, lower(trim(item ->> '$', {{white_space}})) AS keyword
    FROM (SELECT *, unnest(json_extract(payload, '$.keywords[*]')) AS item FROM events)
    WHERE log_type = 'search' AND json_type(item) = 'VARCHAR'),
counted (metric, day, name, detail) AS (
    SELECT 'device', day, coalesce(nullif(lower(trim(plat, {{white_space}})), ''), 'unknown'),
           coalesce(nullif(lower(trim(brand, {{white_space}})), ''), 'unknown')
    FROM events
    UNION ALL SELECT 'page', day, coalesce(nullif(log_type, ''), 'unknown'), '' FROM events
    UNION ALL SELECT 'region', day, {{province_of_ip}}, '' FROM events
    UNION ALL SELECT 'search', day, keyword, '' FROM searches WHERE keyword <> '')
SELECT *, count(*) AS events FROM counted GROUP BY ALL
