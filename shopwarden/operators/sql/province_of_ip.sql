-- The province of the column `ip`.
SELECT coalesce(nullif(first(province ORDER BY ip_to - ip_from, range_id), ''), 'unknown')
FROM ip_ranges,
     (SELECT try_cast(string_split(trim(ip, {{white_space}}), '.') AS BIGINT[]) AS octets)
WHERE regexp_full_match(trim(ip, {{white_space}}), '[0-9]{1,3}(\.[0-9]{1,3}){3}')
  AND list_max(octets) <= 255
  AND ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] BETWEEN ip_from AND ip_to
