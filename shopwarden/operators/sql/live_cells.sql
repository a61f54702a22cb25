WITH puts AS (
    SELECT row_key, seq, payload FROM keyed_writes
    WHERE op = 'put' AND try(json_type(payload)) = 'OBJECT'),
written AS (
    SELECT row_key, member.key AS qualifier, coalesce(member.value ->> '$', 'null') AS cell_value, seq
    FROM puts, json_each(payload) AS member)
SELECT * FROM written
WHERE NOT EXISTS (
    SELECT 1 FROM keyed_writes AS later
    WHERE later.op = 'delete' AND later.row_key = written.row_key AND later.seq > written.seq)
QUALIFY seq = max(seq) OVER (PARTITION BY row_key, qualifier)
