WITH {{shared/calls}}
SELECT function_name, member.key AS member_name,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(member.type)
        ELSE 'number' END AS value_type,
    count(*) AS documents
FROM calls, json_each(request) AS member
GROUP BY ALL
