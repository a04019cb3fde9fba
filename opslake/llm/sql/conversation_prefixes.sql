WITH originals AS (
    SELECT conv_id, crc.value % 9 AS head_turns, turns
    FROM (
        SELECT conv_id,
               list({role: coalesce(role, ''), text: coalesce(text, '')}
                    ORDER BY turn NULLS FIRST, coalesce(role, ''), coalesce(text, '')) AS turns
        FROM conversations WHERE conv_id IS NOT NULL GROUP BY conv_id
    ), LATERAL (
        -- CRC-32, a bit at a time; 3988292384 is its reflected polynomial.
        SELECT xor(4294967295, list_reduce(
            flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)]
                     FOR digit IN string_split(conv_id::VARCHAR, '')]),
            lambda state, bit: xor(state >> 1, (xor(state, bit) & 1) * 3988292384),
            4294967295::BIGINT)) AS value
    ) AS crc
), rebuilt AS (
    SELECT own.conv_id,
           list_concat(base.turns[1:own.head_turns], own.turns[own.head_turns + 1:]) AS turns
    FROM originals AS own LEFT JOIN originals AS base ON base.conv_id = own.conv_id - own.conv_id % 5
), nodes AS (
    SELECT turns[1:depth] AS path, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           bool_and(depth = len(turns)) AS is_leaf,
           string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = len(turns)) AS ends
    FROM rebuilt, unnest(range(len(turns) + 1)) AS depths(depth)
    GROUP BY ALL
), subtrees AS (
    SELECT path[1:top] AS path, count(*) FILTER (depth = top + 1) AS n_children,
           count(*) FILTER (is_leaf) AS n_leaves,
           sum((n_convs - 1) * coalesce(strlen(path[depth].text), 0))::BIGINT AS saved_tokens
    FROM nodes, unnest(range(depth + 1)) AS tops(top)
    GROUP BY ALL
)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs,
       n_children, n_leaves, saved_tokens, sha256(coalesce(node.ends, '')) AS ends_sha256
FROM nodes AS node
JOIN subtrees ON subtrees.path = node.path
LEFT JOIN nodes AS parent ON parent.depth = node.depth - 1 AND parent.path = node.path[1:node.depth - 1]
