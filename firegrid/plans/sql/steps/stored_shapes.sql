-- The shapes in `stored (id, geometry, wkt)`. The walk takes one WKB header or ring per step.
walk (id, bytes, pos, big, polygons, polygon_no, rings, ring_no, ring_pos) AS (
    SELECT id, bytes, if(multi, 10, 1)::BIGINT, big,
        if(multi, TRY_CAST('0x' || array_to_string(
            if(big, bytes[6:9], list_reverse(bytes[6:9])), '') AS BIGINT), 1),
        0, 0::BIGINT, 0, NULL::BIGINT
    FROM (
        SELECT id, regexp_extract_all(hex(geometry), '..') AS bytes, bytes[1] = '00' AS big,
            left(hex(geometry), 10) IN ('0106000000', '0000000006') AS multi
        FROM stored WHERE geometry IS NOT NULL
    )
    UNION ALL
    SELECT id, bytes, pos + if(header, 9, 4 + 16 * n), next_big, polygons, polygon_no + header::INT,
        if(header, n, rings), if(header, 0, ring_no + 1), if(header, NULL, pos + 4)
    FROM (
        SELECT *, ring_no = rings AS header, if(header, bytes[pos] = '00', big) AS next_big,
            if(header, bytes[pos + 5:pos + 8], bytes[pos:pos + 3]) AS word,
            TRY_CAST('0x' || array_to_string(if(next_big, word, list_reverse(word)), '') AS BIGINT)
                AS n
        FROM walk WHERE pos <= len(bytes) AND (polygon_no < polygons OR ring_no < rings)
    )
    WHERE NOT header
        OR n > 0 AND array_to_string(bytes[pos:pos + 4], '') IN ('0103000000', '0000000003')
),
binary_rings AS (
    SELECT id, polygon_no, ring_no,
        [[unhex(array_to_string(if(big, bytes[i:i + 7], list_reverse(bytes[i:i + 7])), ''))
            ::BIT::DOUBLE FOR i IN [p, p + 8]] FOR p IN range(ring_pos, pos, 16)] AS ring
    FROM walk
    WHERE ring_no > 0 AND pos <= len(bytes) + 1 AND id IN (
        SELECT id FROM walk WHERE polygon_no = polygons AND ring_no = rings
            AND pos = len(bytes) + 1)
),
parsed AS (
    SELECT id, list(polygon ORDER BY polygon_no) AS shape
    FROM (SELECT id, polygon_no, list(ring ORDER BY ring_no) AS polygon FROM binary_rings
        GROUP BY ALL)
    GROUP BY id
    UNION ALL
    SELECT id, TRY_CAST(if(kind = 'POLYGON', '[' || nested || ']', nested) AS DOUBLE[][][][])
    FROM (
        SELECT id, upper(regexp_extract(wkt, '\pL+')) AS kind, translate(regexp_replace(
            regexp_replace(wkt, '\pL+', ''), '([^\s(),]+)\s+([^\s(),]+)', '[\1,\2]', 'g'), '()',
                '[]')
            AS nested
        FROM stored WHERE geometry IS NULL
    )
    WHERE kind IN ('POLYGON', 'MULTIPOLYGON')
),
${readable_shapes}
