WITH RECURSIVE
${footprint_shapes}
SELECT id AS footprint_id, cell,
    (10::BIGINT << 58) + cell_x // 16 * (1 << 29) + cell_y // 16 AS parent_cell,
    printf('%x', cell) AS cell_hex,
    ((floor((max_x + 180) / (360 / 16384)) - floor((min_x + 180) / (360 / 16384)) + 1)
        * (floor((max_y + 90) / (360 / 16384)) - floor((min_y + 90) / (360 / 16384)) + 1))::BIGINT
        AS cells_spanned
FROM shapes JOIN centroids USING (id) WHERE abs(y) < 90 AND abs(x) <= 180
