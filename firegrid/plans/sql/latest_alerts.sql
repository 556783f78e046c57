WITH
${alerts}
SELECT source, place, * EXCLUDE (source, place) FROM feeds WHERE place <= 500
