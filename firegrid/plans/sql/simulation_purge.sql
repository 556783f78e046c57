WITH
${alerts}
SELECT * EXCLUDE (source) FROM alerts WHERE source = 'live'
