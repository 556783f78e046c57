WITH RECURSIVE
${raised_alerts}
SELECT * EXCLUDE (moment, received_at) FROM raised
