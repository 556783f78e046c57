WITH
${elements}
SELECT response_no, element_no, id::VARCHAR AS id, lat, lon, type, name FROM elements
