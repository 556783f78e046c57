-- The regular 32-gon of `radius` around each row of `origins`, as `zones` with a closed `ring`.
zones AS (
    SELECT *, [
        [longitude + radius * cos(k % 32 * pi() / 16), latitude + radius * sin(k % 32 * pi() / 16)]
        FOR k IN range(33)] AS ring
    FROM origins
)
