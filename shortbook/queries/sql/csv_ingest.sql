-- The five-field records of every download that starts with the header.
WITH lines AS (
    SELECT file_id, [line FOR line IN regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\n])+')
        IF line <> chr(13)] AS lines
    FROM disclosure_files
), split AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_number,
        regexp_extract_all(',' || rtrim(unnest(lines), chr(13)), ',((?:"[^"]*"|[^",])*)', 1) AS quoted
    FROM lines
), records AS (
    SELECT file_id, line_number,
        [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') FOR field IN quoted] AS fields
    FROM split
)
SELECT file_id, fields[1] AS positionsinhaber, fields[2] AS emittent, fields[3] AS isin, fields[4] AS position_text,
    fields[5] AS datum
FROM records
WHERE line_number > 1 AND len(fields) = 5 AND file_id IN (
    SELECT file_id FROM records
    WHERE line_number = 1 AND fields = ['Positionsinhaber', 'Emittent', 'ISIN', 'Position', 'Datum']
)
