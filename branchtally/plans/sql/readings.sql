-- uses: source_cells
-- Every distinct text of the sources, with each way of reading it.
WITH RECURSIVE texts AS (
    SELECT old_value AS raw FROM source_cells
    UNION
    SELECT unnest([nombre, segmento, cliente_estrategico]) FROM customer_updates
), decodings (raw, depth, text) AS (
    SELECT raw, 0, raw FROM texts WHERE raw IS NOT NULL
    UNION ALL
    SELECT raw, depth + 1, try(decode(unhex(array_to_string([printf('%02x', code) FOR code IN codes], ''))))
    FROM (
        -- Windows-1252 from byte 128 on. Its five unused bytes repeat the first character, so they are never found.
        SELECT raw, depth,
            [coalesce(127 + nullif(instr('€€‚ƒ„…†‡ˆ‰Š‹Œ€Ž€€‘’“”•–—˜™š›œ€žŸ', letter), 0), unicode(letter))
                FOR letter IN string_split(text, '')] AS codes
        FROM decodings
        WHERE regexp_matches(text, '[^\x00-\x7f]{2}')
    )
    WHERE list_max(codes) < 256
), missing_tokens AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan',
        '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS token
), tidied AS (
    SELECT raw, regexp_replace(translate(arg_max(text, depth), '‘’‚‛“”„‟', '''''''''""""'),
        '[\x00-\x08\x0b\x0e-\x1f\x7f\x{feff}]', '', 'g') AS tidy
    FROM decodings
    GROUP BY raw
), parts AS (
    SELECT raw,
        CASE WHEN tidy NOT IN (FROM missing_tokens) THEN tidy END AS text,
        trim(tidy, ' ' || chr(9)) AS bare,
        lower(regexp_replace(tidy, '^[\s\x{85}\pZ]+|[\s\x{85}\pZ]+$', '', 'g')) AS folded,
        regexp_extract_all(tidy, '\d+') AS digits
    FROM tidied
)
SELECT raw, text,
    regexp_replace(replace(text, 'Bogot+a', 'Bogotá'), 'Rodri.guez', 'Rodríguez', 'g') AS corrected,
    CASE WHEN text IS NOT NULL AND folded NOT IN (FROM missing_tokens) THEN folded END AS category,
    CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(bare AS DOUBLE))
        THEN try_cast(bare AS DOUBLE) END AS number,
    CASE WHEN regexp_full_match(bare, '(\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|\d{4}-\d\d?-\d\d?)'
            || '([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?') AND NOT list_contains(digits, '0000')
        THEN try(make_timestamp(
            digits[if(length(digits[1]) = 4, 1, 3)]::BIGINT, digits[2]::BIGINT,
            digits[if(length(digits[1]) = 4, 3, 1)]::BIGINT, coalesce(digits[4], '0')::BIGINT,
            coalesce(digits[5], '0')::BIGINT, coalesce(digits[6], '0')::DOUBLE)) END AS moment
FROM parts
