-- The records of reading and factor files, with the reason for which a load refuses them.
-- uses: file_records
WITH numeric AS (
    SELECT *, CASE family
               WHEN 'aenc' THEN list_transform(range(1, 25), lambda n: cell[printf('HORA %02d', n)])
               ELSE [cell['FACTOR DE PERDIDAS']] END AS number_cells,
           cell[CASE family WHEN 'aenc' THEN 'CODIGO SIC' ELSE 'CODIGO FRONTERA' END] AS meter_code
    FROM file_records
    WHERE family IN ('aenc', 'tfroc')
)
SELECT *, list_transform(number_cells, lambda text: TRY_CAST(text AS DOUBLE)) AS numbers,
       CASE WHEN family = 'tfroc' AND NOT list_has_all(names, [
                    'CODIGO FRONTERA', 'FACTOR DE PERDIDAS', 'NIVEL DE TENSION',
                    'AGENTE COMERCIAL QUE IMPORTA', 'AGENTE COMERCIAL QUE EXPORTA'])
                THEN 'bad_header'
            WHEN family = 'aenc' AND reading_date IS NULL THEN 'bad_date'
            WHEN overlong THEN 'overlong'
            WHEN meter_code IS NULL THEN 'no_code'
            WHEN len(list_filter(number_cells, lambda text: NOT regexp_full_match(
                    text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))) > 0
                THEN 'bad_number' END AS reason
FROM numeric
