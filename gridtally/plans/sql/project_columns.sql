-- uses: file_records
SELECT agent, period, version, serial, row_in_file, cell['CODIGO FRONTERA'] AS meter_code,
       cell['FACTOR DE PERDIDAS'] AS loss_factor, cell['NIVEL DE TENSION'] AS voltage_level,
       cell['AGENTE COMERCIAL QUE IMPORTA'] AS importer,
       cell['AGENTE COMERCIAL QUE EXPORTA'] AS exporter,
       overlong
FROM (SELECT * REPLACE (IF(overlong, NULL, cell) AS cell) FROM file_records)
WHERE family = 'tfroc'
