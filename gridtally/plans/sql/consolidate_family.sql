-- uses: file_records
SELECT agent, period, version, file_name AS source_file, row_in_file,
       cell['CONTRATO'] AS contrato, cell['VENDEDOR'] AS vendedor, cell['COMPRADOR'] AS comprador,
       cell['TIPO'] AS tipo, cell['CANTIDAD'] AS cantidad, cell['PRECIO'] AS precio,
       cell['OBSERVACIÓN'] AS observacion
FROM file_records
WHERE family = 'contrato' AND NOT overlong
