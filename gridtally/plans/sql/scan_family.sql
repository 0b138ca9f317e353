-- uses: file_records
SELECT agent, period, version, serial, row_in_file,
       cell['CODIGO SIC'] AS meter_code, cell['IMPO - EXPO'] AS flow,
       cell['HORA 01'] AS hour_01, cell['HORA 02'] AS hour_02, cell['HORA 03'] AS hour_03,
       cell['HORA 04'] AS hour_04, cell['HORA 05'] AS hour_05, cell['HORA 06'] AS hour_06,
       cell['HORA 07'] AS hour_07, cell['HORA 08'] AS hour_08, cell['HORA 09'] AS hour_09,
       cell['HORA 10'] AS hour_10, cell['HORA 11'] AS hour_11, cell['HORA 12'] AS hour_12,
       cell['HORA 13'] AS hour_13, cell['HORA 14'] AS hour_14, cell['HORA 15'] AS hour_15,
       cell['HORA 16'] AS hour_16, cell['HORA 17'] AS hour_17, cell['HORA 18'] AS hour_18,
       cell['HORA 19'] AS hour_19, cell['HORA 20'] AS hour_20, cell['HORA 21'] AS hour_21,
       cell['HORA 22'] AS hour_22, cell['HORA 23'] AS hour_23, cell['HORA 24'] AS hour_24,
       overlong
FROM (SELECT * REPLACE (IF(overlong, NULL, cell) AS cell) FROM file_records)
WHERE family = 'aenc' AND version = 'TxF'
