-- uses: checked_records
SELECT agent, period, version, serial, row_in_file, reading_date, meter_code,
       cell['IMPO - EXPO'] AS flow,
       numbers[1] AS hour_01, numbers[2] AS hour_02, numbers[3] AS hour_03,
       numbers[4] AS hour_04, numbers[5] AS hour_05, numbers[6] AS hour_06,
       numbers[7] AS hour_07, numbers[8] AS hour_08, numbers[9] AS hour_09,
       numbers[10] AS hour_10, numbers[11] AS hour_11, numbers[12] AS hour_12,
       numbers[13] AS hour_13, numbers[14] AS hour_14, numbers[15] AS hour_15,
       numbers[16] AS hour_16, numbers[17] AS hour_17, numbers[18] AS hour_18,
       numbers[19] AS hour_19, numbers[20] AS hour_20, numbers[21] AS hour_21,
       numbers[22] AS hour_22, numbers[23] AS hour_23, numbers[24] AS hour_24
FROM checked_records
WHERE family = 'aenc' AND reason IS NULL
