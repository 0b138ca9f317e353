-- uses: readings
SELECT agent, period, version, serial, meter_code, flow,
       hours[1] AS hour_01, hours[2] AS hour_02, hours[3] AS hour_03, hours[4] AS hour_04,
       hours[5] AS hour_05, hours[6] AS hour_06, hours[7] AS hour_07, hours[8] AS hour_08,
       hours[9] AS hour_09, hours[10] AS hour_10, hours[11] AS hour_11, hours[12] AS hour_12,
       hours[13] AS hour_13, hours[14] AS hour_14, hours[15] AS hour_15, hours[16] AS hour_16,
       hours[17] AS hour_17, hours[18] AS hour_18, hours[19] AS hour_19, hours[20] AS hour_20,
       hours[21] AS hour_21, hours[22] AS hour_22, hours[23] AS hour_23, hours[24] AS hour_24
FROM readings
