-- uses: readings, meter_status
SELECT agent, period, version, serial, meter_id, flow, reading_date, factor_status,
       hours[1] / divisor AS hour_01, hours[2] / divisor AS hour_02,
       hours[3] / divisor AS hour_03, hours[4] / divisor AS hour_04,
       hours[5] / divisor AS hour_05, hours[6] / divisor AS hour_06,
       hours[7] / divisor AS hour_07, hours[8] / divisor AS hour_08,
       hours[9] / divisor AS hour_09, hours[10] / divisor AS hour_10,
       hours[11] / divisor AS hour_11, hours[12] / divisor AS hour_12,
       hours[13] / divisor AS hour_13, hours[14] / divisor AS hour_14,
       hours[15] / divisor AS hour_15, hours[16] / divisor AS hour_16,
       hours[17] / divisor AS hour_17, hours[18] / divisor AS hour_18,
       hours[19] / divisor AS hour_19, hours[20] / divisor AS hour_20,
       hours[21] / divisor AS hour_21, hours[22] / divisor AS hour_22,
       hours[23] / divisor AS hour_23, hours[24] / divisor AS hour_24
FROM readings JOIN meter_status USING (agent, period, version, meter_id)
