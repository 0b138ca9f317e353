-- All loaded readings, with their date and their hours as a list.
SELECT agent, period, version, serial, meter_code, lower(meter_code) AS meter_id, flow, published_at,
       split_part(period, '-', 1) || '-' || left(serial, 2) || '-' || right(serial, 2) AS date_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(date_text AS DATE) END AS reading_date,
       list_transform([
           hour_01, hour_02, hour_03, hour_04, hour_05, hour_06, hour_07, hour_08,
           hour_09, hour_10, hour_11, hour_12, hour_13, hour_14, hour_15, hour_16,
           hour_17, hour_18, hour_19, hour_20, hour_21, hour_22, hour_23, hour_24
       ], lambda energy: CASE WHEN NOT isnan(energy) THEN energy END) AS hours
FROM meter_readings
