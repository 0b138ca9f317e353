-- uses: listed_files
SELECT path, right(serial, 2) || '-' || left(serial, 2) || '-' || split_part(period, '-', 1)
           AS date_text,
       reading_date
FROM listed_files
