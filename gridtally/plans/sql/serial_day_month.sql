-- uses: listed_files
SELECT path, serial, left(serial, 2) AS month, right(serial, 2) AS day FROM listed_files
