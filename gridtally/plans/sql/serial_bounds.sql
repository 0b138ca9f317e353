-- uses: catalog_summary
SELECT * EXCLUDE (serial_range) FROM catalog_summary
