-- uses: catalog_summary
SELECT agent, period, version, family, serial_range,
       family || '_' || replace(period, '-', '_') || '_' || version AS output_name
FROM catalog_summary
