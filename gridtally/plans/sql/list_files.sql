-- uses: named_paths
SELECT agent, period, file_name, size_bytes, published_at
FROM file_listing JOIN named_paths USING (path)
QUALIFY row_number() OVER (
    PARTITION BY path ORDER BY published_at DESC, size_bytes DESC NULLS LAST) = 1
