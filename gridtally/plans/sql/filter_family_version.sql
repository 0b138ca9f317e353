-- uses: filter_family
SELECT * FROM filter_family WHERE version = 'TxF'
