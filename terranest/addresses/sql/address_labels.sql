-- uses: labelled_addresses
SELECT DISTINCT locality_id, label FROM labelled_addresses
