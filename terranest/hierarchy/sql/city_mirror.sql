-- uses: province
SELECT id, name, id AS province_id, country_id FROM province WHERE name = 'kinshasa'
