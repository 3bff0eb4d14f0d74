SELECT *, element_id AS id FROM osm_changes
QUALIFY row_number() OVER (PARTITION BY element_type, element_id ORDER BY version_no DESC, change_id DESC) = 1
