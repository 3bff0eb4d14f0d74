-- uses: winning_changes
SELECT element_type, element_id, version_no, change_id, edited_at, change_kind = 'delete' AS is_deleted,
       tags['name'] AS name, n_changes
FROM winning_changes
JOIN (SELECT element_type, element_id, count(DISTINCT change_id) AS n_changes FROM osm_changes GROUP BY ALL)
    USING (element_type, element_id)
