-- uses: effective_changes
SELECT element_type, id, version_no, lon, lat, refs, members, tags
FROM (
    FROM all_elements ANTI JOIN effective_changes USING (element_type, id)
    UNION ALL BY NAME FROM effective_changes WHERE change_kind != 'delete'
)
