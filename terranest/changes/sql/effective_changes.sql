-- uses: winning_changes, all_elements
SELECT c.* FROM winning_changes c LEFT JOIN all_elements e USING (element_type, id)
WHERE e.version_no IS NULL OR e.version_no < c.version_no
