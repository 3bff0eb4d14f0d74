-- uses: named_roads, shape_anchors
SELECT id, name, ref, highway, x, y FROM named_roads JOIN shape_anchors USING (id) WHERE source = 'raw road'
