-- uses: shape_anchors
SELECT id, x, y FROM shape_anchors WHERE source = 'boundary'
