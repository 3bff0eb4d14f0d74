-- uses: load_graph
FROM load_graph
