"""Algorithms on the zone-to-zone trip graph: PageRank, shortest paths and community detection."""
