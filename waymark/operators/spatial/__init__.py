"""Spatial operations on DataFrames of points, vertices and edges.

Spatial joins are equi-joins on grid cells followed by an exact filter. Polygon operations expect a
*coverage*, in which adjacent polygons share identical border vertices; ``snap_borders`` creates one.
"""
