"""Exact eps-distance joins and proximity analytics over large point tables on Spark.

Given two tables of planar points R and S and a radius eps, the library finds
the distinct (R id, S id) pairs within eps through a grid-partitioned
equi-join, counts neighbors, lists dense points, and reports the grid's cost
and the input's quality. Every operator takes and returns lazy DataFrames.
"""

from proxigrid.operators.grid import Grid

__all__ = ["Grid"]
