"""Predefined queries over a folder of input tables.

Each query takes a SparkSession and the input folder and returns a DataFrame. Queries that write
data also take an `output` folder, which defaults to a new one under the cluster's shared folder.
Queries never modify their input.
"""
