"""Runnable jobs: each takes a SparkSession and the folder of input tables.

The jobs wire sources, operators and sinks together. Report jobs compute
their Gold or Silver input from the Bronze table in the same plan, so a job
answers over exactly the rows the tables hold at that moment.
"""
