"""Report pipelines, one module per business area.

Each pipeline takes DataFrames and parameters and returns a lazy DataFrame.
Each module also has ``*_job(spark, root)`` functions that open the raw tables
under ``root`` and run a pipeline with its default parameters.
"""
