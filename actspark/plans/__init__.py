"""Jobs over a folder of delivered tables: each takes ``(spark, data_dir)`` and
returns the DataFrame it computes, writing the tables it is documented to keep."""
