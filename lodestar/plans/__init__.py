"""Named jobs over a folder of tables: each takes (spark, data_dir) and returns
a DataFrame, reading the raw tables and composing the operators."""
