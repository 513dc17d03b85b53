"""Named jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the Parquet tables ``invocation_messages``,
``model_versions`` and ``model_<table>`` for the six model tables.
"""
