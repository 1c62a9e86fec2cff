"""Jobs of each domain. Public functions named after a report take ``(spark, data_dir)``,
read the raw tables below ``data_dir`` and return a lazy DataFrame; helpers take DataFrames."""
